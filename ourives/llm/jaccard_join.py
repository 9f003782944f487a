"""Link documents whose sets of word shingles overlap almost wholly.

Two sets that are similar enough share a shingle among the first few of either, whatever order
all shingles are put in. The first order puts rare shingles first, so few documents
meet; those that do must also meet under two further orders before their sets are
compared. Equal sets count once. Within a group of near copies, every member is first
compared with the group's most central one only; what this links is one component, and only
members of different components are compared further.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ourives.llm.batches import by_bytes
from ourives.llm.components import components
from ourives.llm.storage import discard, materialize
from ourives.llm.words import mix, shingles, word_hashes

CELLS = 1 << 22  # counters of shingles; several shingles share one
_PART = 1 << 16
BROADCAST_ROWS = 1_000_000  # most ids sent to all executors; more are joined by a shuffle
_ORDERS = (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for row, hashes, bounds in word_hashes(batch["text"], lower=True):
        for i in range(len(bounds) - 1):
            yield row + i, np.unique(shingles(hashes[bounds[i] : bounds[i + 1]], size))


def _set_id(own: np.ndarray) -> int:
    """One id for equal sets."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(own).sum() + np.uint64(len(own))], np.uint64)).astype(np.int64)[0])


def shingle_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each cell are among all documents, as one byte in steps of an eighth of a power of two.

    Each task counts its own documents; the counts of a part of the cells are summed in one
    place. The result has the same size for any corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for _, own in _sets(batch, size):
                np.add.at(counts, own & np.uint64(CELLS - 1), 1)
        if counts.any():
            parts = [zlib.compress(p.astype("<u4").tobytes(), 1) for p in counts.reshape(-1, _PART)]
            yield pa.record_batch({"part": pa.array(range(len(parts)), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(a: bytes, b: bytes) -> bytes:
        total = sum(np.frombuffer(zlib.decompress(x), "<u4").astype(np.int64) for x in (a, b))
        return zlib.compress(np.minimum(total, 2**32 - 1).astype("<u4").tobytes(), 1)

    found = docs.select("text").mapInArrow(count, "part int, counts binary").rdd.map(lambda r: (r.part, bytes(r.counts)))
    ranks = np.zeros((CELLS // _PART, _PART), np.uint8)
    for part, counts in found.reduceByKey(add, CELLS // _PART).collect():
        ranks[part] = np.round(8 * np.log2(np.frombuffer(zlib.decompress(counts), "<u4").astype(float) + 1)).clip(0, 255)
    return ranks.ravel()


def _ordered(own: np.ndarray, ranks: np.ndarray, order: int = 1) -> np.ndarray:
    """A set with its rare shingles first; ``order`` decides among equally rare ones."""
    with np.errstate(over="ignore"):
        return own[np.lexsort((own * np.uint64(order), ranks[own & np.uint64(CELLS - 1)]))]


def _lists(values: list[np.ndarray], kind: type = np.int64) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values).astype(kind) if values else np.zeros(0, kind)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def link(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Find the near-duplicate groups of ``docs`` (``doc_id``, ``text``). Only the result stays on disk.

    A document's set holds its distinct runs of ``words`` lower-cased (A to Z) words; one
    with fewer words is one run. Two documents link when their sets' intersection is at
    least ``percent`` percent of their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, the
    smallest ``doc_id`` that links lead to, and ``set_id``, equal for equal sets. Null, empty
    and blank texts link with nothing. Rows without ``doc_id`` link with nothing and have no
    component. Repeated rows are in one component. Shingles and sets are told apart by
    64-bit hashes.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    used: list[DataFrame] = []  # tables that only this search reads

    def stored(table: DataFrame) -> DataFrame:
        used.append(materialize(table))
        return used[-1]

    ranks = spark.sparkContext.broadcast(shingle_ranks(docs, words))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1 << 20):
            ids, sizes, firsts, further = [], [], [], ([], [])
            for _, own in _sets(batch, words):
                first = len(own) * (100 - percent) // 100 + 1
                ids.append(_set_id(own) if len(own) else None)
                sizes.append(len(own))
                firsts.append(_ordered(own, ranks.value)[:first])
                for found, order in zip(further, _ORDERS):
                    found.append(_ordered(own, ranks.value, order)[:first] >> np.uint64(32))
            yield pa.record_batch({"doc_id": batch["doc_id"], "set_id": pa.array(ids, pa.int64()), "n": pa.array(sizes, pa.int64()),
                                   "prefix": _lists(firsts), "second": _lists(further[0], np.int32), "third": _lists(further[1], np.int32)})

    rows = stored(docs.mapInArrow(prefixes, f"doc_id {kind}, set_id long, n long, prefix array<bigint>, second array<int>, third array<int>"))
    linkable = rows.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    members = stored(linkable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    firsts = linkable.select("set_id", "n", F.posexplode("prefix").alias("at", "shingle"))
    shared = firsts.groupBy("shingle").count().where("count > 1").select("shingle")
    found = materialize(firsts.join(shared, "shingle").distinct())
    # a shingle's pivot is the set that has the fewest rarer ones
    pivots = found.groupBy("shingle").agg(F.min(F.struct("at", "n", "set_id")).alias("pivot"))
    entries = materialize(found.join(pivots, "shingle"))
    discard(found)

    def may_match(a: str, b: str) -> str:
        """Whether two sets that share this shingle, but none before it, can overlap enough."""
        return f"{100 + percent} * least({a}.n - {a}.at, {b}.n - {b}.at) >= {percent} * ({a}.n + {b}.n)"

    to_pivot = entries.alias("e").where("set_id <> pivot.set_id AND " + may_match("e", "pivot")).select(
        F.least("set_id", "pivot.set_id").alias("a"), F.greatest("set_id", "pivot.set_id").alias("b")).distinct()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1 << 20):
            expected = batch["set_id"].to_pylist()
            found = [(i, own) for i, own in _sets(batch, words) if len(own) and _set_id(own) == expected[i]]
            yield pa.record_batch({"set_id": batch["set_id"].take(pa.array([i for i, _ in found], pa.int64())),
                                   "shingles": _lists([own for _, own in found])})

    def only(table: DataFrame, pairs: DataFrame, on: list[str]) -> DataFrame:
        """The rows of ``table`` for one document of each set in ``pairs``."""
        ids = stored(members.join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id"))
        return table.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, on)

    def verified(pairs: DataFrame) -> DataFrame:
        """Pairs that meet under the further orders too, and whose whole sets overlap enough."""
        pairs = stored(pairs)
        met = only(rows.select("doc_id", "set_id", "second", "third"), pairs, ["set_id", "doc_id"]).dropDuplicates(["set_id"])
        pairs = stored(pairs.join(met.alias("x"), F.col("a") == F.col("x.set_id")).join(met.alias("y"), F.col("b") == F.col("y.set_id")).where(
            "arrays_overlap(x.second, y.second) AND arrays_overlap(x.third, y.third)").select("a", "b"))
        whole_sets = materialize(only(docs, pairs, ["doc_id"]).select("set_id", "text").mapInArrow(whole, "set_id long, shingles array<bigint>"))
        # a set comes twice only if a row does; sets are wide, so they move for that only if need be
        repeated = not whole_sets.groupBy("set_id").count().where("count > 1").isEmpty()
        sets = whole_sets.dropDuplicates(["set_id"]) if repeated else whole_sets
        both = pairs.join(sets.alias("x"), F.col("a") == F.col("x.set_id")).join(sets.alias("y"), F.col("b") == F.col("y.set_id"))
        linked = stored(both.where(f"{100 + percent} * size(array_intersect(x.shingles, y.shingles)) >= {percent} * (size(x.shingles) + size(y.shingles))").select("a", "b"))
        discard(whole_sets)
        return linked

    stars = verified(to_pivot)
    groups = components(stars)
    labelled = entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    center = groups.select(F.col("node").alias("center"), F.col("label").alias("center_label"))
    labelled = stored(labelled.join(center, F.col("pivot.set_id") == F.col("center"), "left").select(
        "shingle", "set_id", "n", "at", "label", (F.col("label") != F.coalesce("center_label", "pivot.set_id")).alias("apart"),
        (F.col("set_id") == F.col("pivot.set_id")).alias("is_pivot")))
    discard(entries)
    apart, others = labelled.where("apart"), labelled.where("NOT is_pivot")
    rest = apart.alias("e").join(others.alias("o"), F.expr(
        "e.shingle = o.shingle AND e.label <> o.label AND (NOT o.apart OR e.set_id < o.set_id) AND " + may_match("e", "o")))
    rest = rest.select(F.least("e.set_id", "o.set_id").alias("a"), F.greatest("e.set_id", "o.set_id").alias("b")).distinct()
    links = verified(rest).unionByName(stars)
    final = components(links)
    found = final.join(members.withColumnRenamed("set_id", "node"), "node")
    smallest = found.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    of_set = members.select(F.col("set_id").alias("node"), F.col("doc_id").alias("own")).join(found.select("node", "label"), "node", "left").join(
        smallest, "label", "left").select(F.col("node").alias("set_id"), F.coalesce("component_id", "own").alias("component_id"))
    result = materialize(rows.select("doc_id", "n", "set_id").join(of_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"), "set_id"))
    for table in (*used, groups, final):
        discard(table)
    ranks.destroy()
    return result


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep of every near-duplicate group the document with the smallest ``doc_id``.

    Documents that link with nothing stay, as do rows without ``doc_id``; of rows that
    repeat a ``doc_id`` one stays.
    """
    groups = link(docs, words, percent).select("doc_id", "component_id")
    kept = docs.join(groups.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti")
    again = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return kept
    return kept.join(again, "doc_id", "left_anti").unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
