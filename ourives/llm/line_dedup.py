"""Drop lines that many documents repeat, such as menus, footers and boilerplate.

Documents are taken in batches, those with the largest ids first. What earlier batches hold is
kept as sorted runs of line hashes: a new batch is merged against them, only its lines that no
run holds stay, and these become a run of their own. When a level has enough runs, they
are merged into one run of the next level, so a batch never meets more than a few runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.llm.batches import by_bytes
from ourives.llm.storage import delete_at_exit, materialize, new_folder


class SortedRuns:
    """Line hashes that earlier batches hold, in runs sorted and bucketed by hash.

    Runs of a level are merged into one of the next when there are ``fan_out`` of them.
    """

    def __init__(self, spark: SparkSession, fan_out: int = 4):
        self.spark, self.fan_out, self.levels = spark, fan_out, [[]]
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame) -> str:
        name, path = f"line_run_{uuid.uuid4().hex}", new_folder(self.spark)
        rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key").option("path", path).saveAsTable(name)
        delete_at_exit(self.spark, path)
        return name

    def add(self, rows: DataFrame) -> None:
        """Keep the rows (``key`` and others) whose key is in no run as a new run."""
        for level in self.levels:
            for run in level:
                rows = rows.join(self.spark.table(run).hint("merge"), "key", "left_anti")
        self.levels[0].append(self._write(rows))
        for depth, level in enumerate(self.levels):
            if len(level) < self.fan_out:
                break
            merged = self._write(self._union(level))
            self._forget(level)
            self.levels[depth] = []
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(merged)

    def _union(self, runs: list[str]) -> DataFrame:
        first, *others = map(self.spark.table, runs)
        for other in others:
            first = first.unionByName(other)
        return first

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")

    def close(self) -> DataFrame:
        """All rows as one table; the runs can't be used any more."""
        runs = [run for level in self.levels for run in level]
        rows = materialize(self._union(runs))
        self._forget(runs)
        return rows


def _line_key(line: bytes, min_chars: int) -> bytes | None:
    """A hash of the line without outer blanks and without the case of A to Z; None if it is short."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def drop_common_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 8, fan_out: int = 4) -> DataFrame:
    """Drop the lines that at least ``min_docs`` documents of ``docs`` (``doc_id``, ``text``) hold.

    Lines end at each newline and are compared without blanks at their ends and without the case
    of A to Z. Those of fewer than ``min_chars`` characters always stay, and so do all
    of a common line's occurrences in the document with the largest ``doc_id`` that holds it.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text``, one row per row. A null or
    empty text is one empty line. Rows that share a ``doc_id`` count as one document; rows without
    one aren't counted and keep all lines. ``doc_id`` must be a number. ``batches`` changes the work, not the
    result. Lines are told apart by 128-bit hashes.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")

    def keys(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(found, 1 << 20):
            rows, own = [], []
            for row, text in enumerate(batch["text"].cast(pa.binary())):
                of_text = {_line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                rows += [row] * len(of_text)
                own += of_text
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "key": pa.array(own, pa.binary())})

    lines = materialize(docs.where("doc_id IS NOT NULL").mapInArrow(keys, f"doc_id {kind}, key binary"))
    common = lines.groupBy("key").agg(F.count_distinct("doc_id").alias("docs")).where(F.col("docs") >= min_docs).select("key")
    lines = materialize(lines.join(common, "key", "left_semi"))

    bounds = lines.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    edges = [None, *sorted(set(bounds)), None]
    runs = SortedRuns(spark, fan_out)
    for low, high in reversed(list(zip(edges, edges[1:]))):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") >= low)
        if high is not None:
            batch = batch.where(F.col("doc_id") < high)
        runs.add(batch.groupBy("key").agg(F.max("doc_id").alias("doc_id")))
    dropped = lines.join(runs.close(), ["doc_id", "key"], "left_anti").groupBy("doc_id").agg(F.collect_list("key").alias("dropped"))

    def shorten(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(found, 1 << 20):
            counts, texts = [], []
            for text, gone in zip(batch["text"].cast(pa.binary()), batch["dropped"]):
                old = (text.as_py() or b"").split(b"\n")
                gone = set(gone.as_py() or ())
                kept = [line for line in old if _line_key(line, min_chars) not in gone] if gone else old
                counts.append((len(old), len(old) - len(kept)))
                texts.append(b"\n".join(kept))
            counts = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_lines": pa.array(counts[:, 0]), "n_dropped": pa.array(counts[:, 1]),
                                   "text": pa.array(texts, pa.binary())})

    left = docs.join(dropped, "doc_id", "left").select("text", "dropped", "doc_id").mapInArrow(
        shorten, f"doc_id {kind}, n_lines long, n_dropped long, text binary")
    return left.withColumn("text", F.col("text").cast("string"))
