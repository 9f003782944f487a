"""Mix sources to target weights, to the word.

Every source's documents are dealt to shards, as many as the source needs, and form a ring
of words in a seeded order in each. The words of the mix are dealt to the sources one by one,
each to the source with the highest quotient weight / (2 * words + 1) (Sainte-Lague), and each
source's words to its shards in the same way. A shard then takes that many neighbouring
words from its ring, starting at a seeded one: all but two of its documents are taken
whole, the same number of times or once more. So a small source meets its target as
closely as a large one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ourives.llm.storage import materialize

SHARDS = 1 << 12  # shards of a source, at most
SHARD_DOCS = 512


def apportion(weights: np.ndarray, words: int, most: np.ndarray | None = None) -> np.ndarray:
    """Words per weight when each next word goes to the highest quotient
    weight / (2 * own words + 1); on ties to the first. None gets over ``most``.

    The result equals rounding all weights by one common divisor, so the divisor
    is narrowed down first and only the last few words are dealt singly.
    """
    weights = np.asarray(weights, float)
    most = np.full(len(weights), words) if most is None else np.asarray(most, np.int64)
    words = int(min(words, most[weights > 0].sum()))
    low, high = 0.0, 1.0

    def given(rate: float) -> np.ndarray:
        return np.minimum(most, np.floor(weights * rate + 0.5)).astype(np.int64)

    while words and given(high).sum() < words:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if given(middle).sum() <= words else (low, middle)
    quotas = given(low) if words else np.zeros(len(weights), np.int64)
    while quotas.sum() < words:
        quotas[np.argmax(np.where(quotas < most, weights / (2 * quotas + 1), -1))] += 1
    return quotas


def capped_targets(sizes: np.ndarray, weights: np.ndarray, repeats: int) -> np.ndarray:
    """Share the sum of ``sizes`` by weight; no target is over ``repeats`` times
    its size, and what that leaves is shared among the others by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (targets > repeats * sizes)
        if not over.any():
            break
        targets[over] = repeats * sizes[over]
        open_ &= ~over
    return targets


def _shard_quotas(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("shard", ignore_index=True)
    cells["quota"] = apportion(cells["shard_size"].to_numpy(), int(cells["words"].iloc[0]), cells["most"].to_numpy())
    return cells[["source", "shard", "shard_size", "source_size", "target", "quota"]]


def mix(docs: DataFrame, weights: Callable[[list[str | None]], list[float]], repeats: int = 3, seed: int = 0) -> DataFrame:
    """Say how many words of every document (``doc_id``, ``source``, ``text``) a mix takes.

    ``weights`` gets the sources, ordered by code point with null last, and gives their
    weights. The mix is as large as the corpus; no source and no document is
    taken more than ``repeats`` times.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (the source's
    words in the mix), ``taken`` (words taken, repeats counted), ``first`` and ``extra``:
    the document is taken ``taken // size`` times whole, and ``extra`` words, fewer than all,
    from word ``first`` on once more, going on from its start after its last word. ``row`` is a hash of
    the seed and the whole row, by which ``take`` finds it again.

    A null or empty text has size 0 and nothing taken. Rows without a source are a source of
    their own; rows without ``doc_id`` and repeated rows are taken like others. The
    result depends on the rows alone, not on their order or partitions. The driver
    holds one row for each source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("order")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source))
    sizes = np.array([r["size"] for r in totals], np.int64)
    targets = capped_targets(sizes, np.array(weights([r.source for r in totals]), float), repeats)
    quotas = apportion(targets, round(targets.sum()), repeats * sizes)

    spark = docs.sparkSession
    kind = sized.schema["source"].dataType.simpleString()
    plan = spark.createDataFrame(
        [(r.source, int(s), float(t), int(q), min(SHARDS, -(-r.docs // SHARD_DOCS))) for r, s, t, q in zip(totals, sizes, targets, quotas)],
        f"source {kind}, source_size long, target double, words long, shards long")
    sized = sized.alias("d").join(F.broadcast(plan).alias("p"), F.expr("d.source <=> p.source")).selectExpr(
        "d.*", "CAST(pmod(order, shards) AS int) AS shard")
    cells = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    cells = cells.alias("c").join(F.broadcast(plan).alias("p"), F.expr("c.source <=> p.source")).selectExpr(
        "c.source", "shard", "shard_size", "source_size", "target", "words", f"shard_size * {repeats} AS most")
    cells = materialize(cells.groupBy("source").applyInPandas(
        _shard_quotas, f"source {kind}, shard int, shard_size long, source_size long, target double, quota long"))

    ring = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("at", F.coalesce(F.sum("size").over(ring), F.lit(0)))
    return (
        placed.alias("d").join(cells.alias("c"), F.expr("d.source <=> c.source AND d.shard = c.shard"))
        .selectExpr("doc_id", "size", "source_size", "target", "at", "shard_size", "order",
                    "CASE WHEN shard_size > 0 THEN quota DIV shard_size ELSE 0 END AS rounds",
                    "CASE WHEN shard_size > 0 THEN quota % shard_size ELSE 0 END AS run",
                    f"CASE WHEN shard_size > 0 THEN pmod(xxhash64({seed}, d.source, d.shard), shard_size) ELSE 0 END AS begin")
        # the run covers [begin, begin + run) of the ring, which may pass its end
        .selectExpr("*", "greatest(0, least(at + size, begin + run) - greatest(at, begin)) AS ahead",
                    "greatest(0, least(at + size, begin + run - shard_size) - at) AS wrapped")
        .selectExpr("doc_id", "size", "source_size", "target", "size * rounds + ahead + wrapped AS taken",
                    "CASE WHEN ahead > 0 AND ahead + wrapped < size THEN greatest(0, begin - at) ELSE 0 END AS first",
                    "CASE WHEN ahead + wrapped < size THEN ahead + wrapped ELSE 0 END AS extra", "order AS row")
    )


def take(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of a mix as ``mix`` planned it with the same seed: each as often as it is
    taken, the last time perhaps only in part. Columns are those of ``docs``.

    Documents of which nothing is taken, as empty ones, go. Rows that are equal in ``doc_id``,
    ``source`` and ``text`` are all taken as the plan says for one of them.
    """
    one = plan.where("taken > 0").groupBy("row").agg(F.min(F.struct("size", "taken", "first", "extra")).alias("mix"))
    both = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("row")).join(one, "row")
    whole = F.array_repeat(F.lit(False), (F.expr("mix.taken DIV mix.size")).cast("int"))
    part = F.when(F.col("mix.extra") > 0, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    both = both.withColumn("cut", F.explode(F.concat(whole, part)))
    # words with the blanks after them
    pieces = r"split(regexp_replace(doc.text, '^[\\x20\\x09-\\x0D]+', ''), '(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])')"
    wrapped = "greatest(0, mix.first + mix.extra - mix.size)"
    text = F.expr(f"CASE WHEN cut THEN concat(array_join(slice({pieces}, int(mix.first + 1), int(mix.extra - {wrapped})), ''), "
                  f"CASE WHEN {wrapped} > 0 THEN concat('\\n', array_join(slice({pieces}, 1, int({wrapped})), '')) ELSE '' END) ELSE doc.text END")
    return both.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
