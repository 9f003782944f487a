"""Stupid-backoff language-model scores of all documents, as joins of count tables.

A word scores the share of the occurrences of the two words before it that it follows. Where other
documents never have the three together, it scores ``backoff`` times the same share for the one word
before it, and where they never have these two, ``backoff`` times that again of its own share of all
words. Counts are those of the other documents: a text can't vouch for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ourives.llm.storage import materialize
from ourives.llm.words import shingles, word_hashes


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct runs of three words with their counts; a first word follows 0 twice."""
    for batch in batches:
        for row, hashes, bounds in word_hashes(batch["text"]):
            cols = [[], [], [], [], [], []]
            for i in range(len(bounds) - 1):
                own = np.concatenate([np.zeros(2, np.uint64), hashes[bounds[i] : bounds[i + 1]]])
                if len(own) > 2:
                    runs, at, count = np.unique(shingles(own, 3), return_index=True, return_counts=True)
                    words = (own[at + k].view(np.int64) for k in range(3))
                    for col, values in zip(cols, (np.full(len(at), row + i), runs.view(np.int64), *words, count)):
                        col.append(values)
            if cols[0]:
                rows, *values = (np.concatenate(c) for c in cols)
                yield pa.record_batch([batch["doc"].take(pa.array(rows)), *map(pa.array, values)], ["doc", "run", "first", "before", "word", "n"])


def _with_others(grams: DataFrame, *key: str) -> DataFrame:
    """Add how often other documents have each document's word runs."""
    counts = grams.groupBy(*key).agg(F.sum("n").alias("total"), F.count("*").alias("docs")).where("docs > 1").drop("docs")
    return grams.join(counts, list(key), "left").withColumn("others", F.coalesce(F.col("total") - F.col("n"), F.lit(0)))


def score(docs: DataFrame, backoff: float = 0.4) -> DataFrame:
    """Score every document (``doc_id``, ``text``) against all others.

    Returns ``doc_id``, ``n_words``, ``log_score`` (natural, summed over the words) and ``per_word``.
    A word that no other document has counts as seen half a time. Texts without words score 0 and
    have no ``per_word``. Rows that share a ``doc_id``, or have none, get one row with their
    sum, and vouch for each other.
    """
    docs = docs.select(F.col("doc_id").alias("doc"), "text")
    triples = materialize(docs.mapInArrow(
        _triples, f"doc {docs.schema['doc'].dataType.simpleString()}, run long, first long, before long, word long, n long"))
    size = float(triples.agg(F.sum("n")).first()[0] or 1)
    starts = triples.where("before = 0").agg(F.sum("n")).first()[0] or 1
    # each pair's own count, how often a word is left to it, how often it divides as the context of
    # a third word, and what the runs of three add; first words have no such run
    seen = (F.col("others") > 0) & (F.col("before") != 0)
    none = F.lit(0).cast("long")
    gain = F.when(seen, F.log(F.greatest("others", F.lit(1)))).when(F.col("before") != 0, F.log(F.lit(backoff))).otherwise(0.0)
    pairs = _with_others(triples, "run").select("doc", F.explode(F.array(
        F.struct(F.col("before"), F.col("word"), F.col("n"), F.when(seen, none).otherwise(F.col("n")).alias("left"), none.alias("divides"), (F.col("n") * gain).alias("sum")),
        F.struct(F.col("first").alias("before"), F.col("before").alias("word"), none.alias("n"), none.alias("left"), F.when(seen, F.col("n")).otherwise(none).alias("divides"), F.lit(0.0).alias("sum")),
    )).alias("p")).select("doc", "p.*").where("word <> 0").groupBy("doc", "before", "word").agg(*(F.sum(c).alias(c) for c in ("n", "left", "divides", "sum")))
    scored = _with_others(materialize(pairs), "before", "word")
    # what each word adds through pairs, and how often its own count is multiplied or divided by
    seen = F.col("others") > 0
    others = F.log(F.greatest("others", F.lit(1)))
    uses = scored.select("doc", F.explode(F.array(
        F.struct(F.col("word").alias("word"), F.col("n").alias("own"), F.when(seen, none).otherwise(F.col("left")).alias("power"),
                 (F.col("sum") - F.col("divides") * others + F.col("left") * F.when(seen, others).otherwise(F.log(F.lit(backoff / size)))).alias("sum")),
        F.struct(F.col("before").alias("word"), none.alias("own"), F.when(seen, -F.col("left")).otherwise(none).alias("power"), F.lit(0.0).alias("sum")),
    )).alias("u")).select("doc", "u.*").groupBy("doc", "word").agg(F.sum("own").alias("own"), F.sum("power").alias("power"), F.sum("sum").alias("sum"))
    uses = materialize(uses)
    words = uses.groupBy("word").agg(F.sum("own").alias("total"))
    total = F.when(F.col("word") == 0, starts - 1).otherwise(F.col("total") - F.col("own"))
    summed = uses.join(words, "word").groupBy("doc").agg(
        F.sum("own").alias("n_words"), F.sum(F.col("sum") + F.col("power") * F.log(F.greatest(total, F.lit(0.5)))).alias("log_score"))
    ids = docs.select(F.col("doc").alias("doc_id")).distinct()
    return ids.join(summed, ids["doc_id"].eqNullSafe(summed["doc"]), "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        (F.col("log_score") / F.col("n_words")).alias("per_word"))
