"""Exact top-k search by inner product, with MaxScore pruning.

The dimensions of a query are its terms, and a dimension's postings are the values that the
vectors of a shard have in it. What a term can add to a score lies between two bounds, from its smallest and
largest value. A task searches its vectors shard by shard and carries each query's k best results along; the last of
them is the bar for the next shard. By it the terms, ordered by falling range, fall in two: a vector that has no more
than the least in all *essential* terms can't reach the bar with the others. So the essential
terms are added up for the whole shard, and the non-essential ones are probed only for vectors that are
still competitive. Of the tasks' best k for each query the best k are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ourives.llm.storage import materialize

QUERY_BLOCK = 20_000  # queries sent to all executors at a time, about
SHARD = 2048  # vectors searched together
STEP = 8  # non-essential terms probed between two looks at the scores
NONE = -(2**62)  # score of a place that no vector has taken yet


def essential_terms(least: np.ndarray, most: np.ndarray, bar: int) -> int:
    """How many leading terms are essential, given the least and most that each term can add.

    With the least in all of these, even the most in all others stays below ``bar``."""
    reach = np.append(0, np.cumsum(least)) + np.append(np.cumsum(most[::-1])[::-1], 0)
    return min(int((reach >= bar).sum()), len(least))


def search_shard(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
    """Bring each query's best results so far, ``scores`` and ``found`` (ids), up to date with a shard.

    Both have a row for each query, best first: higher scores, then smaller ids. A vector whose id
    is the query's ``own`` is left out."""
    k = scores.shape[1]
    low, high = vectors.min(0), vectors.max(0)
    postings = np.ascontiguousarray(vectors.T)
    for q, query in enumerate(queries):
        least, most = np.sort(np.stack([query * low, query * high]), 0)
        terms = np.argsort(least - most, kind="stable")
        least, most, bar = least[terms], most[terms], scores[q, -1]
        done = essential_terms(least, most, bar)
        if done == 0:
            continue  # no vector of the shard can reach the bar
        rest_least, rest_most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (least, most))
        alive = np.flatnonzero(ids != own[q])
        sums = (query[terms[:done]] @ postings[terms[:done]])[alive]
        while True:
            if len(alive) > k:
                bar = max(bar, np.partition(sums, len(sums) - k)[-k] + rest_least[done])
            keep = sums + rest_most[done] >= bar
            alive, sums = alive[keep], sums[keep]
            if done == len(terms) or not len(alive):
                break
            probed = terms[done : done + STEP]
            sums = sums + query[probed] @ postings[np.ix_(probed, alive)]
            done += len(probed)
        if len(alive):
            sums, near = np.append(scores[q], sums), np.append(found[q], ids[alive])
            best = np.lexsort((near, -sums))[:k]
            scores[q], found[q] = sums[best], near[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64).reshape(len(column), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For every row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner product.

    Both hold ``vec_id`` and ``vector``, an array of whole numbers. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the smaller ``vec_id``.
    A query's own ``vec_id`` isn't among its results. Rows with a null id or vector, or
    a null in it, take no part, nor do vectors of another length than the query's. A repeated row
    counts once. All queries meet all vectors, in blocks of a bounded number of queries.
    """
    sound = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    vectors = materialize(vectors.where(sound).select("vec_id", F.col("vector").cast("array<bigint>")).distinct())
    queries = materialize(queries.where(sound).select("vec_id", F.col("vector").cast("array<bigint>")).distinct())
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = None
    for block in range(blocks):
        by_length = {}
        for r in queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect():
            by_length.setdefault(len(r.vector), []).append(r)
        sent = vectors.sparkSession.sparkContext.broadcast(
            {n: (np.array([r.vec_id for r in own]), np.array([r.vector for r in own], np.int64)) for n, own in by_length.items()})

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = {n: (np.full((len(own), k), NONE), np.zeros((len(own), k), np.int64)) for n, (own, _) in sent.value.items()}
            for batch in batches:
                sizes = np.diff(batch["vector"].offsets.to_numpy())
                for size in set(sizes.tolist()) & set(best):
                    own, matrix = sent.value[size]
                    rows = np.flatnonzero(sizes == size)
                    for at in range(0, len(rows), SHARD):
                        shard = batch.take(pa.array(rows[at : at + SHARD]))
                        search_shard(matrix, own, _matrix(shard["vector"]), shard["vec_id"].to_numpy(), *best[size])
            for size, (scores, found) in best.items():
                taken = scores > NONE
                yield pa.record_batch([pa.array(np.repeat(sent.value[size][0], k)[taken.ravel()]), pa.array(found[taken]), pa.array(scores[taken])],
                                      ["query_id", "vec_id", "score"])

        found = vectors.mapInArrow(run, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
        # written at once, so that the executors hold one block of queries at a time
        found = materialize(found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
        sent.destroy()
        results = found if results is None else results.unionByName(found)
    return results
