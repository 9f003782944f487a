import random

import numpy as np

from ourives.llm.maxscore import NONE, essential_terms, search_shard, top_k

SCHEMA = "vec_id long, vector array<int>, score string, rank int"


def test_results_match_all_products(spark):
    rng = random.Random(9)
    vectors = {i: [rng.randint(-40, 40) if rng.random() < 0.6 else 0 for _ in range(20)] for i in range(900)}
    vectors |= {900 + i: vectors[i % 3] for i in range(40)}  # ties
    rows = [(i, v, "x", 1) for i, v in vectors.items()]
    odd = [(None, vectors[0], "x", 1), (2000, None, "x", 1), (2001, [1, None] * 10, "x", 1), (2002, [], "x", 1), (2003, [1, 2], "x", 1), (0, vectors[0], "x", 1)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = {}
    for r in top_k(df, df.where("vec_id % 50 = 0 OR vec_id IS NULL OR vec_id = 2003")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == {i for i in vectors if i % 50 == 0}
    for q, hits in found.items():
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        assert sorted(hits) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(1, [1, 2], "x", 1), (2, [3, 4], "x", 1)], SCHEMA)
    assert [tuple(r) for r in top_k(df, df.where("vec_id = 1")).collect()] == [(1, 1, 2, 11)]
    assert top_k(df.limit(0), df).count() == 0 and top_k(df, df.limit(0)).count() == 0


def test_only_terms_that_can_lift_a_vector_to_the_bar_are_essential():
    least, most = np.array([0, 0, 0, 0]), np.array([50, 30, 10, 5])
    # 45 can be reached without the first term, 46 can't; nothing reaches 96
    assert [essential_terms(least, most, bar) for bar in (NONE, 0, 15, 16, 45, 46, 95, 96)] == [4, 4, 3, 2, 2, 1, 1, 0]


def test_results_carried_over_many_shards_match_all_products():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-50, 50, (3000, 24)) * rng.choice([1, 1, 9], (3000, 1))
    vectors[2000:2100] = vectors[:100]
    ids, queries = rng.permutation(3000), vectors[:40]
    scores, found = np.full((40, 7), NONE), np.zeros((40, 7), np.int64)
    for at in range(0, 3000, 97):
        search_shard(queries, ids[:40], vectors[at : at + 97], ids[at : at + 97], scores, found)
    for q in range(40):
        best = sorted((-int(s), int(i)) for s, i in zip(vectors @ queries[q], ids) if i != ids[q])[:7]
        assert [(-int(s), int(i)) for s, i in zip(scores[q], found[q])] == best
