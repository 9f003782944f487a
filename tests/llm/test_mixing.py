import numpy as np
import pytest

from ourives.llm.mixing import apportion, capped_targets, mix, take

SCHEMA = "doc_id long, source string, text string, size int"


def one_by_one(weights, blocks, most):
    quotas = [0] * len(weights)
    for _ in range(min(blocks, sum(m for m, w in zip(most, weights) if w > 0))):
        best = max((i for i in range(len(weights)) if quotas[i] < most[i]), key=lambda i: (weights[i] / (2 * quotas[i] + 1), -i))
        quotas[best] += 1
    return quotas


def test_apportion_deals_to_the_highest_quotient():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 8))
        weights, most = rng.integers(1, 50, n).astype(float), rng.integers(0, 40, n)
        blocks = int(rng.integers(0, 60))
        assert apportion(weights, blocks, most).tolist() == one_by_one(weights, blocks, most)


def test_targets_stop_at_the_cap():
    assert capped_targets([10, 100, 100], [4, 1, 1], 3).tolist() == [30, 90, 90]
    assert capped_targets([], [], 3).tolist() == []


def test_mix_meets_targets_and_is_repeatable(spark):
    rng = np.random.default_rng(2)
    rows = [(i, f"s{i % 4 if i % 3 else 0}", "gold " * int(rng.integers(1, 300)), 1) for i in range(2000)]
    rows += [(5000, None, "gold " * 90, 1), (5001, None, None, 1), (5002, "s1", "", 1)]
    rows += [(6000 + i, "tiny", "gold   ring\n", 1) for i in range(3)]
    weights = lambda names: [1 + i % 3 for i in range(len(names))]
    df = spark.createDataFrame(rows, SCHEMA)
    out = mix(df, weights).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, mix(df.repartition(7, "text"), weights).collect()))
    assert len(out) == len(rows)
    source, taken, seen = {r[0]: r[1] for r in rows}, {}, {}
    for r in out:
        assert r["size"] == len((rows[r.doc_id][2] if r.doc_id < 2000 else "x " * r["size"]).split(" ")) - 1
        assert 0 <= r.taken <= 3 * r["size"] and r.extra <= r["size"]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        seen[source[r.doc_id]] = r.target, r.source_size
    for name, (target, size) in seen.items():
        assert target <= 3 * size + 1e-6
        assert abs(taken[name] - target) <= 1, name
    assert abs(sum(t for t, _ in seen.values()) - sum(s for _, s in seen.values())) < 1e-6


def test_small_sources_beside_a_very_large_one(spark):
    large = spark.range(8_000).selectExpr("id AS doc_id", "'large' AS source", "repeat('a ', 5000) AS text", "1 AS size")
    small = spark.range(300).selectExpr("-id - 1 AS doc_id", "'small' AS source", "repeat('b ', 10) AS text", "1 AS size")
    tiny = spark.range(50).selectExpr("-id - 1000 AS doc_id", "concat('tiny', id) AS source", "'gold ring' AS text", "1 AS size")
    plan = mix(large.union(small).union(tiny), lambda names: [1.0 if n == "large" else 5.0 for n in names])
    out = plan.where("doc_id < 0").collect()
    assert len(out) == 350 and all(r.taken == 3 * r["size"] for r in out)
    assert plan.selectExpr("sum(taken) AS taken", "sum(size) AS size").where("taken = size").count() == 1


@pytest.mark.parametrize("rows", [[], [(None, None, None, 1)], [(1, "a", "gold ring", 1)] * 3])
def test_odd_rows(spark, rows):
    out = mix(spark.createDataFrame(rows, SCHEMA), lambda names: [1.0] * len(names)).collect()
    assert len(out) == len(rows) and all(r.taken <= 3 * r["size"] for r in out)


def test_taken_documents_hold_the_planned_words(spark):
    rows = [(i, f"s{i % 3}", " " * (i % 2) + "".join(f"w{i}x{k}{' ' if k % 5 else chr(10)}" for k in range(5 + i % 90)), 1) for i in range(200)]
    rows += [(None, "s1", "gold ring", 1), (900, "s1", None, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    plan = mix(df, lambda names: [1.0, 2.0, 5.0][: len(names)])
    taken = {r.doc_id: r.taken for r in plan.collect()}
    out, words = take(df, plan), {}
    assert out.columns == df.columns
    for r in out.collect():
        words.setdefault(r.doc_id, []).extend(r.text.split())
        assert r.doc_id is None or set(r.text.split()) <= set(rows[r.doc_id][2].split())
    assert {d: len(w) for d, w in words.items()} == {d: n for d, n in taken.items() if n}
    for w in words.values():  # no word twice more often than another
        assert max(map(w.count, w)) - min(map(w.count, w)) <= 1


def test_taking_with_clashing_columns_and_without_ids(spark):
    rows = [(None, f"s{i % 2}", f"w{i} " * (3 + i % 7), i, "cut", "mix", i) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, row int, cut string, mix string, size int")
    plan = mix(df, lambda names: [1.0, 3.0])
    out = take(df, plan).collect()
    assert {(r.cut, r.mix) for r in out} == {("cut", "mix")} and all(r.text.split()[0] == f"w{r.row}" for r in out)
    assert sum(len(r.text.split()) for r in out) == plan.selectExpr("sum(taken)").first()[0]
