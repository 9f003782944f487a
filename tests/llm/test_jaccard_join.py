import os
import random
import re

import pytest

from ourives.llm.components import components
from ourives.llm.jaccard_join import link
from ourives.session import shared_work_dir

SCHEMA = "doc_id long, text string, label int, n int, at int"


def brute_force(texts, words, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(rng, words, share):
    out = list(words)
    for _ in range(max(1, int(share * len(out)))):
        k = rng.randrange(len(out))
        out[k : k + 1] = rng.choice([[], ["New%d" % rng.randrange(9)], [out[k], "and"]])
    return out


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_components_match_brute_force(spark, words, percent):
    rng = random.Random(7)
    fresh = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    passage, texts = fresh(60), []
    for _ in range(12):  # chains of near copies, near and far
        base = fresh(rng.randrange(5, 120))
        for _ in range(12):
            texts.append(" ".join(base))
            base = edited(rng, base, rng.choice([0.005, 0.02, 0.05]))
    base = fresh(150)
    texts += [" ".join(edited(rng, base, rng.choice([0.01, 0.02, 0.04]))) for _ in range(120)]
    texts += [" ".join(passage + fresh(rng.randrange(0, 30))) for _ in range(60)]
    texts += [None, "", "  \n", "one", "One", "one two", "a b c", "A  b\tc", "same text " * 40] + ["same text " * 40] * 20
    rng.shuffle(texts)
    rows = dict(enumerate(texts, 10))
    df = spark.createDataFrame([(i, t, 1, 1, 1) for i, t in rows.items()], SCHEMA).repartition(5)
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in link(df, words, percent).collect()}
    assert out == brute_force(rows, words, percent)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", 1, 1, 1)] * 3 + [(None, "a b c d e f", 1, 1, 1), (None, None, 1, 1, 1), (7, "a b c d e f", 1, 1, 1)]
    out = link(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in out) == [
        (0, 0, 0), (0, 0, 2), (1, 1, 2), (1, 1, 2), (1, 1, 2), (7, 1, 2)]
    assert link(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_the_result_stays_on_disk(spark):
    folder = shared_work_dir(spark).removeprefix("file:")
    base = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(base[: 60 - k % 3]), 1, 1, 1) for k in range(9)]
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    out = link(spark.createDataFrame(rows, SCHEMA))
    kept = {f.rsplit("/", 2)[1] for f in out.inputFiles()}
    assert {f for f in set(os.listdir(folder)) - before if f.startswith("corpus-")} == kept
    assert {r.component_id for r in out.collect()} == {0}


def test_components_of_chains_and_stars(spark):
    order = list(range(40))
    random.Random(8).shuffle(order)
    edges = list(zip(order, order[1:])) + [(100, k) for k in range(101, 160)] + [(200, 200), (201, 202), (202, 201)]
    out = {r.node: r.label for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**{i: 0 for i in range(40)}, **{i: 100 for i in range(100, 160)}, 201: 201, 202: 201}
