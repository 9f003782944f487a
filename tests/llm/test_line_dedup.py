import random
import re

import pytest

from ourives.llm.line_dedup import SortedRuns, drop_common_lines

SCHEMA = "doc_id long, text string, key int, dropped int, n_lines int"


def brute_force(rows, min_docs=3, min_chars=20):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [l for l in lines if i is None or len(key(l)) < min_chars or len(holders[key(l)]) < min_docs or max(holders[key(l)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches, fan_out", [(1, 4), (7, 2)])
def test_matches_brute_force(spark, batches, fan_out):
    rng = random.Random(6)
    pool = [f"  Common line {'é' * rng.randrange(12)} number {k}" for k in range(40)] + ["short", "", "ééééééééééééééééééé", "éééééééééééééééééééé", "\x85 odd blank at the ends \x85"]
    own = lambda: rng.choice(pool) if rng.random() < 0.5 else f"line {rng.random()} of its own"
    vary = lambda line: rng.choice([line, line.upper(), line + " \t", line.lower(), "\r" + line])
    rows = [(i, "\n".join(vary(own()) for _ in range(rng.randrange(0, 12)))) for i in range(200)]
    rows += [(500, pool[0] + "\n" + pool[0])] * 3 + [(None, pool[0]), (None, None), (501, None), (502, ""), (503, "\n"), (504, (pool[1] + "\n") * 50_000)]
    df = spark.createDataFrame([(*r, 1, 1, 1) for r in rows], SCHEMA).repartition(4)
    out = drop_common_lines(df, batches=batches, fan_out=fan_out).collect()
    assert sorted(map(tuple, out), key=str) == brute_force(rows)


def test_no_rows(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_keep_the_first_row_of_each_key(spark):
    runs = SortedRuns(spark, fan_out=2)
    for batch in range(7):
        runs.add(spark.createDataFrame([(k, batch) for k in range(batch, batch + 5)], "key int, batch int"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert {r.key: r.batch for r in runs.close().collect()} == {k: max(0, k - 4) for k in range(11)}
