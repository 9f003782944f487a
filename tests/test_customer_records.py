import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from ourives.plans.cross_sell import cross_sell_rules
from ourives.plans.history import add_snapshot, on_day, read_history
from ourives.plans.mistyped import mistyped_duplicates


def test_any_past_day_can_be_read_back(spark, tmp_path):
    rng, path, days, schema = random.Random(1), str(tmp_path / "h"), [], "tenant string, iclis string, cidas string"
    rows = [("t", str(i), None) for i in range(30)]
    for n in range(6):
        rows = [r for r in rows if rng.random() < 0.9] + [rng.choice(rows) for _ in range(3)]
        rows = [(t, i, rng.choice([c, c, c, "Rio", None])) for t, i, c in rows]
        day = dt.date(2020 + n, 1, 1)
        days.append((day, Counter(rows)))
        for _ in range(2):  # the second time changes nothing
            df = spark.createDataFrame(rows, schema)
            add_snapshot(df, path, day)
    history = read_history(spark, path, df.schema)
    for day, expected in days:
        assert Counter(map(tuple, on_day(history, day).collect())) == expected
    assert Counter(map(tuple, on_day(history, dt.date(2022, 6, 1)).collect())) == days[2][1]
    assert history.where("valid_to <= valid_from").isEmpty()
    runs = sum(1 for n, (_, d) in enumerate(days) for r in d.items() if not n or r not in days[n - 1][1].items())
    assert history.count() == runs
    with pytest.raises(ValueError, match="already reaches"):
        add_snapshot(df, path, dt.date(2021, 5, 1))


def test_adding_a_snapshot_reads_it_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for day in (1, 2):
        rows = spark.createDataFrame([(i * day,) for i in range(10)], "id long")
        add_snapshot(rows.mapInArrow(counted, rows.schema), str(tmp_path / "h"), dt.date(2020, 1, day))
    assert read.value == 20


def test_rules_match_brute_force(spark):
    rng, rows, baskets = random.Random(2), [], defaultdict(set)
    for tenant, customers in (("a", 60), ("b", 15)):
        for c in range(customers):
            for day in range(2):
                for p in set(rng.choices("pqrstuvw", weights=range(1, 9), k=rng.randrange(1, 6))) | (set("wxyz") if c % 11 == 0 else set()):
                    rows += [(tenant, f"c{c}", dt.date(2024, 1, 1 + day), rng.choice([p, p.upper()]))] * rng.choice([1, 1, 2])
                    baskets[tenant, c, day].add(p.upper())
    rows += [("a", "000000000", dt.date(2024, 1, 1), p) for p in "pqr"] * 5 + [("a", None, dt.date(2024, 1, 1), "p"), ("a", "c1", dt.date(2024, 1, 9), None)]
    want = {}
    for tenant in "ab":
        own = [b for (t, *_), b in baskets.items() if t == tenant]
        count = lambda items: sum(items <= b for b in own)
        for size in range(3, 9):
            for items in itertools.combinations(sorted(set().union(*own)), size):
                n = count(set(items))
                if n >= 3:
                    for p in items:
                        given = tuple(i for i in items if i != p)
                        share = n / count(set(given))
                        want[tenant, given, p] = n, round(share, 9), round(share / (count({p}) / len(own)), 9)
    out = cross_sell_rules(spark.createDataFrame(rows, "tenant string, Cod_Cliente string, Data date, Cod_Prod string")).collect()
    assert {(r.tenant, tuple(r.given), r["product"]): (r.baskets, round(r.confidence, 9), round(r.lift, 9)) for r in out} == want
    assert len(out) == len(want) and max(len(g) for _, g, _ in want) >= 3


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_mistyped_pairs_match_brute_force(spark):
    # invented people and numbers, mistyped at random
    rng = random.Random(3)
    typo = lambda s: s[: (k := rng.randrange(len(s)))] + rng.choice(["", "x", s[k] + "é"]) + s[k + 1 :]
    rows = []
    for i in range(60):
        person = ("t", f"p{i}", f"Ana {rng.randrange(10**6)}", f"{rng.randrange(10**11):011d}", f"{rng.randrange(10**9):09d}")
        rows.append(person)
        for k in range(rng.randrange(4)):
            t, code, name, cpf, fax = person
            for _ in range(rng.randrange(4)):
                name = typo(name)
            rows.append((t, f"{code}r{k}", rng.choice([name, name.lower() + " "]), rng.choice([cpf, typo(cpf), typo(typo(cpf)), None]), rng.choice([fax, typo(fax), "", None])))
    rows += [("t", "e1", "", "1", "1"), ("t", "e2", None, "1", "1"), ("u", "p0", *rows[0][2:]), ("t", "P0 ", *rows[0][2:])]
    clean = {(t, c.rstrip(" ").upper(), (n or "").strip(" ").upper(), (a or "").strip(" "), (f or "").strip(" ")) for t, c, n, a, f in rows}
    want = {}
    for a, b in itertools.permutations(clean, 2):
        if a[0] == b[0] and a[1] < b[1] and a[2] and b[2] and (n := edits(a[2], b[2])) <= 2 and any(x and y and edits(x, y) <= 1 for x, y in zip(a[3:], b[3:])):
            want[a[0], a[1], b[1]] = min(n, want.get((a[0], a[1], b[1]), 9))
    out = mistyped_duplicates(spark.createDataFrame(rows, "tenant string, iclis string, rclis string, cpfs string, faxs string")).collect()
    assert {(r.tenant, r.code_a, r.code_b): r.edits for r in out} == want and len(out) == len(want) > 20
