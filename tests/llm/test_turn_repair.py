import itertools
import random
import re

import numpy as np
import pytest

from ourives.llm.turn_repair import cheapest_edits, fingerprints, repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, symbol int"


def all_repairs(symbols, inserts=2):
    """The cheapest of all edits with so many insertions in a row at most, found by trying them all."""
    ways = [[]]
    for s in symbols:
        fault, more = s // 4, 5 * (s // 4 == 3)
        use = [("D", "", 2)] + [("K", "suax"[s % 4], more), ("R", "u", 1 + more), ("R", "a", 1 + more)] * (fault not in (1, 2))
        ways.append(use)
    ways.append([("", "", 0)])
    added = [[("I" * n, "".join(r), 5 * n)] for n in range(inserts + 1) for r in itertools.product("ua", repeat=n)]
    best = (10**9, "")
    for chosen in itertools.product(*ways[1:]):
        for before in itertools.product(added, repeat=len(chosen)):
            steps = [x for b, c in zip(before, chosen) for x in (*b, c)]
            if re.fullmatch("(s?(ua)+)?", "".join(r for _, r, _ in steps)):
                best = min(best, (sum(c for *_, c in steps), "".join(e for e, *_ in steps)))
    return best


def test_cheapest_edits_match_all_edits_tried():
    rng = random.Random(3)
    cases = [[]] + [[s] for s in range(16)] + [[rng.choice([0, 1, 2, 1, 2, 3, 5, 10, 13, 14, 12]) for _ in range(n)] for n, times in ((2, 60), (3, 12)) for _ in range(times)]
    for symbols in cases:
        assert cheapest_edits(np.array(symbols, np.int64)) == all_repairs(symbols), symbols


def test_long_runs_equal_single_steps():
    """A long run costs what a plain walk over all messages finds."""
    rng = random.Random(4)
    for _ in range(30):
        symbols = [s for _ in range(6) for s in [rng.choice([0, 1, 2, 3, 4, 13, 14])] * rng.choice([1, 2, 3, 50, 77])]
        steps = {0: 0}  # state: least cost; states as in "nothing, system, user, assistant"
        due = {0: 2, 1: 2, 2: 3, 3: 2}

        def insert(steps):
            for _ in range(3):
                for s, c in list(steps.items()):
                    steps[due[s]] = min(steps.get(due[s], 1e9), c + 5)
            return steps

        for x in symbols:
            after = {}
            for s, c in insert(steps).items():
                own, more = "suax"[x % 4], 5 * (x // 4 == 3)
                options = [(s, 2)]
                if x // 4 not in (1, 2):
                    options.append((due[s], 1 + more))
                    if own == "s" and s == 0:
                        options.append((1, more))
                    if own == "ua"[due[s] - 2]:
                        options.append((due[s], more))
                for to, cost in options:
                    after[to] = min(after.get(to, 1e9), c + cost)
            steps = after
        steps = insert(steps)
        cost, audit = cheapest_edits(np.array(symbols, np.int64))
        assert cost == min(steps.get(0, 1e9), steps.get(3, 1e9))
        assert len(audit.replace("I", "")) == len(symbols)


def test_a_very_long_dialogue():
    cost, audit = cheapest_edits(np.array([1] * 300_001 + [2], np.int64))
    assert cost == 150_000 and len(audit) == 300_002


def test_repaired_dialogues(spark):
    # invented messages, damaged on purpose
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "  "),
        (2, 3, "user", "One."), (2, 4, "user", "Two."), (2, None, "system", "First."),
        (3, 0, None, None), (None, 0, "user", "No id."), (None, 1, "assistant", "None either."), (4, 0, "assistant", "cut off"),
    ]
    df = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA).repartition(3)
    report, turns = repair(df)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (2, 1, 1, 0, 1, 4, "KKKDD"), 2: (0, 0, 0, 0, 1, 1, "KKR"), 3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 1, 0, 2, "D")}
    talk = {}
    for r in turns.orderBy("conv_id", "step").collect():
        talk.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert talk == {1: ["system:Be kind.", "user:Hello?", "assistant:Hi!"], 2: ["system:First.", "user:One.", "assistant:Two."],
                    None: ["user:No id.", "assistant:None either."]}
    import hashlib
    assert {r.conv_id: r.sha256 for r in fingerprints(turns).collect()} == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in talk.items()}


def test_no_rows(spark):
    report, turns = repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == fingerprints(turns).count() == 0
