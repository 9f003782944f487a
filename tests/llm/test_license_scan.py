import random

import pytest

from ourives.llm.license_scan import scan, templates

SCHEMA = "doc_id long, text string, license int, words int"
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}


def test_notices_are_found_wherever_they_stand(spark):
    rows, expected = [], set()
    for n, (name, notice) in enumerate(NOTICES.items()):
        for shift in range(30):
            text = "gold " * shift + notice.upper() + " ring" * (shift % 7)
            rows.append((100 * n + shift, text, 1, 1))
            expected.add((100 * n + shift, name))
    rows += [(900, "This work is licensed under the terms of a contract", 1, 1), (901, None, 1, 1), (902, "", 1, 1), (903, "gold " * 90_000, 1, 1)]
    rows += [(None, NOTICES["MIT"] + "\n" + NOTICES["Apache-2.0"], 1, 1)]
    out = scan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.license) for r in out} == expected | {(None, "MIT"), (None, "Apache-2.0")}
    assert len(out) == len(expected) + 2 and all(r.containment >= 0.8 for r in out)


def test_altered_long_notices(spark):
    words = [f"w{i}" for i in range(120)]
    texts = {0: words, 1: words[:60] + ["other"] + words[61:], 2: words[:60] + ["x"] * 60, 3: [w for w in words if w != "w7"]}
    rows = [(i, "start here " + " ".join(t) + " end", 1, 1) for i, t in texts.items()]
    out = {r.doc_id: r.containment for r in scan(spark.createDataFrame(rows, SCHEMA), {"own": " ".join(words)}).collect()}
    assert set(out) == {0, 1, 3} and out[0] == 1
    assert scan(spark.createDataFrame([], SCHEMA)).count() == 0 and scan(spark.createDataFrame(rows, SCHEMA), {}).count() == 0


@pytest.mark.parametrize("every", [0, 45])
def test_common_licences_are_told_apart_also_altered(spark, every):
    rows, expected = [], set()
    for i, (name, text) in enumerate(templates()):
        words = text.split()
        if every:  # altered for the test
            words = ["altered" if k % every == 20 and not any(c.isdigit() for c in w) and w.islower() else w for k, w in enumerate(words)]
        rows.append((i, "gold ring " * 40 + " ".join(words) + " gold" * 50, 1, 1))
        expected.add((i, name))
    assert {(r.doc_id, r.license) for r in scan(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_statements_name_licences_unless_they_deny_them(spark):
    said = {
        "available under the terms of the GNU Lesser General Public License, version 2.1": {"LGPL-2.1"},
        "shared under the Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        "It is distributed under the GPL, version 2, and parts are licensed under the MIT License": {"GPL-2.0", "MIT"},
        "released under the 3-Clause BSD License": {"BSD-3-Clause"},
        "This is not under the GPL version 3": set(),
        "Under no circumstances use the MIT License": set(),
        "The code is not released under the MIT License": set(),
        "He sat under a tree. The MIT license came later": set(),
        "under the terms of the contract": set(),
    }
    out = scan(spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(said)], SCHEMA)).collect()
    assert {(r.doc_id, r.license) for r in out} == {(i, n) for i, names in enumerate(said.values()) for n in names}
    assert all(r.stated and r.containment == 1 for r in out)


def test_recall_against_brute_force(spark):
    """Every document that holds enough of a template, however it was altered, is retrieved by the bands."""
    rng = random.Random(9)
    notices = {f"own{n}": " ".join(f"t{n}w{rng.randrange(400)}" for _ in range(size)) for n, size in enumerate([35, 60, 120, 400, 900])}
    shingles = lambda words: {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    rows, expected = [], set()
    for i in range(400):
        name = rng.choice(list(notices))
        words = notices[name].split()
        for _ in range(rng.randrange(1 + len(words) // 20)):
            words[rng.randrange(len(words))] = "altered"
        if len(shingles(words) & shingles(notices[name].split())) >= 0.8 * len(shingles(notices[name].split())):
            expected.add((i, name))
        rows.append((i, " ".join(["gold"] * rng.randrange(40) + words + ["ring"] * rng.randrange(40)), 1, 1))
    found = {(r.doc_id, r.license) for r in scan(spark.createDataFrame(rows, SCHEMA), notices).collect()}
    assert found <= expected and len(expected) > 200
    assert len(found) >= 0.99 * len(expected)
