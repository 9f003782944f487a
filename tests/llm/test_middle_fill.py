import hashlib
import random

import numpy as np

from ourives.llm.middle_fill import RankIndex, rearrange, restore

SCHEMA = "doc_id long, text string, n int, form string, output int"


def plain_python(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(5)
    letters = ["abc def ", "éüñ ß", "漢字かな", "😀🎉", "é‍"]
    found = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(0, 400))) for _ in range(300)]
    return found + [None, "", "a", "<", "<P", "a <M> b", "P><S", "<<P", "\n\n", "\r\x00x"] + ["same text"] * 5 + ["漢" * 200_000 + "a" * 300_000 + "é😀" * 50_000]


def test_output_matches_plain_python_and_restores(spark):
    rows = [(i if i % 50 else None, t, 1, "x", 1) for i, t in enumerate(texts())]
    out = rearrange(spark.createDataFrame(rows, SCHEMA).repartition(3))
    out = out.withColumn("restored", restore(out.output, out.form)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:]))
    expected = sorted(((i, *plain_python(i, t), t or "") for i, t, *_ in rows), key=key)
    assert sorted(map(tuple, out), key=key) == expected
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert rearrange(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_finds_every_character():
    for text in ["", "plain", "é" * 70_000 + "x" * 70_000 + "漢😀a" * 30_000, *(t or "" for t in texts()[:50])]:
        index = RankIndex(np.frombuffer(text.encode(), np.uint8))
        starts = np.cumsum([0] + [len(c.encode()) for c in text])
        assert (index.find(np.arange(len(text) + 1)) == starts).all()
    assert len(RankIndex(np.frombuffer(b"a" * 60_000, np.uint8)).first) == 1
