import random

import pytest

from ourives.llm.perspectives import render_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string, part int"

# All dialogue in this file is made up for the tests.


def test_each_speaker_becomes_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind.", "x", 1), (1, 2, "bo", "Hello Ana", "x", 1), (1, 1, "ana", "Hi", "x", 1), (1, 3, "ana", "é?", "x", 1), (1, 3, "ana", "é?", "x", 1)]
    out = {r.speaker: r for r in render_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {"ana", "bo"}
    assert out["ana"].text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user:bo|>\nHello Ana<|end|>\n<|assistant|>\né?<|end|>\n")
    learned = lambda r: [r.text[s.start : s.start + s.length] for s in r.learn]
    assert learned(out["ana"]) == ["Hi<|end|>\n", "é?<|end|>\n"]
    assert learned(out["bo"]) == ["Hello Ana<|end|>\n"]


def plain_python(rows, part_messages=None, system="system"):
    talks, out = {}, set()
    for conv, turn, role, text in set(rows):
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    for conv, talk in talks.items():
        talk = [m[2:] for m in sorted(set(talk))]
        parts = [talk]
        if part_messages:
            rest = [m for m in talk if m[0] != system]
            parts = [[m for m in talk if m[0] == system] + rest[k : k + part_messages] for k in range(0, len(rest), part_messages)]
        for n, part in enumerate(parts):
            for speaker in {r for r, _ in part} - {"", system}:
                text, learn = "", []
                for role, said in part:
                    text += {speaker: "<|assistant|>\n", system: "<|system|>\n", "": "<|user|>\n"}.get(role, f"<|user:{role}|>\n")
                    if role == speaker:
                        learn.append((len(text), len(said) + 8))
                    text += said + "<|end|>\n"
                out.add((conv, speaker, n, len(part), text, tuple(learn)))
    return out


@pytest.mark.parametrize("part_messages", [None, 3])
def test_random_dialogues_match_plain_python(spark, part_messages):
    rng = random.Random(2)
    said = lambda: rng.choice([None, "", "é? 😀", "Hi", "a\nlonger one " * rng.randrange(9)])
    rows = [(conv, rng.choice([None, *range(-2, 40)]), rng.choice(["system", "ana", "bo", "cy", None, ""]), said())
            for conv in [None, *range(40)] for _ in range(rng.randrange(0, 25))]
    rows += [(100, t, "ab"[t % 2], f"m{t}") for t in range(1100)] + [(100, -1, "system", "Be kind.")]  # a long one
    rows += [(101, 0, "a", f"m{t}") for t in range(1500)] + [(102, 0, "system", "alone")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:50]], SCHEMA).repartition(3)
    out = [(r.conv_id, r.speaker, r.part, r.messages, r.text, tuple(map(tuple, r.learn))) for r in render_perspectives(df, part_messages).collect()]
    assert len(out) == len(set(out)) and set(out) == plain_python(rows, part_messages)


def test_no_rows(spark):
    assert render_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
