import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ourives.llm.packing import pack
from ourives.llm.tokens import SPECIAL, default_folder, encoder

SCHEMA = "doc_id long, source string, text string, offset int"


def exact_tokenizer():
    return Tokenizer.from_file(f"{default_folder()}/byte_bpe_50k.json")


def check_pieces(docs, pieces, length):
    """Every id in one piece, pieces gapless in full sequences; returns tokens per (sequence, source)."""
    exact = exact_tokenizer()
    ids = {d: np.array(exact.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for d, _, t in docs}
    covered, sequences, mix = defaultdict(list), defaultdict(list), Counter()
    for p in pieces:
        own = ids[p.doc_id]
        assert p.doc_tokens == len(own) and p.length > 0
        assert p.ids_crc32 == zlib.crc32(own[p.start : p.start + p.length].tobytes())
        covered[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
        mix[p.sequence_id, p.source] += p.length
    for found, sizes in ((covered, {d: len(i) for d, i in ids.items()}), (sequences, None)):
        for k, spans in found.items():
            at = 0
            for begin, size in sorted(spans):
                assert begin == at, (k, sorted(spans))
                at += size
            assert at == (sizes[k] if sizes else length) or not sizes and k == max(sequences)
    assert set(covered) == set(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    return mix


def test_every_token_lands_once_and_sequences_hold_the_mixture(spark):
    rng = np.random.default_rng(1)
    docs = [(i, f"s{0 if i % 3 else i % 7}", " ".join(rng.choice(["stone", "ring", "Gold,", "prata\n", "x1"], rng.integers(0, 400)))) for i in range(150)]
    docs += [(1000, None, "no source"), (1001, "s1", None), (1002, "s1", ""), (1003, "s2", "gold " * 3000)]
    df = spark.createDataFrame([(*d, 1) for d in docs], SCHEMA).repartition(5)
    pieces = pack(df, default_folder(), length=128, packet=16).collect()
    mix = check_pieces(docs, pieces, 128)
    totals = Counter()
    for (_, source), n in mix.items():
        totals[source] += n
    last = max(s for s, _ in mix)
    for source, total in totals.items():
        share = 128 * total / sum(totals.values())
        for s in range(1, last - 8):
            assert abs(mix[s, source] - share) <= 16 * len(totals)  # a packet for each source


def test_windows_hold_the_proportions_of_many_sources(spark):
    # made-up texts of 20 sources, the first with about a third of all tokens
    docs = [(i, f"s{0 if i % 3 == 0 else i % 20:02d}", "gold ring " * (20 + i * 37 % 300)) for i in range(600)]
    pieces = pack(spark.createDataFrame([(*d, 1) for d in docs], SCHEMA).repartition(6), default_folder()).collect()
    mix = check_pieces(docs, pieces, 1024)
    totals, last = Counter(), max(s for s, _ in mix)
    for (_, source), n in mix.items():
        totals[source] += n
    assert len(totals) == 20 and last > 100
    for source, total in totals.items():
        share = total / sum(totals.values())
        for window in (1, 5, 20, 60):
            for first in range(last - 20 - window):
                held = sum(mix[s, source] for s in range(first, first + window))
                assert abs(held - share * window * 1024) <= 256 * (1 + 20 * share) + 1024 * share


def test_shares_hold_until_a_source_runs_out(spark):
    docs = [(i, "ab"[i % 2], "gold ring " * 50) for i in range(40)]
    df = spark.createDataFrame([(*d, 1) for d in docs], SCHEMA)
    mix = check_pieces(docs, pack(df, default_folder(), {"a": 3.0, "b": 1.0}, length=128, packet=32).collect(), 128)
    assert all(abs(mix[s, "a"] - 96) <= 32 for s in range(10))


@pytest.mark.parametrize("rows", [[], [(None, None, None, 1)], [(5, "a", "gold", 1)] * 3])
def test_odd_rows(spark, rows):
    out = pack(spark.createDataFrame(rows, SCHEMA), default_folder()).collect()
    assert len(out) == len(rows)
    assert sorted(p.offset for p in out) == [i * (2 if rows[0][2] else 1) for i in range(len(rows))]


def test_ids_equal_the_vocabularys_own_tokenizer():
    long = "Gold ring, 18 k. " * 70_000
    texts = [None, "", " ", "a  b", f"one{SPECIAL}two {SPECIAL}", SPECIAL * 2, f"x {SPECIAL} y", "<|endoftext", "tab\tand\n\nlines ", "anéis de ouro", long]
    exact = exact_tokenizer()
    for text, ids in zip(texts, encoder(default_folder()).encode(pa.array(texts))):
        assert ids.tolist() == exact.encode(text or "", add_special_tokens=False).ids, (text or "")[:40]
