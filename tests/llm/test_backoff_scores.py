import math
import random
from collections import Counter

import pytest

from ourives.llm.backoff_scores import score

SCHEMA = "doc_id long, text string, n int, word int"


def test_scores_match_plain_counts(spark):
    rng = random.Random(11)
    texts = {i: " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(1, 60))) for i in range(120)}
    texts |= {500: None, 501: "", 502: "unheard of"}
    texts |= {600 + i: "the gold ring was sold" for i in range(3)} | {610: "gold ring was the gold ring"}
    triples, pairs, words = {}, {}, {}
    for i, t in texts.items():
        own = (t or "").split()
        pairs[i], words[i] = Counter(zip([None, *own], own)), Counter(own)
        triples[i] = Counter(zip([None, None, *own], [None, *own], own))
        words[i][None] = int(bool(own))
    all_triples, all_pairs, all_words = sum(triples.values(), Counter()), sum(pairs.values(), Counter()), sum(words.values(), Counter())
    size = sum(all_pairs.values())
    out = {r.doc_id: r for r in score(spark.createDataFrame([(i, t, 1, 1) for i, t in texts.items()], SCHEMA).repartition(3)).collect()}
    assert set(out) == set(texts)
    for i in texts:
        expected = 0.0
        other = lambda w: max(0.5, all_words[w] - words[i][w])
        for (first, before, word), n in triples[i].items():
            three = all_triples[first, before, word] - triples[i][first, before, word]
            two = all_pairs[before, word] - pairs[i][before, word]
            if before and three:
                expected += n * math.log(three / (all_pairs[first, before] - pairs[i][first, before]))
            else:
                expected += n * math.log((0.4 if before else 1) * (two / other(before) if two else 0.4 * other(word) / size))
        assert out[i].n_words == sum(pairs[i].values())
        assert out[i].log_score == pytest.approx(expected, abs=1e-6)


def test_odd_rows(spark):
    assert score(spark.createDataFrame([], SCHEMA)).count() == 0
    out = score(spark.createDataFrame([(1, "a b", 1, 1)] * 3 + [(None, "a b", 1, 1), (None, None, 1, 1)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in out) == [(0, 2), (1, 6)]
