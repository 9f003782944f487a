import random
import re
from collections import Counter

from ourives.llm.host_rules import judge_by_host

SCHEMA = "doc_id long, source string, text string, host int, words int"


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {p + k for p in range(len(words) - 2) if windows[tuple(words[p : p + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_measures_match_plain_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a b", "a b c a b c", "x x x x", "a\n\na\n b\r\nb\r\n", "é | <ß>  *", "\x0ba\x0cb"]
    texts += ["".join(rng.choice(["ab", "c", "d", " ", " ", "\n", "\t", "#", "é"]) for _ in range(rng.randrange(400))) for _ in range(200)]
    rows = [(i, None if i == 3 else f"h{i % 5}", t, 1, 1) for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in judge_by_host(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(texts):
        r = out[i]
        found = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert found == measured(text), repr(text)
        assert r.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])


def test_bad_hosts_take_their_documents_along(spark):
    clean = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(h * 100 + i, f"good{h}", clean(i) if i % 10 else "short", 1, 1) for h in range(9) for i in range(60)]
    rows += [(2000 + i, "junk", clean(i) if i % 10 == 0 else "short", 1, 1) for i in range(60)]
    rows += [(3000, "new", clean(1), 1, 1), (3001, "new", "short", 1, 1), (3002, None, clean(1), 1, 1), (None, "good1", clean(1), 1, 1)]
    out = judge_by_host(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = {r.doc_id: r.kept for r in out}
    assert len(out) == len(rows) and kept[3000] and kept[3002] and kept[None]
    assert not any(kept[2000 + i] for i in range(60))
    assert all(kept[h * 100 + i] == bool(i % 10) for h in range(9) for i in range(60))


def test_empty_and_repeated_rows(spark):
    assert judge_by_host(spark.createDataFrame([], SCHEMA)).count() == 0
    assert judge_by_host(spark.createDataFrame([(1, "a", "x", 1, 1)] * 4, SCHEMA)).count() == 4


def test_the_limit_follows_what_is_usual_among_hosts(spark):
    """A host where under half of the documents fail is rejected among clean hosts, and kept among hosts like it."""
    clean = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    shares = {f"clean{h}": 0 for h in range(8)} | {"worse": 0.45}
    alike = {f"alike{h}": 0.4 for h in range(8)} | {"worse": 0.45}
    for hosts, rejected in ((shares, {"worse"}), (alike, set())):
        rows = [(100 * n + i, h, clean(i) if i >= 100 * share else "short", 1, 1) for n, (h, share) in enumerate(hosts.items()) for i in range(100)]
        out = judge_by_host(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {r.host for r in out if not r.base_failed and not r.kept} == rejected
