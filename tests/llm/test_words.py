import pyarrow as pa

from ourives.llm.words import BLOCK_BYTES, word_hashes


def hashes(*texts, lower=False):
    found = {}
    for row, own, bounds in word_hashes(pa.array(texts, pa.string()), lower):
        for i in range(len(bounds) - 1):
            found[row + i] = own[bounds[i] : bounds[i + 1]].tolist()
    return [found[i] for i in range(len(texts))]


def test_long_texts_hash_like_their_words_alone():
    words = [f"word{k}" if k % 3 else f"Ünï{k}" for k in range(200_000)] + ["x" * BLOCK_BYTES, "y" * (3 * BLOCK_BYTES + 5), "end"]
    single = [h for own in hashes(*words) for h in own]
    for separator in (" ", "\n\t "):
        short, long, after = hashes("before", separator.join(words), "after end")
        assert long == single and after[1] == single[-1]
    assert hashes("y" * (3 * BLOCK_BYTES + 5)) == [single[-2:-1]] and hashes(" " * (2 * BLOCK_BYTES)) == [[]]
    assert hashes("ABC Éa", lower=True) == hashes("abc Éa") != hashes("abc éa")


def test_twenty_megabytes_in_bounded_memory():
    import tracemalloc

    text = pa.array(["some words of a very long text " * 700_000])
    tracemalloc.start()
    (_, own, _), = word_hashes(text)
    assert len(own) == 4_900_000 and tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()
