"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of characters other than space, tab, newline, vertical tab, form
feed and carriage return. The hash of a word is a polynomial over its bytes, so
one running sum over a block of texts gives the hashes of all words in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from ourives.llm.batches import text_bytes

BLOCK_BYTES = 1 << 18  # text hashed at a time; bounds the memory of a task
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@cache
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@cache
def _powers(base: int) -> np.ndarray:
    """base**0 .. base**BLOCK_BYTES, modulo 2**64."""
    steps = np.full(BLOCK_BYTES + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _sums(data: np.ndarray, lower: bool) -> np.ndarray:
    """Running sums of the polynomial over a block's bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes(lower)[data] * _powers(_BASE)[: len(data)], out=total[1:])
    return total


def _hash_block(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and where the words of each text begin in them."""
    size = len(data)
    space = _SPACE[data]
    before, after = np.ones(size + 1, bool), np.ones(size + 1, bool)
    before[1:] = space
    after[:size] = space
    before[offsets] = True
    after[offsets] = True
    starts = np.flatnonzero(~space & before[:size])
    ends = np.flatnonzero(~space & after[1:]) + 1
    total = _sums(data, lower)
    hashes = mix((total[ends] - total[starts]) * _powers(pow(_BASE, -1, 1 << 64))[starts])
    return hashes, np.searchsorted(starts, offsets)


def _hash_long(data: np.ndarray, lower: bool) -> np.ndarray:
    """Hashes of all words of one text of any length, block by block."""
    found, at = [], 0
    while at < len(data):
        block = data[at : at + BLOCK_BYTES]
        spaces = np.flatnonzero(_SPACE[block]) if at + len(block) < len(data) else [len(block) - 1]
        if len(spaces):  # whole words up to the last blank
            block = block[: spaces[-1] + 1]
            found.append(_hash_block(block, np.array([0]), lower)[0])
            at += len(block)
            continue
        total, shift = 0, 1  # a word longer than a block: its polynomial is summed up in parts
        while at < len(data):
            block = data[at : at + BLOCK_BYTES]
            end = int(np.argmax(_SPACE[block])) if _SPACE[block].any() else len(block)
            total = (total + shift * int(_sums(block[:end], lower)[-1])) % (1 << 64)
            shift = shift * pow(_BASE, end, 1 << 64) % (1 << 64)
            at += end
            if end < len(block):
                break
        found.append(mix(np.array([total], np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, hashes, bounds)`` for blocks of rows: the words of the
    block's i-th row are ``hashes[bounds[i]:bounds[i + 1]]``. Null has no words."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        own = offsets[row : end + 1]
        if own[0] == own[-1]:
            yield row, np.zeros(0, np.uint64), np.zeros(len(own), np.int64)
        elif own[-1] - own[0] > BLOCK_BYTES:
            hashes = _hash_long(data[own[0] : own[-1]], lower)
            yield row, hashes, np.array([0, len(hashes)])
        else:
            yield row, *_hash_block(data[own[0] : own[-1]], own - own[0], lower)
        row = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order and with repeats; of fewer
    words, one for the whole sequence; of none, none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + words[k : k + n])
    return out
