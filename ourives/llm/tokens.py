"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How the vocabulary's tokenizer cuts text before merging bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = "<|endoftext|>"
LONG = 1 << 20  # bytes of a text that is encoded by itself, which takes less memory

# Text in which a blank stands alone between two visible characters can be cut
# before each blank without changing its tokens.
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_IRREGULAR = rf"^ | $| {_WHITE}|{_WHITE} |{SPECIAL.replace('|', '[|]')}"


class TextEncoder:
    """Gives the ids that the vocabulary's own tokenizer gives, several times
    faster: each distinct word of a block of texts is encoded once."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = np.array([len(ranks)], np.uint32)  # the id after all others
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.width[rank] = len(token)

    def _one(self, text: str) -> np.ndarray:
        first, *others = (np.asarray(self.fast.encode_to_numpy(part), np.uint32) for part in text.split(SPECIAL))
        return np.concatenate([first, *(x for part in others for x in (self.special, part))]) if others else first

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a blank before it, and each word's bounds in them."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " ")[0].as_py()
        ids = np.asarray(self.fast.encode_to_numpy(" " + joined), np.uint32)
        ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        return ids, np.searchsorted(np.cumsum(self.width[ids]), np.concatenate([[0], ends]), "left") + np.array([0] + [1] * len(ends))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = pc.or_(pc.match_substring_regex(texts, _IRREGULAR), pc.greater(pc.binary_length(texts), LONG)).to_numpy(zero_copy_only=False)
        out: list = [None] * len(texts)
        for i in np.flatnonzero(odd):
            out[i] = self._one(texts[i].as_py())
        rest = np.flatnonzero(~odd)
        if not len(rest):
            return out
        fields = pc.split_pattern(texts.take(pa.array(rest)), " ")
        bounds = fields.offsets.to_numpy()
        coded = fields.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        ids, at = self._words(coded.dictionary)
        counts = np.diff(at)[codes]
        begins = np.cumsum(counts) - counts
        flat = ids[np.arange(counts.sum()) - np.repeat(begins - at[:-1][codes], counts)]
        begins = np.append(begins, len(flat))
        first = coded.dictionary.take(pa.array(codes[bounds[:-1]]))
        for k, i in enumerate(rest):  # the first word has no blank before it
            out[i] = np.concatenate([self._one(first[k].as_py()), flat[begins[bounds[k] + 1] : begins[bounds[k + 1]]]])
        return out


@cache
def encoder(folder: str) -> TextEncoder:
    return TextEncoder(folder)


def default_folder() -> str:
    """The folder of vocabulary files named by the environment."""
    return os.environ["TOKENIZER_DIR"]
