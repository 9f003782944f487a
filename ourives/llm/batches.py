"""Arrow batches cut by the bytes of their texts, so that a task's memory has a bound."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18


def by_bytes(batches: Iterable[pa.RecordBatch], most: int = BLOCK_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have at most ``most`` bytes; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < len(batch):
            done = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(row, end - row)
            row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one piece, and each text's bounds in them. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
