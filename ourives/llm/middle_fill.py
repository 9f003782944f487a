"""Reorder documents so that a model learns to fill in a missing middle.

Every text is cut at two seeded characters into prefix, middle and suffix, and the middle is put
last. Cuts are counted in characters, texts are stored as UTF-8 bytes: a learned index leads
from one to the other. Straight lines, each within a bounded error, are fitted to the bytes at
which all characters begin; a line predicts where a cut lies, and the stored difference for that
character corrects it exactly.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ourives.llm.batches import by_bytes, text_bytes

MARKS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
MOST_ERROR = 127  # of a line, in bytes; the differences fit one signed byte
_CHUNK = 1 << 16


class RankIndex:
    """Finds the byte at which the n-th character of UTF-8 text begins."""

    def __init__(self, data: np.ndarray):
        lines, rest, ranks = [], [], 0
        for at in range(0, max(1, len(data)), _CHUNK):
            chunk = data[at : at + _CHUNK]
            starts = np.flatnonzero((chunk & 0xC0) != 0x80) + at
            if at + _CHUNK >= len(data):
                starts = np.append(starts, len(data))  # the end counts as a boundary too
            todo = [(0, len(starts))] if len(starts) else []
            while todo:  # halves until a line from the first to the last boundary is near enough
                low, high = todo.pop()
                own = starts[low:high]
                slope = (own[-1] - own[0]) / max(1, high - low - 1)
                off = own - self._along(own[0], slope, np.arange(high - low))
                if np.abs(off).max() > MOST_ERROR:
                    middle = (low + high) // 2
                    todo += [(middle, high), (low, middle)]
                    continue
                lines.append((ranks + low, own[0], slope))
                rest.append(off.astype(np.int8))
            ranks += len(starts)
        first, offset, slope = zip(*lines)
        self.first, self.offset = np.array(first, np.int64), np.array(offset, np.int64)
        self.slope, self.rest = np.array(slope, float), np.concatenate(rest)

    @staticmethod
    def _along(offset: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return offset + np.floor(slope * steps).astype(np.int64)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """Bytes before each of these characters."""
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self._along(self.offset[line], self.slope[line], ranks - self.first[line]) + self.rest[ranks]


def _draws(seed: int, doc_id: object) -> tuple[int, int, int, int]:
    """Four numbers of 32 bits that depend on the seed and the id alone."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every whole text of ``docs`` (``doc_id``, ``text``) for filling in its middle.

    Returns ``doc_id``, ``n`` (characters, as Unicode code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Form ``psm`` is ``<P>``prefix``<S>``suffix``<M>``middle, ``spm``
    is ``<S>``suffix``<P>``prefix``<M>``middle, and ``plain`` the text as it is, without cuts: for
    ``plain_percent`` of the documents, for empty texts and for those that hold one of the marks.

    Cuts and form follow from ``seed`` and ``doc_id``, so reruns agree and repeated rows get the same.
    A null text counts as empty; rows without ``doc_id`` share their draws. No rows give none;
    other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    marks = [m.encode() for m in MARKS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            data, bounds = text_bytes(batch["text"])
            sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            draws = np.array([_draws(seed, i) for i in batch["doc_id"].to_pylist()], np.int64).reshape(-1, 4)
            cuts = np.sort(draws[:, :2] % (sizes + 1)[:, None], axis=1)
            at = RankIndex(data).find(cuts + (np.cumsum(sizes) - sizes)[:, None]).tolist()
            forms, outputs = [], []
            for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                text = data[start:end].tobytes()
                if not text or draws[i, 2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                first, second = at[i][0] - start, at[i][1] - start
                prefix, suffix = marks[0] + text[:first], marks[1] + text[second:]
                forms.append("spm" if draws[i, 3] % 100 < suffix_first_percent else "psm")
                outputs.append(b"".join([*((suffix, prefix) if forms[-1] == "spm" else (prefix, suffix)), marks[2], text[first:second]]))
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n": pa.array(sizes), "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(cuts[:, 0], mask=plain), "middle_chars": pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
                "output": pa.array(outputs, pa.binary())})

    found = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return found.withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given, from its ``output`` and ``form``."""
    part = F.split(output, "<[PSM]>")  # nothing, the first two parts, the middle
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
