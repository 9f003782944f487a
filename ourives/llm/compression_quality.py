"""Quality scores from how well good and bad text helps to compress a document.

A zstandard dictionary is trained on blocks of good labelled texts and one on blocks of
bad ones. A document is compressed block by block with either; the difference of the two
sizes over their sum says which it resembles. This is done twice: on the text as it is, which shows whether
its words and phrases are known from good or bad texts, and on its form, with letters reduced to their case,
which shows how it is built whatever its language. A logistic curve, fitted on labelled documents that the dictionaries
haven't seen, makes a probability of the two differences and of how small the text gets at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ourives.llm.storage import materialize

BLOCK = 512  # bytes compressed at a time
DICTIONARIES = 112640, 16384  # bytes, for texts as they are and for their forms
LEVEL = 3

# a to z, A to Z and digits to one sign each; of other letters one byte stays
_FORM = bytes(ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else ord("a") if 97 <= c <= 122 or c >= 128 else c
              for c in range(256))
_LEAD = bytes(range(0xC0, 0x100))


def _blocks(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """The text as it is and its form, both in blocks."""
    real = (text or "").encode("utf-8", "replace")
    return tuple([t[k : k + BLOCK] for k in range(0, max(1, len(t)), BLOCK)] for t in (real, real.translate(_FORM, _LEAD)))


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few for training: their text itself serves
        return b"".join(blocks)[:size]


class Gauge:
    """Measures texts against dictionaries of good and of bad text, a pair for texts as they are and one for their forms."""

    def __init__(self, pairs: list[tuple[bytes, bytes]]):
        self.pairs = pairs
        self.compressors = None

    def __getstate__(self):
        return {"pairs": self.pairs, "compressors": None}

    def measure(self, text: str | None) -> tuple[float, float, float]:
        """The normalised difference of the two sizes, for the text and for its form, and how small the text gets."""
        if self.compressors is None:
            self.compressors = [[
                zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                         write_checksum=False, write_dict_id=False) for d in pair] for pair in self.pairs]
        cut = _blocks(text)
        sizes = [[sum(len(c.compress(b)) for b in blocks) for c in pair] for pair, blocks in zip(self.compressors, cut)]
        real, form = ((good - bad) / (good + bad) for good, bad in sizes)
        return real, form, float(np.log(sum(sizes[0]) / (sum(map(len, cut[0])) + 1)))


def _terms(x: np.ndarray) -> np.ndarray:
    pairs = [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i, x.shape[1])]
    return np.column_stack([np.ones(len(x)), x, *pairs])


class Curve:
    """A weighted logistic curve over the measures and their products."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray):
        self.middle, self.spread = x.mean(0), x.std(0) + 1e-6
        terms = _terms(self._scaled(x))
        self.w = np.zeros(terms.shape[1])
        ridge = np.diag((np.arange(len(self.w)) > 0).astype(float))

        def loss(w):
            z = terms @ w
            return (weight * (np.logaddexp(0, z) - y * z)).sum() + w @ ridge @ w / 2

        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(terms @ self.w, -30, 30)))
            slope = terms.T @ (weight * (p - y)) + ridge @ self.w
            step = np.linalg.solve((terms * (weight * p * (1 - p))[:, None]).T @ terms + ridge + 1e-6 * np.eye(len(ridge)), slope)
            size = 1.0
            while size > 1e-4 and loss(self.w - size * step) > loss(self.w):
                size /= 2
            self.w = self.w - size * step
            if size <= 1e-4 or np.abs(size * step).max() < 1e-6:
                break

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.middle) / self.spread, -6, 6)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_terms(self._scaled(x)) @ self.w, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 4000) -> tuple[Gauge, Curve] | None:
    """Fit a model on the labelled rows of ``docs`` (``doc_id``, ``text``).

    ``labels`` holds ``doc_id`` and the label, 1 for good and 0 for bad. At most ``sample``
    documents of either label are used, drawn by a hash of their id: one half for the
    dictionaries, of which as many blocks as documents are kept, the other for the curve,
    weighted to the labels' real shares. None if a label has fewer than two documents.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")).dropna()
    labels = labels.groupBy("doc_id").agg(F.min("label").alias("label")).withColumn("draw", F.xxhash64("doc_id"))
    drawn = [labels.where(F.col("label") == k).orderBy("draw", "doc_id").limit(sample) for k in (0, 1)]
    shares = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id"))
    for_blocks = F.pmod(F.xxhash64("draw"), F.lit(2)) == 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label_, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                for form, blocks in enumerate(_blocks(text)):
                    yield pa.record_batch({"label": pa.array([label_] * len(blocks), pa.int32()), "form": pa.array([form] * len(blocks), pa.int32()),
                                           "block": pa.array(blocks, pa.binary())})

    blocks = rows.where(for_blocks).select(F.col("label").cast("int"), "text").mapInArrow(cut, "label int, form int, block binary")

    def dictionary(label_: int, form: int) -> bytes | None:
        kept = blocks.where((F.col("label") == label_) & (F.col("form") == form)).orderBy(F.xxhash64("block"), "block").limit(sample).collect()
        return _dictionary([bytes(r.block) for r in kept], DICTIONARIES[form]) if kept else None

    pairs = [(dictionary(1, form), dictionary(0, form)) for form in (0, 1)]
    if None in pairs[0]:
        return None
    gauge = Gauge(pairs)

    def gauged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"label": batch["label"], "found": pa.array([gauge.measure(t) for t in batch["text"].to_pylist()], pa.list_(pa.float64()))})

    measured = rows.where(~for_blocks).select(F.col("label").cast("int"), "text").mapInArrow(gauged, "label int, found array<double>").collect()
    y = np.array([r.label for r in measured], float)
    if len(set(y)) < 2:
        return None
    weight = np.where(y == 1, shares[1] / (y == 1).sum(), shares[0] / (y == 0).sum())
    return gauge, Curve(np.array([r.found for r in measured]), y, weight * len(y) / weight.sum())


def score(docs: DataFrame, model: tuple[Gauge, Curve] | None) -> DataFrame:
    """Add ``score`` to every row of ``docs``: the probability that its whole ``text`` is good.

    Only the text counts. Null and empty texts get the score of an empty text; without a
    model every score is 0.5. All other columns and rows stay as they are.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    gauge, curve = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([gauge.measure(t.as_py()) for t in batch["text"]]).reshape(-1, 3)
            yield batch.append_column("score", pa.array(curve(found)))

    docs = docs.drop("score")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
