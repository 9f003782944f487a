"""Pack tokenized documents into fixed-length training sequences, mixed by source.

Deficit round-robin over one queue per source: in every round each source earns
credit in proportion to its target share, and sends packets of ``packet`` tokens
as long as its credit covers them; what is left is its deficit, carried to the
next round. A round is worth one sequence. Packets keep neighbouring text together, so one
sequence has room for few sources; the proportions hold over windows of consecutive sequences:
in a window of any size, a source with share s of n sources is within
``packet * (1 + n * s) + length * s`` tokens of its target. The credit after any number of rounds is
plain arithmetic, so every task computes where its documents' packets go, with
the right deficits, and no scheduler has to see the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ourives.llm.batches import by_bytes
from ourives.llm.storage import materialize
from ourives.llm.tokens import encoder

END = 0  # id put after every document
_SCALE = 1 << 16  # credit is counted in fractions of a token


class Schedule:
    """Where each source's tokens go in the mixed stream.

    ``totals``: tokens per source; ``shares``: the wanted share of each source.
    A source that has run out leaves its part of a round to the others.
    """

    def __init__(self, totals: list[int], shares: list[float], length: int, packet: int):
        self.totals = np.array(totals, np.int64)
        self.quantum = np.maximum(1, np.round(np.array(shares) / sum(shares) * length * _SCALE)).astype(np.int64)
        self.packet = packet

    def _sent(self, source: int, rounds: np.ndarray) -> np.ndarray:
        packets = rounds * self.quantum[source] // (self.packet * _SCALE)
        return np.minimum(self.totals[source], packets * self.packet)

    def positions(self, source: int, packets: np.ndarray) -> np.ndarray:
        """Position in the mixed stream of the first token of a source's packets."""
        credit = (packets + 1) * (self.packet * _SCALE)
        rounds = -(-credit // self.quantum[source])
        at = packets * self.packet
        for other in range(len(self.totals)):
            if other != source:
                at = at + self._sent(other, rounds - (other > source))
        return at


def _tokenize(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums = TaskContext.get().partitionId(), {}
        encode = encoder(folder).encode
        for batch in by_bytes(batches, 1 << 21):
            sources, starts, sizes, ids = batch["source"].to_pylist(), [], [], []
            for source, own in zip(sources, encode(batch["text"])):
                own = np.append(own, np.uint32(END))
                starts.append(sums.get(source, 0))
                sums[source] = starts[-1] + len(own)
                sizes.append(len(own))
                ids.append(own.astype(np.uint16).tobytes())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "source": batch["source"], "part": pa.array([part] * len(ids), pa.int32()),
                "start_in_part": pa.array(starts, pa.int64()), "doc_tokens": pa.array(sizes, pa.int64()),
                "ids": pa.array(ids, pa.binary())})
    return run


def _pieces(schedule: Schedule, queue: np.ndarray, start: np.ndarray, size: np.ndarray, length: int):
    """Cut documents at packet and sequence borders; pieces that stay neighbours join.

    Returns each piece's document (as an index), first token in it, size and
    position in the mixed stream."""
    packet = schedule.packet
    first = start // packet
    count = (start + size - 1) // packet - first + 1
    row = np.repeat(np.arange(len(start)), count)
    number = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.maximum(number * packet, start[row])
    at = begin - number * packet
    for source in np.unique(queue):
        own = queue[row] == source
        at[own] += schedule.positions(int(source), number[own])
    keep = np.append(True, (np.diff(row) != 0) | (np.diff(at) != np.diff(begin)))
    row, begin, at = row[keep], begin[keep], at[keep]
    ends = (start + size)[row]
    same = np.flatnonzero(np.diff(row) == 0)
    ends[same] = begin[same + 1]
    extra = (at + ends - begin - 1) // length - at // length
    whole = np.repeat(np.arange(len(at)), extra + 1)
    nth = np.arange(len(whole)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
    cut = np.where(nth > 0, (at[whole] // length + nth) * length - at[whole], 0)
    stop = np.where(nth == extra[whole], ends[whole] - begin[whole], np.append(cut[1:], 0))
    row = row[whole]
    return row, begin[whole] + cut - start[row], stop - cut, at[whole] + cut


def _cut(schedule: Schedule, queues: dict[str | None, int], length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            queue = np.array([queues[s] for s in batch["source"].to_pylist()])
            row, begin, size, at = _pieces(schedule, queue, batch["start"].to_numpy(), batch["doc_tokens"].to_numpy(), length)
            crc, last = [], -1
            for r, b, n in zip(row.tolist(), begin.tolist(), size.tolist()):
                if r != last:
                    last, data = r, memoryview(np.frombuffer(batch["ids"][r].as_py(), np.uint16).astype("<u4").tobytes())
                crc.append(zlib.crc32(data[4 * b : 4 * (b + n)]))
            rows = pa.array(row)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(rows), "start": pa.array(begin), "length": pa.array(size),
                "ids_crc32": pa.array(crc, pa.int64()), "doc_tokens": batch["doc_tokens"].take(rows),
                "sequence_id": pa.array(at // length), "offset": pa.array(at % length),
                "source": batch["source"].take(rows)})
    return run


def pack(docs: DataFrame, tokenizer_folder: str, shares: dict[str | None, float] | None = None,
         length: int = 1024, packet: int = 256) -> DataFrame:
    """Pack all documents (``doc_id``, ``source``, ``text``) into sequences.

    ``shares`` gives the wanted proportion of each source; by default each source's
    share of all tokens, so that every window of sequences mirrors the corpus to the end.
    Sources without a share get the least one given.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``source``. Every id is in one
    piece; all sequences but the last are full.

    A null or empty text is its end mark alone. Rows without a source share a
    queue of their own. Repeated rows and rows without ``doc_id`` are packed like any
    other. No rows give no pieces; other columns are ignored. The sources are kept
    on the driver: one number for each.
    """
    schema = docs.select("doc_id", "source").schema
    texts = docs.select("doc_id", "source", "text")
    kinds = {f.name: f.dataType.simpleString() for f in schema}
    coded = materialize(texts.mapInArrow(_tokenize(tokenizer_folder), (
        f"doc_id {kinds['doc_id']}, source {kinds['source']}, part int, start_in_part long, doc_tokens long, ids binary")))
    parts = coded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(parts.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))))
    totals = sorted(((r.source, r.tokens) for r in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()),
                    key=lambda r: (r[0] is None, r[0]))
    wanted = [float(t) if shares is None else shares.get(s, min(shares.values())) for s, t in totals]
    schedule = Schedule([t for _, t in totals], wanted or [1.0], length, packet)
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("in_part"), "before")
    placed = coded.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
    return placed.select("doc_id", "source", (F.col("start_in_part") + F.col("before")).alias("start"), "doc_tokens", "ids").mapInArrow(
        _cut(schedule, {s: i for i, (s, _) in enumerate(totals)}, length), f"doc_id {kinds['doc_id']}, start long, length long, ids_crc32 long, doc_tokens long, "
        f"sequence_id long, offset long, source {kinds['source']}")
