"""Repair the structure of damaged dialogues with the fewest edits.

A sound dialogue may begin with a system message; then user and assistant take turns, and the
assistant has the last word. Each message becomes a symbol of its role and fault. What a
message does to the cost of the best repair is a small min-plus matrix over what may come
next, so a run of equal symbols is passed with the cached powers of its matrix, whatever its length.
The choices are then unrolled from the first message to the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ourives.llm.storage import materialize

RETELL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs of another role, of less, of more, and of leaving a cut-off message
FAULTS = (None, "blank", "duplicate", "truncated")
_NEVER = 1 << 60
# What a repaired dialogue ends with so far: nothing, system, user, assistant.
_NEXT = (2, 2, 3, 2)  # where a turn of the role that is due leads
_KEEP = ({0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {})  # by initial (s, u, a, other): where a kept message leads
_END = (0, _NEVER, _NEVER, 0)
_BLANKS = r" \t\n\x0B\f\r"

State, Costs = int, tuple[int, ...]


def _steps(symbol: int, state: State) -> list[tuple[str, State, int]]:
    """Edits that use up a message, as (initial, next state, cost). A symbol is initial + 4 * fault."""
    initial, fault = symbol % 4, symbol // 4
    if fault in (1, 2):
        return [("D", state, DELETE)]
    more = CUT_OFF if fault == 3 else 0
    kept = [("K", _KEEP[initial][state], more)] if state in _KEEP[initial] else []
    return [("D", state, DELETE), *kept, ("R", _NEXT[state], RETELL + more)]


def _after_inserts(costs: Costs) -> Costs:
    """The least costs from each state if turns may be inserted first."""
    for _ in range(3):
        costs = tuple(min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs))
    return costs


@cache
def _power(symbol: int, k: int) -> tuple[Costs, ...]:
    """The min-plus matrix of 2**k equal messages."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[s][m] + half[m][t] for m in range(4)) for t in range(4)) for s in range(4))
    rows = [[min((c for _, to, c in _steps(symbol, s) if to == t), default=_NEVER) for t in range(4)] for s in range(4)]
    columns = [_after_inserts(tuple(row[t] for row in rows)) for t in range(4)]
    return tuple(zip(*columns))


def _before(symbol: int, k: int, costs: Costs) -> Costs:
    return tuple(min(_NEVER, *(a + b for a, b in zip(row, costs))) for row in _power(symbol, k))


@lru_cache(1 << 16)
def _unroll(symbol: int, k: int, state: State, costs: Costs) -> tuple[str, State]:
    """The cheapest edits of 2**k equal messages, the least in code-point order, and the state that they
    lead to, if ``costs`` is what each state still costs after them."""
    if k:
        first, state = _unroll(symbol, k - 1, state, _shape(_before(symbol, k - 1, costs)))
        second, state = _unroll(symbol, k - 1, state, costs)
        return first + second, state
    edits, here = "", _after_inserts(_before(symbol, 0, costs))
    while True:
        ways = sorted([*_steps(symbol, state), ("I", _NEXT[state], INSERT)])
        edit, after, _ = next(w for w in ways if w[2] + (here if w[0] == "I" else costs)[w[1]] == here[state])
        edits, state = edits + edit, after
        if edit != "I":
            return edits, state


def _shape(costs: Costs) -> Costs:
    """The same differences with the least cost at 0, so that equal situations are met again."""
    least = min(costs)
    return tuple(c - least if c < _NEVER else _NEVER for c in costs)


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """The least cost of a repair and its edits by initial: Keep, Rerole, Delete and Insert.

    Of equally cheap repairs it is the one whose initials come first in code-point order.
    """
    symbols = np.where(np.isin(symbols // 4, (1, 2)), 4, symbols)  # what must go has no role
    starts = np.flatnonzero(np.diff(symbols, prepend=-1))
    lengths = np.diff(np.append(starts, len(symbols))).tolist()
    costs, total, plan = _after_inserts(_END), 0, []
    for symbol, length in zip(symbols[starts[::-1]].tolist(), reversed(lengths)):
        for k in range(length.bit_length()):
            if length >> k & 1:
                plan.append((symbol, k, costs))
                before = _before(symbol, k, costs)
                total, costs = total + min(before), _shape(before)
    total += costs[0]
    edits, state = [], 0
    for symbol, k, costs in reversed(plan):
        found, state = _unroll(symbol, k, state, costs)
        edits.append(found)
    while state in (1, 2):  # the end still lacks turns
        edits.append("I")
        state = _NEXT[state]
    return total, "".join(edits)


def _walk(symbols: list[int], edits: str) -> Iterator[tuple[int | None, str, str | None]]:
    """Each edit's message (none if inserted), initial and new role (none if it stays)."""
    state, at = 0, 0
    for edit in edits:
        due = ("user", "user", "assistant", "user")[state]
        if edit == "K":
            state = _KEEP[symbols[at] % 4][state]
        elif edit != "D":
            state = _NEXT[state]
        yield None if edit == "I" else at, edit, due if edit in "RI" else None
        at += edit != "I"


def find_faults(messages: DataFrame) -> DataFrame:
    """Put ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) in order and name each one's first fault.

    Returns the columns named, ``place`` (ascending within a dialogue; null turns first, equal turns by
    role and text) and ``fault``: ``blank`` (no visible character), ``duplicate`` (role and text were seen
    earlier in the dialogue), ``truncated`` (the last visible character is no ``.``, ``!`` or ``?``) or null.
    Null roles and texts count as empty. Long dialogues are spread over many tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = messages.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in order[2:]))
    placed = materialize(filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    first = placed.groupBy("conv_id", "role", F.xxhash64("text"), F.length("text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    last = F.expr(f"right(trim(TRAILING '{_BLANKS}' FROM text), 1)")
    fault = F.when(last == "", "blank").when(F.col("new").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return placed.join(first, "place", "left").select(*order, "place", fault.alias("fault"))


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every dialogue of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Messages are kept, told by another role (user or assistant), deleted, or inserted without text. Blank
    and duplicate ones (see ``find_faults``) must go; leaving a truncated one costs as much as an insertion.

    The first result has one row per ``conv_id``: ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` (messages with that fault), ``illegal`` (neighbours that
    can't follow one another), ``cost`` and ``audit``, the edits' initials in order. The second has the
    repaired messages: ``conv_id``, ``step`` (ascending), ``edit``, ``role`` and ``text``.

    Rows without ``conv_id`` are one dialogue. A dialogue of which nothing is left has no repaired messages. No
    rows give none; other columns are ignored. A task holds one byte and a number per message of a
    dialogue, about as much as the audit itself, and never its texts.
    """
    kind = messages.schema["conv_id"].dataType.simpleString()
    marked = materialize(find_faults(messages))
    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    fault = F.coalesce(F.array_position(F.lit(list(FAULTS[1:])), F.col("fault")), F.lit(0))
    talks = materialize(marked.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", (initial + 4 * fault).cast("tinyint").alias("symbol")))).alias("said"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")).select(
        "conv_id", "gaps", F.col("said.place").alias("places"), F.col("said.symbol").alias("symbols")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for symbols in batch["symbols"]:
                own = symbols.values.to_numpy(zero_copy_only=False).astype(np.int64)
                pairs = own[:-1] % 4 * 4 + own[1:] % 4
                cost, audit = cheapest_edits(own)
                rows.append([*(int((own // 4 == k).sum()) for k in (1, 2, 3)), int((~np.isin(pairs, (1, 6, 9))).sum()), cost, audit])
            *counts, audits = zip(*rows)
            yield pa.record_batch([batch["conv_id"], batch["gaps"], *(pa.array(c, pa.int64()) for c in counts), pa.array(audits, pa.string()),
                                   batch["places"], batch["symbols"]], [c.split()[0] for c in columns])

    columns = [f"conv_id {kind}", "gaps long", "blank long", "duplicate long", "truncated long", "illegal long", "cost long", "audit string",
               "places array<bigint>", "symbols array<tinyint>"]
    judged = materialize(talks.select("conv_id", "gaps", "places", "symbols").mapInArrow(judge, ", ".join(columns)))

    def unroll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, audit, places, symbols in zip(*(batch[c] for c in ("conv_id", "audit", "places", "symbols"))):
                places, rows = places.as_py(), []
                for step, (at, edit, role) in enumerate(_walk(symbols.as_py(), audit.as_py())):
                    if edit != "D":
                        rows.append((conv.as_py(), step, edit, role, None if at is None else places[at]))
                    if len(rows) == 10_000:
                        yield table(rows, batch)
                        rows = []
                if rows:
                    yield table(rows, batch)

    def table(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        conv, step, edit, role, place = zip(*rows)
        return pa.record_batch({"conv_id": pa.array(conv, batch["conv_id"].type), "step": pa.array(step, pa.int64()), "edit": pa.array(edit),
                                "told_by": pa.array(role, pa.string()), "place": pa.array(place, pa.int64())})

    steps = judged.select("conv_id", "audit", "places", "symbols").mapInArrow(unroll, f"conv_id {kind}, step long, edit string, told_by string, place long")
    kept = steps.where("place IS NOT NULL").join(marked.select("place", "role", "text"), "place").select(
        "conv_id", "step", "edit", F.coalesce("told_by", "role").alias("role"), "text")
    inserted = steps.where("place IS NULL").select("conv_id", "step", "edit", F.col("told_by").alias("role"), F.lit("").alias("text"))
    return judged.drop("places", "symbols"), kept.unionByName(inserted)


def fingerprints(turns: DataFrame) -> DataFrame:
    """The SHA-256 of every dialogue of ``turns`` (``conv_id``, ``step``, ``role``, ``text``), written as lines
    ``role:text``. Returns ``conv_id`` and ``sha256``. Texts are read one after another and never held together."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None  # the dialogue being read and its hash so far
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if open_ and open_[0] == conv:
                    open_[1].update(f"\n{role}:{text}".encode())
                else:
                    done += [open_] * bool(open_)
                    open_ = conv, hashlib.sha256(f"{role}:{text}".encode())
            yield table(done, batch)
        if open_:
            yield table([open_], batch)

    def table(done: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"conv_id": pa.array([c for c, _ in done], batch["conv_id"].type), "sha256": pa.array([h.hexdigest() for _, h in done], pa.string())})

    return turns.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(run, f"conv_id {kind}, sha256 string")
