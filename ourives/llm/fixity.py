"""Find damage between two replicas of web archives with Merkle trees.

Records are hashed, then ranges of offsets in the order of their records, then ranges of
ranges, up to one root for each archive. Where two roots differ, only differing branches are
followed down, until the ranges that hold damaged records are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ourives.llm.storage import materialize

FAN_OUT = 16


def _digests(records: DataFrame, span: int) -> DataFrame:
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    return materialize(records.where("archive IS NOT NULL AND offset >= 0").select(
        "archive", "offset", digest.alias("digest")).distinct().withColumn("node", F.expr(f"offset DIV {span}")))


def _parents(nodes: DataFrame, order: str) -> DataFrame:
    return nodes.groupBy("archive", "node").agg(F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(order, "digest")))), 256).alias("digest"))


def _differing(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    both = left.select(*on, F.col("digest").alias("expected")).join(right.select(*on, F.col("digest").alias("found")), on, "full")
    return both.where("NOT expected <=> found")


def audit(primary: DataFrame, replica: DataFrame, span: int = 1 << 18) -> DataFrame:
    """Locate the records in which ``replica`` differs from ``primary``.

    Both hold ``archive``, ``offset`` (where the record begins) and ``record`` (its bytes or
    text). ``span`` is the bytes of an archive under one lowest node. Returns ``archive``,
    ``offset``, the digests ``expected`` and ``found``, and ``damage``: changed, missing or extra.

    A null record counts as empty, a repeated row once. Where several records share an offset,
    those that both sides hold are sound; of the others every combination is reported. Rows without archive or offset take no part.
    """
    sides = [_digests(records, span) for records in (primary, replica)]
    trees = [[materialize(_parents(side, "offset"))] for side in sides]
    while max(tree[-1].agg(F.max("node")).first()[0] or 0 for tree in trees):
        for tree in trees:
            lower = tree[-1].withColumn("child", F.col("node")).withColumn("node", F.expr(f"node DIV {FAN_OUT}"))
            tree.append(materialize(_parents(lower, "child")))
    damaged = _differing(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", "node")
    for level in range(len(trees[0]) - 2, -1, -1):
        above = damaged.withColumnRenamed("node", "parent")
        lower = [tree[level].withColumn("parent", F.expr(f"node DIV {FAN_OUT}")).join(above, ["archive", "parent"], "left_semi") for tree in trees]
        damaged = materialize(_differing(*lower, ["archive", "node"]).select("archive", "node"))
    rest = [side.join(damaged, ["archive", "node"], "left_semi") for side in sides]
    on = ["archive", "offset", "digest"]
    lost, gained = (a.join(b, on, "left_anti") for a, b in (rest, rest[::-1]))
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return _differing(lost, gained, on[:2]).select("archive", "offset", "expected", "found", damage.alias("damage"))
