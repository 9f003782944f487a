"""Graph walks over code links, as iterative DataFrame joins.

Both operators run a few rounds of joins over the whole graph and stop on a
scalar convergence check; the state is checkpointed every round (to the
cluster's ``spark.checkpoint.dir``) so the lineage stays short and a lost
executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _double(state: DataFrame, keys: list[str]) -> DataFrame:
    """One pointer-doubling round.

    ``state``: keys, v, t (node reached), d (steps to t), mn (least code on
    the path from v up to, not including, t), done. Undone nodes jump to the
    target of their target.
    """
    s = state.alias("s")
    j = state.select(*keys, F.col("v").alias("_jv"), F.col("t").alias("_jt"),
                     F.col("d").alias("_jd"), F.col("mn").alias("_jmn"),
                     F.col("done").alias("_jdone"))
    cond = [F.col(f"s.{k}") == j[k] for k in keys] + [F.col("s.t") == j["_jv"]]
    joined = s.join(j, cond, "left")
    step = ~F.col("s.done")
    return joined.select(
        *[F.col(f"s.{k}").alias(k) for k in keys], F.col("s.v").alias("v"),
        F.when(step, F.col("_jt")).otherwise(F.col("s.t")).alias("t"),
        F.when(step, F.col("s.d") + F.col("_jd")).otherwise(F.col("s.d")).alias("d"),
        F.when(step, F.least(F.col("s.mn"), F.col("_jmn"))).otherwise(F.col("s.mn")).alias("mn"),
        F.when(step, F.col("_jdone")).otherwise(F.col("s.done")).alias("done"),
    )


def _init(edges: DataFrame, keys: list[str], stop: F.Column) -> DataFrame:
    return edges.select(
        *keys, "v",
        F.when(stop, F.col("v")).otherwise(F.col("p")).alias("t"),
        F.when(stop, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("d"),
        F.col("v").alias("mn"),
        stop.alias("done"))


def walk_to_roots(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Follow parent links to their end.

    ``nodes``: keys, ``v`` (node code) and ``p`` (parent code or NULL), one
    row per node. A walk stops at a node without parent, with a parent that
    is not a node, with itself as parent, or whose parent was already
    visited (a cycle). Returns keys, v, ``root`` (the last node, or the least
    code of the cycle that stopped the walk) and ``depth`` (steps walked).

    Doubling finds every node's end in O(log depth) rounds. Nodes whose walk
    never ends lead into a cycle; once no more walks end, further doubling
    makes every such node's pointer land on a cycle, and the pointers of all
    such nodes land exactly on the cycles' members. A second doubling with
    cycle members as ends gives each node its distance to the cycle.
    """
    valid = nodes.select(*keys, F.col("v").alias("p"), F.lit(True).alias("_pv"))
    e = (nodes.join(valid, keys + ["p"], "left")
         .select(*keys, "v", F.when(F.col("_pv") & (F.col("p") != F.col("v")), F.col("p"))
                 .alias("p")))
    e = _cut(e)
    state = _cut(_init(e, keys, F.col("p").isNull()))
    undone = state.where(~F.col("done")).count()
    span = 1
    while True:
        state = _cut(_double(state, keys))
        span *= 2
        now = state.where(~F.col("done")).count()
        if now == undone and span >= max(now, 1):
            break
        undone = now
        if now == 0:
            break
    if undone == 0:
        out = state.select(*keys, "v", F.col("t").alias("root"), F.col("d").alias("depth"))
        return out
    # cycle members: where the pointers of cycle-bound nodes land
    members = (state.where(~F.col("done")).select(*keys, F.col("t").alias("v")).distinct()
               .join(state.select(*keys, "v", F.col("mn").alias("cmin")), keys + ["v"]))
    sizes = members.groupBy(*keys, "cmin").agg(F.count(F.lit(1)).alias("clen"))
    members = _cut(members.join(sizes, keys + ["cmin"]).select(*keys, "v", "cmin", "clen"))
    mark = members.select(*keys, "v", F.lit(True).alias("_cyc"))
    e2 = e.join(mark, keys + ["v"], "left")
    state = _cut(_init(e2, keys, F.col("p").isNull() | F.col("_cyc").isNotNull()))
    while state.where(~F.col("done")).count() > 0:
        state = _cut(_double(state, keys))
    end = members.select(*keys, F.col("v").alias("t"), "cmin", "clen")
    out = state.join(end, keys + ["t"], "left")
    return out.select(
        *keys, "v",
        F.coalesce(F.col("cmin"), F.col("t")).alias("root"),
        F.when(F.col("cmin").isNotNull(), F.col("d") + F.col("clen") - 1)
        .otherwise(F.col("d")).alias("depth"))


def connected_components(links: DataFrame, keys: list[str]) -> DataFrame:
    """Components of nodes linked through shared values.

    ``links``: keys, ``v`` (node code) and ``a`` (a linking value); two nodes
    sharing a value are linked, transitively. Returns keys, v and ``label``
    (the least node code of its component) for every node with a value.

    Each round gives every value the least label of its nodes, then every
    node the least label of its values, and also jumps a label to its own
    label's label, which shortens long chains. Values held by huge numbers of
    nodes are reduced by partial aggregation, never collected whole.
    """
    links = _cut(links.select(*keys, "v", "a").distinct())
    label = _cut(links.select(*keys, "v").distinct().withColumn("label", F.col("v")))
    while True:
        by_value = (links.join(label, keys + ["v"]).groupBy(*keys, "a")
                    .agg(F.min("label").alias("_l")))
        proposed = (links.join(by_value, keys + ["a"]).groupBy(*keys, "v")
                    .agg(F.min("_l").alias("_l")))
        nxt = label.join(proposed, keys + ["v"], "left").select(
            *keys, "v", F.least("label", F.coalesce("_l", "label")).alias("label"))
        hop = nxt.select(*keys, F.col("v").alias("label"), F.col("label").alias("_ll"))
        nxt = nxt.join(hop, keys + ["label"], "left").select(
            *keys, "v", F.least("label", F.coalesce("_ll", "label")).alias("label"))
        nxt = _cut(nxt)
        changed = (nxt.alias("n").join(label.alias("o"), keys + ["v"])
                   .where(F.col("n.label") != F.col("o.label")).count())
        label = nxt
        if changed == 0:
            return label
