from collections import defaultdict

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from ourives.operators.graph import connected_components, walk_to_roots
from ourives.plans.baskets import product_pair_counts, product_pair_counts_query
from ourives.plans.party_graph import account_hierarchy_roots, customer_identity_clusters
from ourives.plans.reference_sql import reference_sql
from ourives.plans.sales import build_sales
from ourives.sources.tables import SourceTables


def brute_roots(nodes):
    """Walk each node by hand (the rules stated literally)."""
    parent = {}
    for v, p in nodes:
        parent[v] = p
    out = {}
    for v in parent:
        path = [v]
        seen = {v}
        cur = v
        while True:
            p = parent.get(cur)
            if p is None or p not in parent or p == cur:
                out[v] = (cur, len(path) - 1)
                break
            if p in seen:
                cyc = path[path.index(p):]
                out[v] = (min(cyc), len(path) - 1)
                break
            path.append(p)
            seen.add(p)
            cur = p
    return out


def test_walk_to_roots_on_made_up_graph(spark):
    # made-up links: a chain, a 3-cycle with a tail, a self-loop, a dangling parent
    nodes = [("A", None), ("B", "A"), ("C", "B"), ("D", "C"), ("E", "D"),
             ("X", "Y"), ("Y", "Z"), ("Z", "X"), ("T", "X"), ("U", "T"),
             ("S", "S"), ("Q", "nowhere"), ("M", "N"), ("N", "M")]
    df = spark.createDataFrame([("t", v, p) for v, p in nodes], "tenant string, v string, p string")
    got = {r.v: (r.root, r.depth) for r in walk_to_roots(df, ["tenant"]).collect()}
    assert got == brute_roots(nodes)


def test_hierarchy_roots_match_brute_force(spark, data_dir):
    parties = SourceTables.from_folder(spark, f"{data_dir}/sf0.01")["parties"]
    rows = parties.select("tenant", F.upper(F.rtrim("iclis")).alias("v"),
                          F.upper(F.rtrim("contaprinc")).alias("p"),
                          F.rtrim("rclis").alias("n")).collect()
    by_tenant = defaultdict(dict)
    names = defaultdict(dict)
    for r in rows:
        by_tenant[r.tenant][r.v] = max(filter(None, [by_tenant[r.tenant].get(r.v), r.p]), default=None)
        names[r.tenant][r.v] = max(filter(None, [names[r.tenant].get(r.v), r.n]), default=None)
    want = {}
    for t, nodes in by_tenant.items():
        for v, (root, depth) in brute_roots(list(nodes.items())).items():
            want[(t, v)] = (root, names[t].get(root), depth)
    got = {(r.tenant, r.iclis): (r.root, r.root_name, r.depth)
           for r in account_hierarchy_roots(parties).collect()}
    assert got == want


def test_components_on_made_up_links(spark):
    links = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("e", "w"), ("f", "w"),
             ("g", "q")]
    df = spark.createDataFrame([("t", v, a) for v, a in links], "tenant string, v string, a string")
    got = {r.v: r.label for r in connected_components(df, ["tenant"]).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e", "g": "g"}


def test_identity_clusters_match_brute_force(spark, data_dir):
    parties = SourceTables.from_folder(spark, f"{data_dir}/odd")["parties"]
    rows = parties.select("tenant", F.upper(F.rtrim("iclis")).alias("v"),
                          F.lower(F.trim("emails")).alias("e"), F.trim("cpfs").alias("c")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        if r.v is None:
            continue
        node = ("n", r.tenant, r.v)
        find(node)
        for kind, val in (("e", r.e), ("c", r.c)):
            if val:
                union(node, ("v", r.tenant, kind, val))
    groups = defaultdict(set)
    for x in list(parent):
        if x[0] == "n":
            groups[find(x)].add(x)
    want = {}
    for members in groups.values():
        codes = {m[2] for m in members}
        if len(codes) >= 2:
            for m in members:
                want[(m[1], m[2])] = (min(codes), len(codes))
    got = {(r.tenant, r.iclis): (r.cluster_id, r.cluster_size)
           for r in customer_identity_clusters(parties).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pairs_match_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(product_pair_counts_query(spark, folder), duck(folder),
                reference_sql("product_pair_counts"))


def test_pairs_block_split_changes_nothing(spark, data_dir):
    sales = build_sales(SourceTables.from_folder(spark, f"{data_dir}/sf0.01"))
    a = sorted(map(tuple, product_pair_counts(sales).collect()))
    b = sorted(map(tuple, product_pair_counts(sales, block_items=2).collect()))
    assert a == b and a


def test_running_total_spread_over_ranges(spark):
    from ourives.operators.cumulative import running_total
    # made-up counts: one big group and two small ones
    rows = [("big", v, 1 + v % 3) for v in range(200)] + [("s1", 5, 2), ("s1", 9, 1), ("s2", 1, 4)]
    df = spark.createDataFrame(rows, "g string, v int, n int")
    got = {(r.g, r.v): (r._upto, r._total) for r in running_total(df, ["g"], "v", "n", 7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        items = sorted((v, n) for gg, v, n in rows if gg == g)
        total = sum(n for _, n in items)
        acc = 0
        for v, n in items:
            acc += n
            want[(g, v)] = (acc, total)
    assert got == want


def test_running_total_with_a_further_column_and_no_shared_shuffles(spark):
    from ourives.operators.cumulative import running_total
    n = 300_000
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(n).selectExpr("id % 3 AS g", "id AS v", "1L AS n", "repeat('x', 20) AS more")
        got = running_total(df, ["g"], "v", "n", 16)
        assert got.where("_upto = floor(v / 3) + 1 AND _total = 100000").count() == n
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
