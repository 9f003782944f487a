from rows import GROUPS, line, tables

from ourives.jobs.build import build_all_tenants
from ourives.jobs.erasure import erase_customers
from ourives.jobs.publish import publish_tree, verify_publish
from ourives.sources.fs import FileSystem
from ourives.sources.snapshots import read_tenant_snapshot


def test_a_persons_codes_vanish_everywhere_and_the_sales_stay(spark, tmp_path):
    """All customers are made up. Ana is registered under two codes with one e-mail address."""
    people = [dict(iclis="c1", rclis="Ana", emails="ana@example.org"), dict(iclis="C2", rclis="Ana B", emails="ANA@example.org "), dict(iclis="C3", rclis="Rui")]
    lines = [line(iclis="C1 ", rclis="Ana"), line(iclis="C2", rclis="Ana", cpros="P2"), line(iclis="C3", rclis="Rui"), line(iclis=None, rclis="Eva")]
    src = tables(spark, parties=people, movement_lines=lines, major_groups=GROUPS, stores=[dict(cemps="01", razas="Um")])
    base, dest = str(tmp_path / "snapshots"), str(tmp_path / "copies")
    build_all_tenants(spark, src, base, ["t1"], "2024-06-01")
    publish_tree(spark, base, dest, "x")
    requests = spark.createDataFrame([("t1", "C1"), ("t2", "C3")], "tenant string, code string")
    found = erase_customers(spark, src, requests, base, dest, "x", str(tmp_path / "staged"), str(tmp_path / "erased"), "secret", "2024-06-01")
    counts = {r.dataset: tuple(r)[2:] for r in found.collect()}
    assert len(counts) == 8 and counts["customers"] == (3, 1, 2) and counts["sales"] == (4, 4, 2) and counts["stores"] == (1, 1, 0)
    sold = read_tenant_snapshot(spark, f"{base}/t1/sales").collect()
    codes = {r.Cod_Cliente for r in sold}
    assert len(sold) == 4 and len({c for c in codes if c and c.startswith("anon-")}) == 2 and "C3" in codes
    assert "Ana" not in str(sold) and "Rui" in str(sold) and "Eva" in str(sold)
    assert {r.status for r in verify_publish(spark, base, dest, "x").collect()} == {"ok"}
    assert all(len(FileSystem(spark).children(p)) == 1 for p in (f"{base}/t1/customers", f"{dest}/ai/t1/x/customers", f"{base}/t1/sales"))
