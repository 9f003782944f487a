import datetime as dt

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from ourives.jobs.sql_folder import build_sql_folder
from ourives.plans.period import sales_for_period, sales_for_period_query
from ourives.plans.reference_sql import reference_sql
from ourives.plans.sales import build_sales
from ourives.sources import jdbc
from ourives.sources.snapshots import read_tenant_snapshot
from ourives.sources.tables import SourceTables


def test_sales_for_period_matches_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert_same(sales_for_period_query(spark, folder), duck(folder), reference_sql("sales_for_period"))


def test_period_parameters_are_data(spark, data_dir):
    src = SourceTables.from_folder(spark, f"{data_dir}/sf0.001")
    sales = build_sales(src)
    t = sales.select("tenant").first()[0]
    # a made-up tenant value that looks like SQL
    hostile = f"{t}' OR '1'='1"
    assert sales_for_period(spark, sales, [hostile], "2000-01-01", "2100-01-01").count() == 0
    assert sales_for_period(spark, sales, [], "2000-01-01", "2100-01-01").count() == 0
    assert sales_for_period(spark, sales, [t], "2024-02-01", "2024-01-01").count() == 0
    n = sales_for_period(spark, sales, [t], dt.date(2000, 1, 1), dt.date(2100, 1, 1)).count()
    assert n == sales.where(F.col("tenant") == t).count()


def test_jdbc_round_trip_on_embedded_derby(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    src = SourceTables.from_folder(spark, folder)
    tenants = sorted(r[0] for r in src["stores"].select("tenant").distinct().collect())[:2]
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    urls = {}
    for i, t in enumerate(tenants):
        url = f"jdbc:derby:memory:erp_{i};create=true"
        urls[t] = url
        for table in ("stores",):
            src[table].where(F.col("tenant") == t).drop("tenant").write.jdbc(
                url, jdbc.ERP_TABLES[table], mode="overwrite", properties=props)
    db = jdbc.tenant_databases(spark, urls, props)
    got = db["stores"].orderBy("tenant", "cemps").collect()
    want = src["stores"].where(F.col("tenant").isin(tenants)).orderBy("tenant", "cemps").collect()
    assert got == want
    # the ERP databases hold no movement lines: that table is missing for both
    assert db.missing_for(tenants[0], ["movement_lines"]) == ["movement_lines"]
    part = jdbc.jdbc_scan(spark, urls[tenants[0]], '(SELECT "cemps", "class", "razas" FROM sljemp) q',
                          props)
    assert part.count() == src["stores"].where(F.col("tenant") == tenants[0]).count()


def test_sql_files_become_snapshots_of_every_tenant(spark, data_dir, tmp_path):
    (tmp_path / "stores_per_class.sql").write_text(
        "SELECT rtrim(class) AS class, count(*) AS n FROM stores GROUP BY rtrim(class)")
    (tmp_path / "nothing.sql").write_text("SELECT cemps FROM stores WHERE cemps = 'no such store'")
    (tmp_path / "broken.sql").write_text("SELECT * FROM no_such_table")
    src = SourceTables.from_frames(spark, {"stores": spark.read.parquet(f"{data_dir}/sf0.001/stores.parquet")})
    per_tenant = {r.tenant: r["count"] for r in src["stores"].groupBy("tenant").count().collect()}
    base = str(tmp_path / "out")
    log = build_sql_folder(spark, src, str(tmp_path), base, sorted(per_tenant)[:3]).collect()
    assert len(log) == 9
    for r in log:
        assert r.status == ("failed" if r.dataset == "broken" else "success")
        assert (r.error is not None and "no_such_table" in r.error) == (r.dataset == "broken")
        if r.dataset == "nothing":
            assert (r.rows, r.cols) == (0, 1)
            assert read_tenant_snapshot(spark, f"{base}/{r.tenant}/nothing").columns == ["cemps"]
        if r.dataset == "stores_per_class":
            found = read_tenant_snapshot(spark, f"{base}/{r.tenant}/stores_per_class")
            assert found.agg(F.sum("n")).first()[0] == per_tenant[r.tenant]


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_database_ranges_follow_the_keys(spark):
    """Most keys lie close together, a few far away, and some rows have none: no row is lost, tasks get similar shares."""
    url = "jdbc:derby:memory:ranges;create=true"
    keys = [*range(1000)] * 2 + [10**12 + k for k in range(100)] + [5] * 300 + [None] * 50 + [-(10**9)]
    spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "numes long, i int").write.jdbc(url, "lines", properties=DERBY)
    df = jdbc.jdbc_scan(spark, url, "lines", DERBY, '"numes"', 6)
    assert sorted(r.i for r in df.collect()) == list(range(len(keys)))
    sizes = sorted(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
    assert len(sizes) >= 6 and max(sizes) <= 2 * len(keys) / 6
    assert len(jdbc.key_ranges(spark, url, "(SELECT * FROM lines WHERE 1 = 0)", '"numes"', 6, DERBY)) == 1


def test_only_absent_tables_count_as_missing(spark):
    url = "jdbc:derby:memory:partly;create=true"
    spark.createDataFrame([("V1", "Venda")], "codevents string, desevents string").write.jdbc(url, "sljevent", properties=DERBY)
    db = jdbc.tenant_databases(spark, {"a": url}, DERBY)
    assert db.missing_for("a", ["stores", "code_lists"]) == ["stores"]
    assert [(r.list_name, r.code) for r in db["code_lists"].collect()] == [("sales_event", "V1")]
    assert "code_lists.color" in db.missing["a"]
    # a database that can't be reached is no missing table
    refused = jdbc.tenant_databases(spark, {"a": "jdbc:derby:memory:not_there"}, DERBY)
    with pytest.raises(Exception, match="not_there"):
        refused.missing_for("a", ["stores"])


def test_sql_files_leave_the_callers_views_alone(spark, tmp_path):
    (tmp_path / "n.sql").write_text("SELECT count(*) AS n FROM stores")
    spark.range(7).createOrReplaceTempView("stores")
    src = SourceTables.from_frames(spark, {"stores": spark.createDataFrame([("a", "01", "X", "R")], "tenant string, cemps string, class string, razas string")})
    assert [r.status for r in build_sql_folder(spark, src, str(tmp_path), str(tmp_path / "out"), ["a"]).collect()] == ["success"]
    assert spark.table("stores").count() == 7
    spark.catalog.dropTempView("stores")
