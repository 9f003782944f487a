import pytest
from pyspark.sql import functions as F

from ourives.jobs import publish
from ourives.jobs.publish import mend_published_copies, publish_buckets, publish_tree, read_snapshot, tree_path, verify_publish
from ourives.sources.snapshots import new_run_id, read_tenant_snapshot, write_tenant_snapshots
from ourives.sources.storage import dataset_manifest


def put(spark, base, tenant, rows, schema, dataset="lojas"):
    df = spark.createDataFrame([(tenant, *r) for r in rows], f"tenant string, {schema}")
    write_tenant_snapshots(df, [tenant], lambda t: f"{base}/{t}/{dataset}", f"{base}/_staging", new_run_id())


@pytest.fixture()
def trees(spark, tmp_path):
    """Two tenants whose snapshots of one dataset have different columns."""
    base, dest = str(tmp_path / "snapshots"), str(tmp_path / "copies")
    put(spark, base, "a", [("01",), ("02",)], "cemps string")
    put(spark, base, "b", [("01", "Um"), ("02", None)], "cemps string, razas string")
    put(spark, base, "c", [], "cemps string, razas string, n int")
    return base, dest


def test_columns_that_only_some_tenants_have_survive(spark, trees, tmp_path):
    base, dest = trees
    assert {r.status for r in publish_tree(spark, base, dest, "x").collect()} == {"success"}
    assert {r.status for r in verify_publish(spark, base, dest, "x").collect()} == {"ok"}
    assert sorted(map(tuple, read_tenant_snapshot(spark, tree_path(dest, "b", "x", "lojas")).collect())) == [("01", "Um"), ("02", None)]
    assert {(r.tenant, r.rows, r.cols) for r in dataset_manifest(spark, base).collect()} == {("a", 2, 1), ("b", 2, 2), ("c", 0, 3)}
    publish_buckets(spark, base, ["a", "b"], str(tmp_path / "buckets"))
    assert read_snapshot(spark, str(tmp_path / "buckets"), "b", "lojas").columns == ["tenant", "cemps", "razas"]


def test_a_lost_column_and_changed_rows_are_named_and_mended(spark, trees):
    base, dest = trees
    put(spark, base, "a", [(k, str(k)) for k in range(3000)], "n int, s string", "vendas")
    publish_tree(spark, base, dest, "x")
    put(spark, f"{dest}/ai", "b/x", [("01",), ("02",)], "cemps string")  # a copy that lacks a column
    rows = [(k, "other" if k == 7 else str(k)) for k in range(3000) if k != 9] + [(11, "11")]
    put(spark, f"{dest}/ai", "a/x", rows, "n int, s string", "vendas")
    assert {(r.tenant, r.dataset): r.status for r in verify_publish(spark, base, dest, "x").collect()} == {
        ("a", "lojas"): "ok", ("b", "lojas"): "mismatch", ("c", "lojas"): "ok", ("a", "vendas"): "mismatch"}
    untouched = read_tenant_snapshot(spark, tree_path(dest, "a", "x", "lojas")).inputFiles()
    found = {(r.dataset, *r.row_values): (r.rows_source, r.rows_dest) for r in mend_published_copies(spark, base, dest, "x", f"{dest}/_report").collect()}
    assert found == {("lojas", "01", "Um"): (1, 0), ("lojas", "01", None): (0, 1), ("vendas", "7", "7"): (1, 0), ("vendas", "7", "other"): (0, 1),
                     ("vendas", "9", "9"): (1, 0), ("vendas", "11", "11"): (1, 2)}
    assert {r.status for r in verify_publish(spark, base, dest, "x").collect()} == {"ok"}
    assert read_tenant_snapshot(spark, tree_path(dest, "a", "x", "lojas")).inputFiles() == untouched


def test_copies_keep_the_files_of_their_snapshot(spark, tmp_path):
    base, dest = str(tmp_path / "snapshots"), str(tmp_path / "copies")
    df = spark.range(0, 3000, 1, 3).selectExpr("'a' AS tenant", "id AS n")
    df.drop("tenant").write.parquet(f"{base}/a/lojas/v000000001-{'0' * 32}")
    publish_tree(spark, base, dest, "x")
    copy = read_tenant_snapshot(spark, tree_path(dest, "a", "x", "lojas"))
    files = copy.groupBy(F.input_file_name()).agg(F.min("n").alias("a"), F.max("n").alias("b")).collect()
    assert sorted((f.a, f.b) for f in files) == [(0, 999), (1000, 1999), (2000, 2999)]


def test_copying_sorts_no_rows(spark, tmp_path, monkeypatch):
    rows, base, open_files = spark.createDataFrame([("a", 1), ("b", 2)], "tenant string, n int"), str(tmp_path / "s"), []
    write_tenant_snapshots(rows, ["a", "b"], lambda t: f"{base}/{t}/d", f"{base}/_staging", "r")

    def write(df, *args, **kwargs):
        open_files.append(int(df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write_tenant_snapshots(df, *args, **kwargs)

    monkeypatch.setattr(publish, "write_tenant_snapshots", write)
    assert {r.status for r in publish.publish_tree(spark, base, str(tmp_path / "p"), "x").collect()} == {"success"}
    assert open_files == [2]  # one for each tenant, so none has to be sorted
