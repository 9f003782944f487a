import os

import pytest
from pyspark.sql import functions as F
from rows import tables

from ourives.jobs import build as b
from ourives.jobs import publish as p
from ourives.jobs.registry import DATASETS
from ourives.jobs.runlog import column_fill, read_run_log, run_summary
from ourives.plans.sales import build_sales
from ourives.sources.fs import FileSystem
from ourives.sources.snapshots import current_version, read_tenant_snapshot, write_measured_snapshots
from ourives.sources.storage import dataset_manifest, file_listing
from ourives.sources.tables import SourceTables


def src_folder(spark, src):
    return src.folder


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    folder = f"{data_dir}/sf0.001"
    src = SourceTables.from_folder(spark, folder)
    base = str(tmp_path_factory.mktemp("snap"))
    log = b.build_all_tenants(spark, src, base, as_of="2025-06-30")
    return src, base, log


def test_build_logs_every_tenant_and_dataset(built):
    src, base, log = built
    rows = log.collect()
    tenants = {r.tenant for r in rows}
    assert len(rows) == len(tenants) * 8
    assert all(r.status == "success" for r in rows), [r for r in rows if r.status != "success"]
    cols = {r.dataset: r.cols for r in rows}
    assert cols == {"sales": 23, "product_catalog": 34, "stock_valuation": 13, "customers": 39,
                    "sellers": 3, "stores": 3, "seller_targets": 5, "store_targets": 4}
    assert len({r.run_id for r in rows}) == 1


def test_snapshots_equal_the_plan_per_tenant(spark, built):
    src, base, log = built
    expected = {r.tenant: r.rows for r in log.where("dataset = 'sales'").collect()}
    plan = build_sales(src).groupBy("tenant").count().collect()
    assert {r.tenant: r["count"] for r in plan if r["count"]} == {
        t: n for t, n in expected.items() if n}
    t = sorted(expected)[0]
    snap = read_tenant_snapshot(spark, f"{base}/{t}/sales")
    assert "tenant" not in snap.columns
    assert snap.count() == expected[t]
    # rows are stored newest first
    dates = [r.Data for r in snap.select("Data").collect()]
    assert dates == sorted(dates, reverse=True)


def test_empty_result_replaces_old_snapshot(spark, built, tmp_path):
    src, base, _ = built
    t = sorted(r.tenant for r in built[2].collect())[0]
    work = str(tmp_path)
    b.build_all_tenants(spark, src, work, [t])
    # the tenant's source now lacks the stores table
    lacking = SourceTables.from_folder(spark, src_folder(spark, src))
    lacking.missing = {t: {"stores"}}
    log = b.build_all_tenants(spark, lacking, work, [t]).collect()
    by = {r.dataset: r for r in log}
    # the stores dataset reads only the stores table, which the tenant now lacks
    assert by["stores"].status == "failed"
    assert read_tenant_snapshot(spark, f"{work}/{t}/stores").count() > 0  # previous snapshot kept
    assert by["customers"].status == "success"


def test_empty_result_is_written_with_full_schema(spark, built, tmp_path):
    src, _, _ = built
    t = sorted(r.tenant for r in built[2].collect())[0]
    work = str(tmp_path)
    b.build_all_tenants(spark, src, work, [t])
    # every line of the tenant becomes a return, so no sales remain
    lines = src["movement_lines"].withColumn("tipoops", F.lit(91))
    log = b.build_all_tenants(spark, src.with_override("movement_lines", lines), work, [t])
    r = [x for x in log.collect() if x.dataset == "sales"][0]
    assert (r.status, r.rows) == ("success", 0)
    snap = read_tenant_snapshot(spark, f"{work}/{t}/sales")
    assert snap.count() == 0 and len(snap.columns) == 23


def test_unlisted_tenant_rejected_before_any_write(spark, built, tmp_path):
    src, _, _ = built
    with pytest.raises(b.TenantNotAllowed):
        b.build_one_tenant(spark, src, str(tmp_path / "x"), "nobody", allow=["a", "b"])
    assert not os.path.exists(tmp_path / "x")


def test_rerun_is_idempotent_and_recovers(spark, built, tmp_path):
    src, base, log = built
    t = sorted(r.tenant for r in log.collect())[0]
    work = str(tmp_path)
    b.build_all_tenants(spark, src, work, [t])
    before = sorted(map(repr, read_tenant_snapshot(spark, f"{work}/{t}/sales").collect()))
    # a reader that began before the rebuild finishes on the version it began with
    reading = read_tenant_snapshot(spark, f"{work}/{t}/sales")
    b.rerun_after_stop(spark, src, work, [t])
    assert sorted(map(repr, read_tenant_snapshot(spark, f"{work}/{t}/sales").collect())) == before
    assert sorted(map(repr, reading.collect())) == before


def test_publish_tree_verify_and_summary(spark, built, tmp_path):
    src, base, log = built
    dest = str(tmp_path / "pub")
    out = p.publish_tree(spark, base, dest, "forecast").collect()
    assert out and all(r.status == "success" for r in out)
    t = out[0].tenant
    assert os.path.isdir(f"{dest}/ai/{t}/forecast/sales")
    v = p.verify_publish(spark, base, dest, "forecast").collect()
    assert {r.status for r in v} == {"ok"}
    # alter one copy: drop a row of the sales copy of tenant t
    stored = current_version(FileSystem(spark), f"{dest}/ai/{t}/forecast/sales")
    copy = spark.read.parquet(stored)
    n = copy.count()
    altered = str(tmp_path / "altered")
    copy.limit(max(n - 1, 0)).write.parquet(altered)
    FileSystem(spark).delete_tree(stored)
    FileSystem(spark).rename(altered, stored)
    FileSystem(spark).delete_tree(f"{dest}/ai/{t}/forecast/stores")
    v = {(r.tenant, r.dataset): r.status for r in p.verify_publish(spark, base, dest, "forecast").collect()}
    assert v[(t, "sales")] == "mismatch"
    assert v[(t, "stores")] == "missing"
    s = run_summary(read_run_log(spark, b.default_run_log(base))).collect()
    phases = {r.phase: r for r in s}
    assert phases["build"].failed == 0 and phases["build"].status == "success"
    assert phases["publish"].total == len(out)


def test_buckets_round_trip_and_glob(spark, built, tmp_path):
    src, base, log = built
    tenants = sorted({r.tenant for r in log.collect()})
    root = str(tmp_path / "buckets")
    for t in tenants[:2]:
        r = p.publish_bucket(spark, base, t, root).collect()
        assert all(x.status == "success" for x in r) and len(r) == 8
    bk = b.bucket_name(tenants[0])
    back = p.read_snapshot(spark, root, bk, "sales")
    snap = read_tenant_snapshot(spark, f"{base}/{tenants[0]}/sales")
    assert back.count() == snap.count()
    assert back.schema["tenant"].dataType.simpleString() == "string"
    with pytest.raises(FileNotFoundError):
        p.read_snapshot(spark, root, bk, "nothing")
    # damage one object: made-up bytes that are not Parquet
    target = current_version(FileSystem(spark), f"{root}/{bk}/stores.parquet")
    for f in os.listdir(target):
        if f.endswith(".parquet"):
            with open(os.path.join(target, f), "wb") as fh:
                fh.write(b"not parquet")
    g = {(r.bucket, r.dataset): r.status for r in p.read_snapshots_glob(
        spark, root, [b.bucket_name(t) for t in tenants[:2]], "store*").collect()}
    assert g[(bk, "stores")] == "failed"
    assert g[(bk, "store_targets")] == "loaded"
    assert g[(b.bucket_name(tenants[1]), "stores")] == "loaded"
    assert len(g) == 4


def test_listing_and_manifest(spark, built):
    src, base, log = built
    files = file_listing(spark, base).collect()
    assert files and all(not os.path.basename(r.path).startswith(("_", ".")) for r in files)
    assert all(r.bytes > 0 for r in files)
    m = {(r.tenant, r.dataset): r for r in dataset_manifest(spark, base, {"k": "v"}).collect()}
    expected = {(r.tenant, r.dataset): r.rows for r in log.collect()}
    assert {k: v.rows for k, v in m.items()} == expected
    assert all(v.fields == {"k": "v"} and v.format == "parquet" for v in m.values())
    cols = {d.name: d.cols for d in DATASETS}
    assert all(v.cols == cols[v.dataset] for v in m.values())


def test_multi_tenant_bucket_publish_equals_single(spark, built, tmp_path):
    src, base, log = built
    tenants = sorted({r.tenant for r in log.collect()})[:3]
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    for t in tenants:
        p.publish_bucket(spark, base, t, one)
    res = p.publish_buckets(spark, base, tenants, many).collect()
    assert len(res) == 8 * len(tenants) and all(r.status == "success" for r in res)
    for t in tenants:
        bk = b.bucket_name(t)
        for d in ("sales", "stores"):
            a = sorted(map(repr, p.read_snapshot(spark, one, bk, d).collect()))
            c = sorted(map(repr, p.read_snapshot(spark, many, bk, d).collect()))
            assert a == c


def test_unusual_tenant_names_and_missing_tables(spark, tmp_path):
    # made-up tenants whose names look like encoded text
    names = ["loja 1", "a+b", "x%41"]
    src = tables(spark, stores=[dict(tenant=t, cemps="01", razas=t) for t in names])
    base, dest = str(tmp_path / "s"), str(tmp_path / "d")
    b.build_all_tenants(spark, src, base, names)
    assert {(r.tenant, r.rows) for r in dataset_manifest(spark, base).where("dataset = 'stores'").collect()} == {
        (t, 1) for t in names}
    copied = p.publish_tree(spark, base, dest, "t", [*names, "never built"])
    assert {(r.tenant, r.rows, r.status) for r in copied.where("dataset = 'stores' OR dataset IS NULL").collect()} == {
        *((t, 1, "success") for t in names), ("never built", None, "skipped")}
    src.missing["a+b"] = {"stores"}
    result = {r.dataset: r for r in b.build_and_publish_bucket(
        spark, src, "a+b", str(tmp_path / "b"), allow=["a+b"]).collect()}
    assert result["stores"].status == "failed" and result["customers"].status == "success"


def test_logged_nulls_equal_a_recount(spark, built):
    _, base, log = built
    fill = column_fill(read_run_log(spark, b.default_run_log(base)))
    found = {(r.tenant, r.dataset, r.column_name): (r.rows, r.nulls) for r in fill.collect()}
    datasets = {(r.tenant, r.dataset) for r in log.collect()}
    assert {k[:2] for k in found} == datasets
    for tenant, dataset in sorted(datasets):
        if dataset in ("sales", "customers", "stock_valuation"):
            snap = read_tenant_snapshot(spark, f"{base}/{tenant}/{dataset}")
            counts = snap.agg(F.count("*"), *(F.count_if(F.col(c).isNull()) for c in snap.columns)).first()
            assert {k[2]: v for k, v in found.items() if k[:2] == (tenant, dataset)} == {
                c: (counts[0], n) for c, n in zip(snap.columns, counts[1:])}


@pytest.mark.parametrize("sort", [None, ["-x"]])
def test_writes_are_measured_exactly(spark, tmp_path, sort):
    names = [f"t{i}" for i in range(60)]
    df = spark.range(30_000).selectExpr("concat('t', id % 59) AS tenant", "IF(id % 7 = 0, NULL, id) AS x", "IF(id % 59 = 5, NULL, 'y') AS y")
    want = {r.tenant: (r.n, {"x": r.x, "y": r.y}) for r in df.groupBy("tenant").agg(
        F.count("*").alias("n"), F.count_if(F.col("x").isNull()).alias("x"), F.count_if(F.col("y").isNull()).alias("y")).collect()}
    write = lambda df, to: write_measured_snapshots(df, names, lambda t: f"{tmp_path}/{to}/{t}", f"{tmp_path}/_staging", "run", sort=sort)
    assert write(df, "full") == want | {"t59": (0, {"x": 0, "y": 0})}
    assert set(map(repr, write(df.where("false"), "none").values())) == {repr((0, {"x": 0, "y": 0}))}
    assert write(spark.createDataFrame([], df.schema), "empty") == dict.fromkeys(names, (0, {"x": 0, "y": 0}))
