"""Build the eight datasets for many tenants and replace their snapshots.

All tenants of a dataset are built by one Spark plan over the tenant-tagged
source tables and written by one job (:mod:`ourives.sources.snapshots`), so
a run costs eight jobs, not tenants x eight. A tenant without rows in a table
a dataset reads fails only that dataset; if the shared plan fails, the
dataset is retried tenant by tenant so one bad tenant cannot stop the others.
A failed dataset keeps its previous snapshot.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.jobs.registry import DATASETS, DatasetSpec
from ourives.jobs.runlog import MEASURED_SCHEMA, append_run_log, error_text, log_frame
from ourives.sources.fs import FileSystem
from ourives.sources.snapshots import new_run_id, write_measured_snapshots
from ourives.sources.tables import SourceTables


class TenantNotAllowed(ValueError):
    pass


def snapshot_path(base: str, tenant: str, dataset: str) -> str:
    return f"{base.rstrip('/')}/{tenant}/{dataset}"


def default_run_log(base: str) -> str:
    return f"{base.rstrip('/')}/_run_log"


def tenants_by_table(src: SourceTables, tables) -> dict[str, set[str]]:
    """Tenants having rows in each readable table: one small job over the
    tenant columns; the result is bounded by tables x tenants."""
    tables = sorted(t for t in set(tables) if src.readable(t))
    if not tables:
        return {}
    parts = [src.raw(t).select(F.lit(t).alias("t"), "tenant").where(F.col("tenant").isNotNull())
             .distinct() for t in tables]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    out: dict[str, set[str]] = {t: set() for t in tables}
    for r in u.collect():
        out[r["t"]].add(r["tenant"])
    return out


def all_tenants(src: SourceTables) -> list[str]:
    """Every tenant with rows in any source table the datasets read."""
    presence = tenants_by_table(src, {t for d in DATASETS for t in d.reads})
    return sorted(set().union(*presence.values())) if presence else []


def write_dataset(spec: DatasetSpec, src: SourceTables, tenants: list[str],
                  path_for, staging_root: str, run_id: str, as_of=None,
                  keep_tenant_column: bool = False) -> dict[str, tuple[int, dict[str, int]]]:
    df = spec.build(src, as_of)
    return write_measured_snapshots(df, tenants, path_for, staging_root, run_id,
                                    sort=list(spec.sort), drop=list(spec.drop),
                                    keep_tenant_column=keep_tenant_column, dealt=spec.dealt)


def build_datasets(
    spark: SparkSession,
    src: SourceTables,
    tenants: list[str],
    path_for,
    staging_root: str,
    run_id: str,
    as_of: dt.date | str | None = None,
    datasets: tuple[DatasetSpec, ...] = DATASETS,
    keep_tenant_column: bool = False,
    parallel: int = 4,
) -> list[dict]:
    """Build and swap in each dataset for ``tenants``; return run-log rows.

    A tenant whose source lacks a table the dataset reads fails that dataset
    (its previous snapshot stays); the others are built together.
    """
    def one(spec: DatasetSpec) -> list[dict]:
        start = time.time()
        missing = {t: src.missing_for(t, spec.reads) for t in tenants}
        ok = [t for t in tenants if not missing[t]]
        results: dict[str, tuple[str, int | None, str | None]] = {}
        nulls: dict[str, dict[str, int]] = {}

        def done(written: dict[str, tuple[int, dict[str, int]]]) -> None:
            for t, (n, by_column) in written.items():
                results[t], nulls[t] = ("success", n, None), by_column

        for t in tenants:
            if missing[t]:
                results[t] = ("failed", None,
                              "missing source table(s) " + ", ".join(missing[t]))
        if ok:
            try:
                done(write_dataset(spec, src.for_tenants(ok), ok,
                                   lambda t, n=spec.name: path_for(t, n),
                                   staging_root, run_id, as_of, keep_tenant_column))
            except Exception:  # isolate the failing tenant(s)
                for t in ok:
                    try:
                        done(write_dataset(spec, src.for_tenants([t]), [t],
                                           lambda t_, n=spec.name: path_for(t_, n),
                                           staging_root, run_id, as_of, keep_tenant_column))
                    except Exception as e:
                        results[t] = ("failed", None, error_text(e))
        seconds = time.time() - start
        out = []
        for t in tenants:
            status, n, err = results[t]
            out.append({"tenant": t, "dataset": spec.name, "rows": n,
                        "cols": spec.cols if status == "success" else None,
                        "seconds": seconds, "status": status, "error": err, "nulls": nulls.get(t)})
        return out

    # the datasets are independent Spark jobs: submit a few at a time so the
    # scheduler overlaps their stages
    for t in {t for d in datasets for t in d.reads}:
        src.readable(t)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        # each job keeps the caller's job group, so that cancelling the group stops the build
        running = [pool.submit(inheritable_thread_target(spark)(one), d) for d in datasets]
        return [r for job in running for r in job.result()]


def build_all_tenants(
    spark: SparkSession,
    src: SourceTables,
    base: str,
    tenants: list[str] | None = None,
    as_of: dt.date | str | None = None,
    run_log: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build every dataset for every listed tenant (default: all tenants in
    the tables) into ``{base}/{tenant}/{dataset}`` and append one run-log
    row per tenant and dataset, with the NULLs by column, to the run log (default ``{base}/_run_log``).
    Returns those run-log rows."""
    run_id = run_id or new_run_id()
    if tenants is None:
        tenants = all_tenants(src)
    staging = f"{base.rstrip('/')}/_staging/{run_id}"
    fs = FileSystem(spark)
    try:
        rows = build_datasets(spark, src, list(tenants),
                              lambda t, d: snapshot_path(base, t, d), staging, run_id, as_of)
    finally:
        if fs.exists(staging):
            fs.delete_tree(staging)
    for r in rows:
        r.update(run_id=run_id, phase="build")
    append_run_log(log_frame(spark, rows, MEASURED_SCHEMA), run_log or default_run_log(base))
    return log_frame(spark, rows)


def check_allowed(tenant: str, allow: list[str] | None, src: SourceTables | None = None) -> None:
    """Reject a tenant that is not on the allow-list (compared exactly).

    Without an explicit list, the allow-list is every tenant in the tables.
    """
    if allow is None:
        if src is None:
            raise TenantNotAllowed("no allow-list given")
        allow = all_tenants(src)
    if tenant not in allow:
        raise TenantNotAllowed(f"tenant {tenant!r} is not on the allow-list")


def build_one_tenant(
    spark: SparkSession,
    src: SourceTables,
    base: str,
    tenant: str,
    allow: list[str] | None = None,
    as_of: dt.date | str | None = None,
    publish: bool = False,
    destination: str | None = None,
    type_: str | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """Build one allow-listed tenant, replacing only its snapshots; with
    ``publish`` the new snapshots are then published as a tree."""
    check_allowed(tenant, allow, src)
    log = build_all_tenants(spark, src, base, [tenant], as_of, run_log)
    if publish:
        from ourives.jobs.publish import publish_tree
        if not destination or not type_:
            raise ValueError("publishing needs a destination and a type")
        publish_tree(spark, base, destination, type_, [tenant],
                     run_log=run_log or default_run_log(base))
    return log


def bucket_name(tenant: str) -> str:
    """Default bucket of a tenant: lower-cased, every ``_`` replaced by ``-``."""
    return tenant.lower().replace("_", "-")


BUCKET_RESULT_SCHEMA = "bucket string, dataset string, rows bigint, status string, error string"


def build_and_publish_bucket(
    spark: SparkSession,
    src: SourceTables,
    tenant: str,
    root: str,
    bucket: str | None = None,
    allow: list[str] | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Build one tenant's datasets straight into ``{root}/{bucket}/{dataset}.parquet``.

    Objects carry the ``tenant`` column. Staging lives in a hidden folder of
    the bucket made for this run and is removed afterwards, also on failure,
    so no copy is left behind; other objects in the bucket are not touched.
    """
    check_allowed(tenant, allow, src)
    bucket = bucket or bucket_name(tenant)
    run_id = new_run_id()
    broot = f"{root.rstrip('/')}/{bucket}"
    staging = f"{broot}/_staging-{run_id}"
    fs = FileSystem(spark)
    try:
        rows = build_datasets(spark, src.for_tenants([tenant]), [tenant],
                              lambda t, d: f"{broot}/{d}.parquet", staging, run_id, as_of,
                              keep_tenant_column=True)
    finally:
        if fs.exists(staging):
            fs.delete_tree(staging)
    return spark.createDataFrame(
        [(bucket, r["dataset"], r["rows"], r["status"], r["error"]) for r in rows],
        BUCKET_RESULT_SCHEMA)


def rerun_after_stop(
    spark: SparkSession,
    src: SourceTables,
    base: str,
    tenants: list[str] | None = None,
    as_of: dt.date | str | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """Restart a stopped all-tenant build with the same parameters.

    A stop leaves every snapshot whole, old or new. The rebuild replaces them all, so the
    result equals one uninterrupted run, and running it again changes no snapshot's rows.
    """
    return build_all_tenants(spark, src, base, tenants, as_of, run_log)
