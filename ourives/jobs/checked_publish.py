"""Publish only datasets in which no column has lost all its values.

A column that is suddenly empty, or a dataset without rows, mostly means that an extract failed without an
error. What readers have is then better than what was built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.jobs.build import default_run_log
from ourives.jobs.publish import publish_tree, published_copies
from ourives.jobs.runlog import MEASURED_SCHEMA, append_run_log, log_frame
from ourives.sources.snapshots import new_run_id, read_tenant_snapshots, same_columns
from ourives.sources.storage import snapshot_folders

CHECK_SCHEMA = ("tenant string, dataset string, column_name string, rows bigint, nulls bigint, "
                "rows_before bigint, nulls_before bigint, emptied boolean, status string")


def column_nulls(spark: SparkSession, versions: list[tuple[str, str]]) -> dict[str, tuple[int, dict[str, int]]]:
    """Tenant -> rows, and NULLs in every column, of its version of a dataset: one pass without a shuffle of rows."""
    out = {}
    for schema, items in same_columns(spark, versions):
        columns = [c for c in schema.names if c != "tenant"]
        counts = read_tenant_snapshots(spark, items).groupBy("tenant").agg(
            F.count(F.lit(1)).alias("n"), F.array(*(F.count_if(F.col(c).isNull()) for c in columns)).alias("nulls")).collect()
        found = {r.tenant: (r.n, dict(zip(columns, r.nulls))) for r in counts}
        out |= {t: found.get(t, (0, dict.fromkeys(columns, 0))) for t, _ in items}
    return out


def publish_after_checks(spark: SparkSession, source: str, dest: str, type_: str, run_log: str | None = None) -> DataFrame:
    """Publish every snapshot under ``source`` like ``publish_tree``, but hold back those that have lost a column's values.

    One row per tenant, dataset and column: rows and NULLs of the new snapshot and of the copy published before (NULL without one).
    ``emptied`` is true where the copy has a value and the snapshot has none, or lacks the column. One such column
    holds the whole dataset: its copy stays untouched and ``status`` is 'held', otherwise 'published', or 'failed' where copying failed.
    The figures are appended to the run log as phase 'check', with the NULLs by column in the map ``nulls``.
    """
    new, old = {(t, d): v for t, d, v in snapshot_folders(spark, source)}, published_copies(spark, dest, type_)
    rows, log, run_id = [], [], new_run_id()
    for dataset in sorted({d for _, d in new}):
        now, before = (column_nulls(spark, [(t, v) for (t, d), v in side.items() if d == dataset and (t, d) in new]) for side in (new, old))
        for tenant, (n, nulls) in sorted(now.items()):
            log.append((tenant, dataset, n, nulls))
            n_before, nulls_before = before.get(tenant, (None, {}))
            for column in nulls | nulls_before:  # a column that one side lacks holds no value there
                here, there = nulls.get(column, n), nulls_before.get(column, n_before)
                rows.append((tenant, dataset, column, n, here, n_before, there, here == n and there != n_before))
    held = {r[:2] for r in rows if r[-1]}
    entries = log_frame(spark, [{"run_id": run_id, "phase": "check", "tenant": t, "dataset": d, "rows": n, "cols": len(nulls), "seconds": 0.0,
                                 "status": "held" if (t, d) in held else "success", "nulls": nulls} for t, d, n, nulls in log], MEASURED_SCHEMA)
    append_run_log(entries, run_log or default_run_log(source))
    copied = publish_tree(spark, source, dest, type_, run_log=run_log, run_id=run_id, held=held).collect()
    status = {(r.tenant, r.dataset): "published" if r.status == "success" else r.status for r in copied} | dict.fromkeys(held, "held")
    return spark.createDataFrame([(*r, status[r[:2]]) for r in rows], CHECK_SCHEMA)
