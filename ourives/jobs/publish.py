"""Publish snapshots to other storage and check the copies.

* :func:`publish_tree` copies each tenant's snapshots to
  ``{dest}/ai/{tenant}/{type}/{dataset}``;
* :func:`publish_bucket` upserts one tenant's snapshots as objects
  ``{root}/{bucket}/{dataset}.parquet`` of a flat bucket;
* :func:`verify_publish` compares copies with their sources by content;
* :func:`mend_published_copies` names the rows that differ and copies anew.

Destinations are any URI Spark can write. Copies go through the same atomic
snapshot swap as builds, so a reader never sees half a copy.
"""

from __future__ import annotations

import fnmatch
import time
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.jobs.build import BUCKET_RESULT_SCHEMA, bucket_name, default_run_log
from ourives.jobs.runlog import append_run_log, error_text, log_frame
from ourives.sources.fs import FileSystem
from ourives.sources.snapshots import (
    current_version, new_run_id, read_tenant_snapshot, read_tenant_snapshots, same_columns,
    write_tenant_snapshots,
)
from ourives.sources.storage import content_summary, snapshot_folders

PUBLISH_SCHEMA = ("tenant string, dataset string, destination string, rows bigint, "
                  "status string, error string")


def tree_path(dest: str, tenant: str, type_: str, dataset: str) -> str:
    return f"{dest.rstrip('/')}/ai/{tenant}/{type_}/{dataset}"


def _built_tenants(fs: FileSystem, base: str) -> list[str]:
    return sorted(e.name for e in fs.children(base) if e.is_dir and not e.name.startswith(("_", ".")))


def publish_tree(spark: SparkSession, source: str, dest: str, type_: str,
                 tenants: list[str] | None = None, run_log: str | None = None,
                 run_id: str | None = None, held: Collection[tuple[str, str]] = ()) -> DataFrame:
    """Copy each listed tenant's dataset snapshots under ``ai/{tenant}/{type}/``,
    but for the pairs of tenant and dataset in ``held``.

    One Spark job per dataset copies all listed tenants together; a failed
    copy is retried per tenant and reported, the rest continue. A listed tenant
    without snapshots is reported as skipped. Every copy is compared
    with its source by content before it counts as a success.
    """
    fs = FileSystem(spark)
    run_id = run_id or new_run_id()
    built = _built_tenants(fs, source)
    listed = built if tenants is None else list(tenants)
    folders = [(t, d, p) for t, d, p in snapshot_folders(spark, source) if t in listed]
    results: list[dict] = []
    have = {t for t, _, _ in folders}
    for t in listed:
        if t not in have:
            results.append({"tenant": t, "dataset": None, "destination": None, "rows": None,
                            "status": "skipped", "error": "tenant has no snapshots",
                            "seconds": 0.0})
    folders = [f for f in folders if f[:2] not in held]
    staging = f"{dest.rstrip('/')}/_staging/{run_id}"

    def one(dataset: str) -> list[dict]:
        start = time.time()
        part = [(t, p) for t, d, p in folders if d == dataset]
        outcome = _copy(spark, dataset, part, dest, type_, staging, run_id)
        secs = time.time() - start
        return [{"tenant": t, "dataset": dataset,
                 "destination": tree_path(dest, t, type_, dataset), "rows": n,
                 "status": status, "error": err, "seconds": secs}
                for t, (n, status, err) in outcome.items()]

    try:
        # datasets are copied by independent jobs, a few at a time
        with ThreadPoolExecutor(max_workers=4) as pool:
            for rows in pool.map(one, sorted({d for _, d, _ in folders})):
                results.extend(rows)
    finally:
        if fs.exists(staging):
            fs.delete_tree(staging)
    log_rows = [{"run_id": run_id, "phase": "publish", "tenant": r["tenant"],
                 "dataset": r["dataset"], "rows": r["rows"], "cols": None,
                 "seconds": r["seconds"], "status": r["status"], "error": r["error"]}
                for r in results]
    if log_rows:
        append_run_log(log_frame(spark, log_rows), run_log or default_run_log(source))
    return spark.createDataFrame(
        [(r["tenant"], r["dataset"], r["destination"], r["rows"], r["status"], r["error"])
         for r in results], PUBLISH_SCHEMA)


def _writing_unsorted(spark: SparkSession, tenants: int) -> SparkSession:
    """A session like ``spark`` whose tasks keep a file open for each tenant. Otherwise they sort whole
    snapshots by tenant before they write them, which large ones do on disk."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", tenants)
    return own


def _copy(spark, dataset, part, dest, type_, staging, run_id):
    fs = FileSystem(spark)

    def run(items):
        df = read_tenant_snapshots(_writing_unsorted(spark, len(items)), items)
        counts = write_tenant_snapshots(df, [t for t, _ in items],
                                        lambda t: tree_path(dest, t, type_, dataset),
                                        staging, run_id, dealt=True)
        copies = _summaries(spark, [
            (t, current_version(fs, tree_path(dest, t, type_, dataset))) for t, _ in items])
        sources = _summaries(spark, items)
        return {t: (counts[t], "success", None) if copies[t] == sources[t]
                else (counts[t], "failed", "copy differs from source")
                for t, _ in items}
    out = {}
    try:
        for _, items in same_columns(spark, part):
            out.update(run(items))
    except Exception:
        for item in part:
            if item[0] not in out:
                try:
                    out.update(run([item]))
                except Exception as e:
                    out[item[0]] = (None, "failed", error_text(e))
    return out


def _summaries(spark: SparkSession, versions: list[tuple[str, str]]) -> dict[str, tuple]:
    """Tenant -> row count, checksums and columns of its version of a dataset."""
    out = {}
    for schema, items in same_columns(spark, versions):
        cols = sorted(c for c in schema.names if c != "tenant")
        found = {r["tenant"]: (r["rows"], r["_h1"], r["_h2"], tuple(cols))
                 for r in content_summary(read_tenant_snapshots(spark, items), cols, ["tenant"]).collect()}
        if set(found) - {t for t, _ in items}:
            raise ValueError("rows of an unknown tenant")
        out |= {t: found.get(t, (0, None, None, tuple(cols))) for t, _ in items}
    return out


VERIFY_SCHEMA = "tenant string, dataset string, rows_source bigint, rows_dest bigint, status string"


def published_copies(spark: SparkSession, dest: str, type_: str) -> dict[tuple[str, str], str]:
    """(tenant, dataset) -> newest version's folder of every published copy."""
    fs, found = FileSystem(spark), {}
    for t in fs.children(f"{dest.rstrip('/')}/ai"):
        for d in fs.children(f"{t.path}/{type_}") if t.is_dir else []:
            version = current_version(fs, d.path) if d.is_dir else None
            if version:
                found[(t.name, d.name)] = version
    return found


def verify_publish(spark: SparkSession, source: str, dest: str, type_: str) -> DataFrame:
    """Compare every published copy with its source snapshot.

    One row per tenant and dataset on either side: 'ok' (same multiset of
    rows), 'mismatch', 'missing' (only the source has it) or 'extra' (only
    the copy has it). Byte sizes are ignored since rewriting changes them.
    """
    src = {(t, d): p for t, d, p in snapshot_folders(spark, source)}
    dst = published_copies(spark, dest, type_)
    rows = []
    for dataset in sorted({d for _, d in set(src) | set(dst)}):
        summaries = {side: _summaries(spark, [(t, p) for (t, d), p in found.items() if d == dataset])
                     for side, found in (("s", src), ("d", dst))}
        for t in sorted(set(summaries["s"]) | set(summaries["d"])):
            a, b = summaries["s"].get(t), summaries["d"].get(t)
            if a is None:
                rows.append((t, dataset, None, b[0], "extra"))
            elif b is None:
                rows.append((t, dataset, a[0], None, "missing"))
            else:
                rows.append((t, dataset, a[0], b[0], "ok" if a == b else "mismatch"))
    return spark.createDataFrame(rows, VERIFY_SCHEMA)


DIFFERENCE_SCHEMA = "tenant string, dataset string, row_values array<string>, rows_source bigint, rows_dest bigint"
BROADCAST_ROWS = 1_000_000  # most hashes sent to all executors; more are joined by a shuffle


def _differing_rows(spark: SparkSession, dataset: str, tenants: list[str], src: dict, dst: dict) -> DataFrame:
    """Rows that the tenants' snapshots and copies of a dataset don't hold equally often.

    Rows are compared by hash first. Only those whose hash isn't on both sides equally often are
    then shuffled as text and counted. A column that one side lacks is NULL there."""
    def side(found: dict, n: int) -> DataFrame:
        out = None
        for schema, items in same_columns(spark, [(t, found[t, dataset]) for t in tenants if (t, dataset) in found]):
            df = read_tenant_snapshots(spark, items)
            values = F.array(*(F.col(c).cast("string") if c in schema.names else F.lit(None).cast("string") for c in columns))
            df = df.select("tenant", values.alias("row_values"), F.lit(n).alias("side"))
            out = df if out is None else out.unionByName(df)
        return out

    columns = {}  # in the order of the source, then what only copies have
    for found in (src, dst):
        for schema, _ in same_columns(spark, [(t, found[t, dataset]) for t in tenants if (t, dataset) in found]):
            columns |= dict.fromkeys(c for c in schema.names if c != "tenant")
    sides = [s for s in (side(src, 1), side(dst, -1)) if s is not None]
    rows = (sides[0].unionByName(sides[1]) if len(sides) > 1 else sides[0]).withColumn(
        "hash", F.xxhash64("row_values", F.transform("row_values", lambda v: v.isNull())))
    suspect = rows.groupBy("tenant", "hash").agg(F.sum("side").alias("n")).where("n <> 0").select("tenant", "hash").persist()
    few = suspect.count() <= BROADCAST_ROWS
    counts = rows.join(F.broadcast(suspect) if few else suspect, ["tenant", "hash"], "left_semi").groupBy("tenant", "row_values").agg(
        F.count_if(F.col("side") == 1).alias("rows_source"), F.count_if(F.col("side") == -1).alias("rows_dest"))
    return counts.where("rows_source <> rows_dest").select("tenant", F.lit(dataset).alias("dataset"), "row_values", "rows_source", "rows_dest")


def mend_published_copies(spark: SparkSession, source: str, dest: str, type_: str, report: str) -> DataFrame:
    """Name every row in which copies differ from their source snapshots, and copy those anew.

    One row per tenant, dataset and distinct row that the two sides don't hold equally often:
    ``row_values`` (all values as text, in the order of the columns, without the tenant) and how often either
    side holds it. It is written to the folder ``report`` before anything is mended. Missing copies are made;
    equal copies and copies without a source stay untouched.
    """
    src, dst = {(t, d): p for t, d, p in snapshot_folders(spark, source)}, published_copies(spark, dest, type_)
    wrong: dict[str, list[str]] = {}
    for r in verify_publish(spark, source, dest, type_).where("status IN ('mismatch', 'missing')").collect():
        wrong.setdefault(r.dataset, []).append(r.tenant)
    found = spark.createDataFrame([], DIFFERENCE_SCHEMA)
    for dataset, tenants in wrong.items():
        found = found.unionByName(_differing_rows(spark, dataset, tenants, src, dst))
    found.write.parquet(report)
    run_id = new_run_id()
    staging = f"{dest.rstrip('/')}/_staging/{run_id}"
    try:
        for dataset, tenants in wrong.items():
            for tenant, (_, status, error) in _copy(spark, dataset, [(t, src[t, dataset]) for t in tenants], dest, type_, staging, run_id).items():
                if status != "success":
                    raise OSError(f"could not mend {dataset} of {tenant}: {error}")
    finally:
        if FileSystem(spark).exists(staging):
            FileSystem(spark).delete_tree(staging)
    return spark.read.schema(DIFFERENCE_SCHEMA).parquet(report)


def publish_bucket(spark: SparkSession, base: str, tenant: str, root: str,
                   dataset: str = "all", bucket: str | None = None) -> DataFrame:
    """Upsert a tenant's snapshots into ``{root}/{bucket}/{dataset}.parquet``.

    Each chosen object is replaced whole (inserted when absent); the objects
    carry the ``tenant`` column; other objects in the bucket stay."""
    fs = FileSystem(spark)
    bucket = bucket or bucket_name(tenant)
    broot = f"{root.rstrip('/')}/{bucket}"
    tdir = f"{base.rstrip('/')}/{tenant}"
    names = sorted(e.name for e in fs.children(tdir) if e.is_dir and not e.name.startswith(("_", ".")))
    if dataset != "all":
        names = [n for n in names if n == dataset] or [dataset]
    run_id = new_run_id()
    staging = f"{broot}/_staging-{run_id}"
    rows = []
    try:
        for name in names:
            try:
                df = read_tenant_snapshot(spark, f"{tdir}/{name}", tenant)
                counts = write_tenant_snapshots(df, [tenant], lambda t: f"{broot}/{name}.parquet",
                                                staging, run_id, keep_tenant_column=True, dealt=True)
                rows.append((bucket, name, counts[tenant], "success", None))
            except Exception as e:
                rows.append((bucket, name, None, "failed", error_text(e)))
    finally:
        if fs.exists(staging):
            fs.delete_tree(staging)
    return spark.createDataFrame(rows, BUCKET_RESULT_SCHEMA)


def publish_buckets(spark: SparkSession, base: str, tenants: list[str], root: str,
                    buckets: dict[str, str] | None = None) -> DataFrame:
    """Publish every dataset of several tenants to their buckets, one Spark
    job per dataset for all tenants (same objects as :func:`publish_bucket`)."""
    fs = FileSystem(spark)
    buckets = {t: (buckets or {}).get(t) or bucket_name(t) for t in tenants}
    folders = [(t, d, p) for t, d, p in snapshot_folders(spark, base) if t in buckets]
    run_id = new_run_id()
    staging = f"{root.rstrip('/')}/_staging-{run_id}"
    rows = []
    try:
        for name in sorted({d for _, d, _ in folders}):
            items = [(t, p) for t, d, p in folders if d == name]
            for _, own in same_columns(spark, items):
                try:
                    df = read_tenant_snapshots(_writing_unsorted(spark, len(own)), own)
                    counts = write_tenant_snapshots(
                        df, [t for t, _ in own],
                        lambda t, n=name: f"{root.rstrip('/')}/{buckets[t]}/{n}.parquet",
                        staging, run_id, keep_tenant_column=True, dealt=True)
                    rows += [(buckets[t], name, counts[t], "success", None) for t, _ in own]
                except Exception as e:
                    msg = error_text(e)
                    rows += [(buckets[t], name, None, "failed", msg) for t, _ in own]
    finally:
        if fs.exists(staging):
            fs.delete_tree(staging)
    return spark.createDataFrame(rows, BUCKET_RESULT_SCHEMA)


def read_snapshot(spark: SparkSession, root: str, bucket: str, dataset: str) -> DataFrame:
    """One published object, exactly as written (with its tenant column).
    A missing object raises ``FileNotFoundError``."""
    path = f"{root.rstrip('/')}/{bucket}/{dataset}.parquet"
    return read_tenant_snapshot(spark, path)


GLOB_SCHEMA = "bucket string, dataset string, rows bigint, status string, error string"


def read_snapshots_glob(spark: SparkSession, root: str, buckets: list[str],
                        pattern: str) -> DataFrame:
    """Load every object whose dataset name matches ``pattern`` (shell-style,
    case-sensitive) in each bucket, all buckets together; a damaged object is
    narrowed down by halves and fails alone."""
    fs = FileSystem(spark)
    found: dict[str, list[tuple[str, str]]] = {}
    for b in buckets:
        for e in fs.children(f"{root.rstrip('/')}/{b}"):
            name = e.name.removesuffix(".parquet")
            if e.is_dir and name != e.name and fnmatch.fnmatchcase(name, pattern):
                found.setdefault(name, []).append((b, current_version(fs, e.path)))

    def load(name: str, objects: list[tuple[str, str]]) -> list[tuple]:
        try:  # every column is read: footers alone would hide damaged data
            return [(b, name, s[0], "loaded", None)
                    for b, s in _summaries(spark, objects).items()]
        except Exception as e:
            if len(objects) == 1:
                return [(objects[0][0], name, None, "failed", error_text(e))]
            half = len(objects) // 2
            return load(name, objects[:half]) + load(name, objects[half:])

    rows = [r for name, objects in sorted(found.items()) for r in load(name, objects)]
    return spark.createDataFrame(rows, GLOB_SCHEMA)
