"""Per-tenant dataset snapshots that are replaced in one step.

A snapshot is a folder of versions, ``{path}/v000000001-{id}/part-*.parquet``; the version with
the greatest name is the snapshot. All tenants of a dataset are written by one Spark job,
partitioned by tenant, into a hidden staging folder. Each tenant's part then becomes a new version
by one folder rename. A reader therefore finds the whole previous or the whole new
version at any moment, also after a stop, and reading changes nothing in storage.

Earlier versions stay, so running readers finish on what they began with. Versions this
application made are deleted once two newer ones exist; leave older ones to the storage's expiry
rules. Object stores without atomic folder renames need a committer that provides them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ourives.sources.fs import FileSystem

VERSION = r"/(v\d{9}-[0-9a-f]{32})/[^/]+$"  # a data file's version, within its path
SWAP_THREADS = 16
_schemas: dict[str, StructType] = {}  # by version folder
_made: dict[str, list[str]] = {}  # versions this application added, by snapshot, oldest first


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def current_version(fs: FileSystem, path: str) -> str | None:
    """The folder of the snapshot's newest version, or None without one."""
    versions = [e.name for e in fs.children(path) if e.is_dir and e.name.startswith("v")]
    return f"{path.rstrip('/')}/{max(versions)}" if versions else None


def add_version(fs: FileSystem, staged: str, path: str) -> None:
    """Make the folder ``staged`` the newest version of the snapshot ``path``."""
    newest = current_version(fs, path)
    number = int(newest.rsplit("/v", 1)[1][:9]) + 1 if newest else 1
    fs.mkdirs(path)
    version = f"{path.rstrip('/')}/v{number:09d}-{uuid.uuid4().hex}"
    if not fs.rename(staged, version):
        raise OSError(f"could not move {staged} to {version}")
    made = _made.setdefault(path, [])
    made.append(version)
    while len(made) > 2:
        fs.delete_tree(made.pop(0))


def drop_earlier_versions(fs: FileSystem, path: str) -> list[str]:
    """Delete all but the newest version of a snapshot, as far as this application made them.

    Returns the folders of the others: only who made them knows whether they may go."""
    newest, made = current_version(fs, path), _made.get(path, [])
    for version in [v for v in made if v != newest]:
        fs.delete_tree(version)
        made.remove(version)
    return [e.path for e in fs.children(path) if e.is_dir and e.name.startswith("v") and e.name != newest.rsplit("/", 1)[1]]


def write_empty(spark: SparkSession, schema: StructType, path: str) -> None:
    """A folder with no rows but the full schema."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def _by_tenant(condition: Column | None, tenants: list[str]) -> Column:
    """Count rows, or those that meet ``condition``, for every tenant in one aggregate.

    The sketch counts exactly while it has room for every distinct value, and it gets room for all tenants."""
    counted = F.col("tenant") if condition is None else F.when(condition, F.col("tenant"))
    room = len(tenants) + 1
    return F.call_function("approx_top_k", counted, F.lit(room), F.lit(room))


def write_tenant_snapshots(
    df: DataFrame,
    tenants: list[str],
    path_for: Callable[[str], str],
    staging_root: str,
    run_id: str,
    sort: list | None = None,
    drop: list[str] | None = None,
    keep_tenant_column: bool = False,
    dealt: bool = False,
) -> dict[str, int]:
    """Write snapshots like ``write_measured_snapshots``; return the row count of every tenant."""
    written = write_measured_snapshots(df, tenants, path_for, staging_root, run_id, sort, drop, keep_tenant_column, dealt)
    return {t: rows for t, (rows, _) in written.items()}


def write_measured_snapshots(
    df: DataFrame,
    tenants: list[str],
    path_for: Callable[[str], str],
    staging_root: str,
    run_id: str,
    sort: list | None = None,
    drop: list[str] | None = None,
    keep_tenant_column: bool = False,
    dealt: bool = False,
) -> dict[str, tuple[int, dict[str, int]]]:
    """Write a new snapshot version for each listed tenant.

    ``df`` carries ``tenant``; rows of unlisted tenants are ignored. With
    ``sort`` (column names, ``-name`` for descending) the rows are
    range-partitioned and sorted by (tenant, *sort),
    so each snapshot's files hold its rows in that order and a large tenant
    is spread over many tasks. With ``dealt``, ``df`` is range-partitioned so already or, without
    ``sort``, comes from files of single tenants, and its rows stay in their partitions. ``drop`` names helper columns (such as a hidden
    sort key) left out of the files. A listed tenant without rows gets an empty
    snapshot with the full schema.

    Returns each tenant's row count and its NULLs by column. Both are observed during the
    write, in its last stage, so nothing is read again and repeated tasks count once.
    """
    spark = df.sparkSession
    fs = FileSystem(spark)
    staging = f"{staging_root.rstrip('/')}/{run_id}-{uuid.uuid4().hex[:8]}"
    data = df.where(F.col("tenant").isin(list(tenants)))
    out_cols = [c for c in data.columns if c not in (drop or [])]
    measured = [c for c in out_cols if c != "tenant"]
    figures = Observation()
    counts = [_by_tenant(None, tenants).alias("rows"),
              *(_by_tenant(F.col(c).isNull(), tenants).alias(f"nulls_{i}") for i, c in enumerate(measured))]
    if sort:
        order = ["tenant", *(F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in sort)]
        data = (data if dealt else data.repartitionByRange(*order)).observe(figures, *counts).sortWithinPartitions(*order)
    else:  # few files for small tenants, several tasks for large ones
        data = (data if dealt else data.hint("rebalance", "tenant")).observe(figures, *counts)
    written = data.select(*out_cols)
    if keep_tenant_column:
        written = written.withColumn("_tenant", F.col("tenant"))
        part_col = "_tenant"
    else:
        part_col = "tenant"
    try:
        written.write.mode("errorifexists").partitionBy(part_col).parquet(staging)
        file_schema = StructType([f for f in written.schema.fields if f.name != part_col])
        found = {name: {r["item"]: r["count"] for r in items} for name, items in figures.get.items()}
        staged_dirs = {unquote(e.name.split("=", 1)[1]): e.path
                       for e in fs.children(staging) if e.is_dir and "=" in e.name}
        empty = [t for t in tenants if t not in staged_dirs]
        if empty:
            template = f"{staging}/_empty"
            write_empty(spark, file_schema, template)
            for i, t in enumerate(empty):
                staged_dirs[t] = f"{staging}/_empty_{i}"
                fs.copy_tree(template, staged_dirs[t])
        # renames are metadata calls; run them side by side
        with ThreadPoolExecutor(max_workers=SWAP_THREADS) as pool:
            list(pool.map(lambda t: add_version(fs, staged_dirs[t], path_for(t)), tenants))
    finally:
        fs.delete_tree(staging)
    return {t: (found["rows"].get(t, 0), {c: found[f"nulls_{i}"].get(t, 0) for i, c in enumerate(measured)}) for t in tenants}


def read_tenant_snapshot(spark: SparkSession, path: str, tenant: str | None = None) -> DataFrame:
    """Read one snapshot, optionally adding its tenant as a string column."""
    version = current_version(FileSystem(spark), path)
    if version is None:
        raise FileNotFoundError(path)
    df = spark.read.parquet(version)
    if tenant is not None and "tenant" not in df.columns:
        df = df.select(F.lit(tenant).cast("string").alias("tenant"), *df.columns)
    return df


def same_columns(spark: SparkSession, versions: list[tuple[str, str]]) -> list[tuple[StructType, list[tuple[str, str]]]]:
    """Snapshot versions (tenant, version folder) grouped by the schema that each was written with.

    Tenants' snapshots of one dataset differ when it was changed and rebuilt for some of them; files of
    different schemas must not be read as one table, or columns get lost. Versions never
    change, so each one's schema is looked up once in an application."""
    with ThreadPoolExecutor(max_workers=SWAP_THREADS) as pool:
        new = [v for _, v in versions if v not in _schemas]
        _schemas.update(zip(new, pool.map(lambda v: spark.read.parquet(v).schema, new)))
    groups: dict[str, list[tuple[str, str]]] = {}
    for tenant, version in versions:
        groups.setdefault(_schemas[version].json(), []).append((tenant, version))
    return [(_schemas[own[0][1]], own) for own in groups.values()]


def read_tenant_snapshots(spark: SparkSession, versions: list[tuple[str, str]]) -> DataFrame:
    """Read snapshot versions (tenant, version folder) of one schema as one table with a
    ``tenant`` column. Version names are unique, so they tell whose file a row is from."""
    df = spark.read.parquet(*[v for _, v in versions])
    owner = F.create_map(*[F.lit(x) for t, v in versions for x in (v.rsplit("/", 1)[1], t)])
    version = F.regexp_extract(F.col("_metadata.file_path"), VERSION, 1)
    return df.select(owner[version].alias("tenant"), *[c for c in df.columns if c != "tenant"])
