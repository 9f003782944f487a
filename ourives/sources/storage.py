"""Listing, manifests and content checks of stored snapshot trees.

Listings use Spark's ``binaryFile`` source with only ``path`` and
``length`` selected, so file contents are never read and large trees are
listed in parallel. Row counts come from Parquet footers, again without
reading data columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.sources.fs import FileSystem
from ourives.sources.snapshots import VERSION, current_version, same_columns

LISTING_SCHEMA = "path string, bytes bigint"


def file_listing(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Data files anywhere below ``folder`` whose name matches ``pattern``
    (shell-style): absolute path and stored length. Folders and marker or
    hidden files (names starting with ``_`` or ``.``) are not listed."""
    reader = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("ignoreMissingFiles", "true"))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    fs = FileSystem(spark)
    if not fs.exists(folder) or not _has_any_file(fs, folder):
        return spark.createDataFrame([], LISTING_SCHEMA)
    df = reader.load(folder).select("path", F.col("length").cast("bigint").alias("bytes"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return df.where(~name.startswith("_") & ~name.startswith("."))


def _has_any_file(fs: FileSystem, folder: str) -> bool:
    stack = [folder]
    while stack:
        for e in fs.children(stack.pop()):
            if e.name.startswith(("_", ".")):
                continue
            if not e.is_dir:
                return True
            stack.append(e.path)
    return False


def snapshot_folders(spark: SparkSession, base: str) -> list[tuple[str, str, str]]:
    """(tenant, dataset, newest version's folder) of every ``{base}/{tenant}/{dataset}``.

    Lists folders only (tenants x datasets entries)."""
    fs = FileSystem(spark)
    out = []
    for t in fs.children(base):
        if not t.is_dir or t.name.startswith(("_", ".")):
            continue
        for d in fs.children(t.path):
            if d.is_dir and not d.name.startswith(("_", ".")):
                version = current_version(fs, d.path)
                if version:
                    out.append((t.name, d.name, version))
    return out


def dataset_manifest(spark: SparkSession, base: str,
                     fields: dict[str, str] | None = None) -> DataFrame:
    """One row per tenant and dataset folder: data files, bytes, rows, columns
    of the written schema, format and the caller's fields."""
    folders = snapshot_folders(spark, base)
    if not folders:
        return spark.createDataFrame(
            [], "tenant string, dataset string, files bigint, bytes bigint, rows bigint, "
                "cols int, format string, fields map<string,string>")
    width = {p: len(schema) for schema, own in same_columns(spark, [(t, p) for t, _, p in folders]) for _, p in own}
    known = spark.createDataFrame(
        [(p.rsplit("/", 1)[1], t, d, width[p]) for t, d, p in folders],
        "version string, tenant string, dataset string, cols int")
    files = (file_listing(spark, base, "*.parquet")
             .groupBy(F.regexp_extract("path", VERSION, 1).alias("version"))
             .agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")))
    # row counts come from the footers; no data column is read
    counts = (spark.read.option("mergeSchema", "false").parquet(*[p for _, _, p in folders])
              .groupBy(F.regexp_extract("_metadata.file_path", VERSION, 1).alias("version"))
              .agg(F.count(F.lit(1)).alias("rows")))
    field_map = F.create_map(*[x for k, v in sorted((fields or {}).items())
                               for x in (F.lit(k), F.lit(v))]) if fields else \
        F.create_map().cast("map<string,string>")
    out = known.join(files, "version", "left").join(counts, "version", "left")
    return out.select("tenant", "dataset",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("files", "bytes", "rows")],
                      "cols", F.lit("parquet").alias("format"), field_map.alias("fields"))


def row_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """A 64-bit hash of a row's values and NULL positions."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def content_summary(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Row count and two independent order-free checksums of the rows per key.

    Summing 64-bit row hashes (exactly, as decimals) gives the same value for
    the same multiset of rows in any order and any file layout; one changed
    value changes it. Computed in one pass with partial aggregation.
    """
    h1 = row_fingerprint(df, columns).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("ourives"), *[x for c in columns
                                        for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                 F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))
