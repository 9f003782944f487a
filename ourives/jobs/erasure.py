"""Erase customers who ask for it from all stored datasets, and keep their sales.

A list of erased customers holds a keyed digest of each code and no code itself. Applied to the source tables, it takes away the
customers' party records and replaces code and name on their movement lines by a pseudonym. Datasets are then built from the
cleansed tables, now and by every later build that applies the list (``without_erased``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.functions import key
from ourives.jobs.build import build_all_tenants, snapshot_path
from ourives.jobs.publish import publish_tree, tree_path
from ourives.plans.customer_master import persons_of_codes
from ourives.sources.fs import FileSystem
from ourives.sources.snapshots import drop_earlier_versions, read_tenant_snapshots, same_columns
from ourives.sources.storage import row_fingerprint, snapshot_folders
from ourives.sources.tables import SourceTables

ERASED_SCHEMA = "tenant string, digest string"


def code_digest(code: Column | str, secret: str) -> Column:
    """What stands for a customer code of a tenant. Without ``secret`` it can't be traced back by trying all codes."""
    return F.sha2(F.concat_ws("|", F.lit(secret), "tenant", key(code)), 256)


def erased_customers(parties: DataFrame, requests: DataFrame, secret: str) -> DataFrame:
    """``tenant`` and ``digest`` of all codes of every person with a code in ``requests`` (``tenant``, ``code``)."""
    asked = requests.select("tenant", key("code").alias("code")).dropna().distinct()
    persons = persons_of_codes(parties)
    whole = persons.join(persons.join(asked, ["tenant", "code"], "left_semi").select("tenant", "person_id").distinct(), ["tenant", "person_id"], "left_semi")
    return whole.select("tenant", "code").unionByName(asked).distinct().select("tenant", code_digest("code", secret).alias("digest"))


def without_erased(src: SourceTables, erased: DataFrame, secret: str) -> SourceTables:
    """The source tables without the personal data of ``erased`` customers. Every build must read them through this."""
    parties = src["parties"].withColumn("digest", code_digest("iclis", secret)).join(erased, ["tenant", "digest"], "left_anti")
    lines = src["movement_lines"]
    marked = lines.withColumn("digest", F.when(F.col("iclis").isNotNull(), code_digest("iclis", secret))).join(
        erased.distinct().withColumn("gone", F.lit(True)), ["tenant", "digest"], "left")
    new = {"iclis": F.when(F.col("gone"), F.concat(F.lit("anon-"), F.substring("digest", 1, 32))).otherwise(F.col("iclis")),
           "rclis": F.when(F.col("gone").isNull(), F.col("rclis"))}
    return src.with_override("parties", parties.select(src["parties"].columns)).with_override(
        "movement_lines", marked.select(*(new[c].alias(c) if c in new else c for c in lines.columns)))


def _rows_gone(spark: SparkSession, old: list[tuple[str, str]], new: list[tuple[str, str]]) -> dict[str, tuple[int, int, int]]:
    """Tenant -> rows of its old version, of its new one, and those of the old that the new lacks, repeated rows counted."""
    sides = None
    for versions, side in ((old, 1), (new, -1)):
        for schema, items in same_columns(spark, versions):
            df = read_tenant_snapshots(spark, items)
            columns = sorted(c for c in schema.names if c != "tenant")
            part = df.select("tenant", row_fingerprint(df, columns).alias("a"),
                             F.xxhash64(F.lit(1), *(x for c in columns for x in (F.col(c).isNull(), F.col(c)))).alias("b"), F.lit(side).alias("side"))
            sides = part if sides is None else sides.unionByName(part)
    each = sides.groupBy("tenant", "a", "b").agg(F.count_if(F.col("side") == 1).alias("old"), F.count_if(F.col("side") == -1).alias("new"))
    return {r.tenant: (r.old, r.new, r.gone) for r in each.groupBy("tenant").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("gone")).collect()}


RESULT_SCHEMA = "tenant string, dataset string, rows_before bigint, rows_after bigint, rows_gone bigint"


def erase_customers(spark: SparkSession, src: SourceTables, requests: DataFrame, base: str, dest: str, type_: str, staged: str, erased: str,
                    secret: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Erase the customers in ``requests`` (``tenant``, ``code``) from the snapshots under ``base`` and their copies under ``dest``.

    A request covers all codes of its person. The customers are added to the list ``erased``; cleansed ``parties`` and
    ``movement_lines`` are written to the new folder ``staged`` and all snapshots built from them and published. Returns for each
    tenant and dataset the rows before and after, and how many of the old ones are gone.

    Earlier versions that this application made are deleted. If others still hold the data, an error names them once all else is
    done. Those, and the tables that ``src`` was read from, are for their owner to delete.
    """
    before = snapshot_folders(spark, base)
    erased_customers(src["parties"], requests, secret).write.mode("append").parquet(erased)
    clean = without_erased(src, spark.read.schema(ERASED_SCHEMA).parquet(erased), secret)
    for table in ("parties", "movement_lines"):
        clean[table].write.parquet(f"{staged}/{table}.parquet")
        clean = clean.with_override(table, spark.read.parquet(f"{staged}/{table}.parquet"))
    tenants = sorted({t for t, _, _ in before})
    failed = build_all_tenants(spark, clean, base, tenants, as_of).where("status <> 'success'").collect()
    after = snapshot_folders(spark, base)
    rows = []
    for dataset in sorted({d for _, d, _ in after}):
        found = _rows_gone(spark, *([(t, v) for t, d, v in side if d == dataset] for side in (before, after)))
        rows += [(t, dataset, *found.get(t, (0, 0, 0))) for t, d, _ in after if d == dataset]
    failed += publish_tree(spark, base, dest, type_, tenants).where("status <> 'success'").collect()
    if failed:
        raise OSError("not erased: " + "; ".join(f"{r.dataset} of {r.tenant}: {r.error}" for r in failed))
    fs = FileSystem(spark)
    left = [v for t, d, _ in after for path in (snapshot_path(base, t, d), tree_path(dest, t, type_, d)) for v in drop_earlier_versions(fs, path)]
    if left:
        raise OSError("erased, but earlier versions still hold the data; delete " + ", ".join(left))
    return spark.createDataFrame(rows, RESULT_SCHEMA)
