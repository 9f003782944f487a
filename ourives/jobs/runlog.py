"""The run log: one row per tenant, dataset and phase of every run.

Builds and publishes append to it; :func:`run_summary` derives each run's
status from it instead of assuming success.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, MapType, StringType, StructField, StructType,
)

RUN_LOG_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("phase", StringType()),
    StructField("tenant", StringType()), StructField("dataset", StringType()),
    StructField("rows", LongType()), StructField("cols", IntegerType()),
    StructField("seconds", DoubleType()), StructField("status", StringType()),
    StructField("error", StringType()),
])

# what is stored: also the NULLs by column, where a phase counts them
MEASURED_SCHEMA = StructType([*RUN_LOG_SCHEMA.fields, StructField("nulls", MapType(StringType(), LongType()))])


def error_text(e: Exception) -> str:
    """The whole message of an error, or its kind where it has none."""
    return str(e).strip() or type(e).__name__


def log_frame(spark: SparkSession, rows: list[dict], schema: StructType = RUN_LOG_SCHEMA) -> DataFrame:
    """Run-log rows (metrics only, a handful per tenant) as a DataFrame."""
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def append_run_log(df: DataFrame, run_log: str) -> None:
    df.coalesce(1).write.mode("append").parquet(run_log)


def read_run_log(spark: SparkSession, run_log: str) -> DataFrame:
    return spark.read.schema(MEASURED_SCHEMA).parquet(run_log)


def column_fill(log: DataFrame) -> DataFrame:
    """How full every column was in each logged build: ``run_id``, ``tenant``, ``dataset``, ``column_name``,
    ``rows``, ``nulls`` and ``filled``, the share of rows with a value (NULL without rows)."""
    each = log.where("phase = 'build' AND status = 'success'").select(
        "run_id", "tenant", "dataset", F.explode("nulls").alias("column_name", "nulls"), "rows")
    return each.select("run_id", "tenant", "dataset", "column_name", "rows", "nulls",
                       F.when(F.col("rows") > 0, 1 - F.col("nulls") / F.col("rows")).alias("filled"))


def run_summary(log: DataFrame) -> DataFrame:
    """Totals, successes, failures and error list per run and phase."""
    failed = F.col("status") == "failed"
    g = log.groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("status") == "success", 1)).alias("succeeded"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.count(F.when(~F.coalesce(F.col("status").isin("success", "failed"), F.lit(False)), 1))
        .alias("skipped"),
        F.sum(F.when(F.col("status") == "success", F.col("rows"))).alias("rows"),
        F.collect_list(F.when(failed, F.concat_ws("", F.col("tenant"), F.lit("/"),
                                                  F.col("dataset"), F.lit(": "),
                                                  F.col("error")))).alias("errors"))
    return g.select("run_id", "phase", "total", "succeeded", "failed", "skipped",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "errors",
                    F.when(F.col("failed") == 0, "success").otherwise("failed").alias("status"))
