"""Newest rows per key, as used for currency quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ourives.functions import key


def latest_per_key(df: DataFrame, code: str, ts: str, value: str) -> DataFrame:
    """Every distinct value at each (tenant, code)'s newest non-NULL timestamp.

    Returns tenant, ``_key`` (the comparison key), code (greatest trimmed
    spelling at that timestamp), ts and value; ties at the newest timestamp
    give one row per distinct value.

    ``rank() == 1`` lets Spark apply its window group limit, which keeps only
    each partition's newest rows before the shuffle, so a hot currency costs
    no more than a cold one.
    """
    w = Window.partitionBy("tenant", "_key").orderBy(F.col(ts).desc())
    newest = (df.where(F.col(ts).isNotNull() & F.col(code).isNotNull())
                .select("tenant", key(code).alias("_key"), F.rtrim(code).alias(code), ts, value)
                .withColumn("_rank", F.rank().over(w))
                .where(F.col("_rank") == 1))
    return (newest.groupBy("tenant", "_key", value)
                  .agg(F.max(code).alias(code), F.max(ts).alias(ts))
                  .select("tenant", "_key", code, ts, value))


def latest_single(df: DataFrame, code: str, ts: str, value: str) -> DataFrame:
    """One row per (tenant, code): newest timestamp, largest value there, and
    ``quotes`` = distinct values at that timestamp (more than 1 is a tie)."""
    return (latest_per_key(df, code, ts, value)
            .groupBy("tenant", "_key")
            .agg(F.max(code).alias(code), F.max(ts).alias(ts), F.max(value).alias(value),
                 F.count(F.lit(1)).alias("quotes")))
