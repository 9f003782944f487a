"""Every version of a table's rows, from successive full snapshots.

A snapshot says how the table was on a day, not what changed. Its rows are compared with those that were valid
until then: new ones begin, missing ones end. The history has a folder for each snapshot's day, in two parts: rows that ended on
that day, and all rows still valid, of which the newest day's count. Adding a snapshot never rewrites what has ended before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ourives.sources.fs import FileSystem
from ourives.streaming.batch_folders import DONE, put_batch


def _days(spark: SparkSession, path: str) -> list[str]:
    fs = FileSystem(spark)
    return sorted(d.name for d in fs.children(f"{path}/days") if fs.exists(f"{d.path}/{DONE}"))


def _schema(rows: StructType) -> StructType:
    return StructType([*rows.fields, StructField("copies", LongType()), StructField("valid_from", DateType()), StructField("valid_to", DateType())])


def _read(spark: SparkSession, path: str, days: list[str], ended: bool, schema: StructType) -> DataFrame:
    folders = [f"{path}/days/{d}/ended={str(ended).lower()}" for d in days]
    fs = FileSystem(spark)
    found = [f for f in folders if fs.exists(f)]  # a part without rows has no folder
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def add_snapshot(snapshot: DataFrame, path: str, day: dt.date) -> None:
    """Add the full snapshot of ``day`` to the history in the folder ``path``, which it begins if there is none.

    Snapshots come in the order of their days; one that is already in changes nothing, an earlier one is refused.
    """
    spark, columns, path = snapshot.sparkSession, snapshot.columns, path.rstrip("/")
    known = _days(spark, path)
    if day.isoformat() in known:
        return
    if known and day.isoformat() < known[-1]:
        raise ValueError(f"the history already reaches {known[-1]}")
    valid = _read(spark, path, known[-1:], False, _schema(snapshot.schema)).select(*columns, "copies", "valid_from")
    # one group for each row's values, old and new together: grouping takes NULLs as equal, which a join wouldn't
    both = valid.unionByName(snapshot, allowMissingColumns=True).groupBy(*columns).agg(
        F.max("copies").alias("held"), F.max("valid_from").alias("since"), F.count_if(F.col("copies").isNull()).alias("found"))
    today, goes_on = F.lit(day), F.col("held").eqNullSafe(F.col("found"))
    states = F.array(
        F.when(F.col("held").isNotNull() & ~goes_on, F.struct(F.col("held").alias("copies"), F.col("since").alias("valid_from"), today.alias("valid_to"))),
        F.when(F.col("found") > 0, F.struct(F.col("found").alias("copies"), F.when(goes_on, F.col("since")).otherwise(today).alias("valid_from"),
                                            F.lit(None).cast("date").alias("valid_to"))))
    rows = both.select(*columns, F.explode(F.array_compact(states)).alias("state")).select(*columns, "state.*")
    # written in one go, so that the rows are grouped only once
    put_batch(rows.withColumn("ended", F.col("valid_to").isNotNull()), path, "days", day.isoformat(), by="ended")


def read_history(spark: SparkSession, path: str, rows: StructType) -> DataFrame:
    """One row per state and unbroken run of snapshots that hold it: the table's columns (``rows``), ``copies``
    (how often a snapshot holds the row), ``valid_from``, and ``valid_to``, the first day without it, or NULL."""
    path = path.rstrip("/")
    known = _days(spark, path)
    return _read(spark, path, known, True, _schema(rows)).unionByName(_read(spark, path, known[-1:], False, _schema(rows)))


def on_day(history: DataFrame, day: dt.date) -> DataFrame:
    """The table as it was on a day, with its repeated rows."""
    held = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    again = held.withColumn("copies", F.explode(F.expr("array_repeat(1, int(copies))")))
    return again.drop("copies", "valid_from", "valid_to")
