"""Running totals within groups that stay spread over many tasks.

A window ``partitionBy(group).orderBy(value)`` sorts each group in one task,
so a group holding a third of all rows lands on one task. Here the rows are
range-partitioned on (group, value) instead, running totals are computed
within each range, and each range adds the totals of the earlier ranges of
its group (a table of at most partitions + groups rows, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], order: str, weight: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``_upto`` (sum of ``weight`` over rows of the group whose
    ``order`` is at most this row's) and ``_total`` (the group's sum).

    Rows must be unique per (group, order) - pre-aggregate ties first - so
    no range boundary splits equal values.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # range limits come from a sample: keep one division for both uses below
    ranged = (df.repartitionByRange(n, *group, order).withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    upto = Window.unboundedPreceding, Window.currentRow
    local = ranged.withColumn(
        "_run", F.sum(weight).over(Window.partitionBy("_pid", *group).orderBy(order)
                                   .rowsBetween(*upto)))
    per_range = local.groupBy("_pid", *group).agg(F.sum(weight).alias("_t"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_pid", *group,
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*group)).alias("_total"))
    out = local.join(F.broadcast(offsets), ["_pid", *group])
    return out.withColumn("_upto", F.col("_run") + F.col("_off")).drop("_pid", "_run", "_off")
