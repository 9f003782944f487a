"""The sales dataset as a stored table that grows by batches of lines.

Sales rows are sums over movement lines. Each batch adds a folder of partial sums, and
:func:`read_sales_table` adds them up. Partial rows keep two helper columns, since the dataset's own can't be
added up: the full timestamp ``_datas``, which is part of the group, and the raw quantity ``_qtds``, as
``Qtd`` truncates *after* summing. The rounded amounts are sums of lines rounded one by one and add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

from ourives.plans.sales import SALES_GROUP, enriched_sales_lines, finish_sales, sales_group_columns, sales_measures
from ourives.sources.tables import SourceTables
from ourives.streaming.batch_folders import put_batch, read_batches, stored_bytes

AMOUNTS = ["Total_Liq", "Desconto", "Desconto_validado", "Custo", "Total_Bruto"]
TASK_BYTES = 16 * 1024 * 1024  # of stored files whose rows one task adds up; they are about three times as large on the way
GROUP = ["tenant", *(o for o, _ in SALES_GROUP), "Tipo_operacao", "No_Oper", "_datas"]


def sales_increments(src: SourceTables, lines: DataFrame) -> DataFrame:
    """Partial sales rows of some lines."""
    grouped = enriched_sales_lines(src, lines).groupBy(*sales_group_columns()).agg(*sales_measures())
    return grouped.select(*GROUP[:-1], F.col("_datas").cast(TimestampNTZType()).alias("_datas"),
                          F.col("_qtd_raw").cast(DecimalType(22, 3)).alias("_qtds"), *AMOUNTS)


def merge_lines(src: SourceTables, table: str, lines: DataFrame, stream: str, batch: int = 0) -> bool:
    """Add a batch of movement lines to the stored sales table; False if it was already in."""
    return put_batch(sales_increments(src, lines), table, stream, batch)


def read_sales_table(spark: SparkSession, table: str, src: SourceTables, days: DataFrame | None = None) -> DataFrame:
    """The table's rows with exactly the sales dataset's columns; with ``days`` (``tenant``, ``Empresa``, ``Data``),
    those of these stores' days, which every task gets. A larger table is added up by more tasks, not larger ones."""
    parts = read_batches(spark, table, sales_increments(src, src["movement_lines"].limit(0)).schema)
    if days is not None:
        parts = parts.alias("p").join(F.broadcast(days).alias("d"), F.expr(
            "p.tenant = d.tenant AND p.Empresa <=> d.Empresa AND to_date(p._datas) = d.Data"), "left_semi")
    tasks = stored_bytes(spark, table) // TASK_BYTES if days is None else 0
    enough = tasks <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    # what belongs to one row has one timestamp; the rows move, not their wider sums
    dealt = parts.repartition("tenant", "_datas") if enough else parts.repartition(tasks, "tenant", "_datas")
    added = dealt.groupBy(*GROUP).agg(
        F.sum("_qtds").alias("_qtd_raw"), *(F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in AMOUNTS))
    return finish_sales(added)


def sales_incremental_merge(spark: SparkSession, src: SourceTables, table: str,
                            batch_lines: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of movement lines into a stored sales table, which it begins if there is none, and
    return the table's rows. A batch id merged before is skipped."""
    merge_lines(src, table, batch_lines, batch_id)
    return read_sales_table(spark, table, src)
