"""How many customers come back in the months after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ourives.plans.sales import build_sales
from ourives.sources.tables import SourceTables

ANONYMOUS = "000000000"  # customer code of sales without a known customer


def customer_retention_cohorts(sales: DataFrame) -> DataFrame:
    """Buyers per tenant, month of first purchase and months since then."""
    month = F.year("Data") * 12 + F.month("Data")
    bought = sales.where((F.col("Cod_Cliente") != ANONYMOUS) & F.col("Data").isNotNull()).select(
        "tenant", "Cod_Cliente", month.alias("n"), F.date_format("Data", "yyyy-MM").alias("month")).distinct()
    first = F.min(F.struct("n", "month")).over(Window.partitionBy("tenant", "Cod_Cliente"))
    buyers = bought.withColumn("first", first).groupBy(
        "tenant", F.col("first.month").alias("cohort"), (F.col("n") - F.col("first.n")).alias("months_since"),
    ).agg(F.count("*").alias("buyers"))
    # everyone buys in their first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("tenant", "cohort"))
    return buyers.withColumn("customers", size).select(
        "tenant", "cohort", "months_since", "customers", "buyers", (F.col("buyers") / F.col("customers")).alias("retention"))


def customer_retention_cohorts_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_retention_cohorts(build_sales(SourceTables.from_folder(spark, folder)))
