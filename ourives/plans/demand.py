"""Demand and stock-cover figures derived from sales and stock.

* ``weekly_product_demand``: units, net sales and operations per tenant,
  store, product and week (weeks start on Monday), the usual input of a
  demand forecast.
* ``stock_turnover``: per tenant and product, units sold in the 365 days up
  to ``as_of`` against the valued stock on hand, with turnover and days of
  cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.functions.dates import as_of_column
from ourives.plans.customer_analytics import LOOKBACK_DAYS
from ourives.plans.sales import build_sales
from ourives.plans.stock import on_hand_by_product
from ourives.sources.tables import SourceTables


def weekly_product_demand(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        "tenant", "Empresa", "Cod_Prod",
        F.date_trunc("week", F.col("Data")).cast("date").alias("week_start"),
    ).agg(F.sum("Qtd").alias("qty"), F.sum("Total_Liq").alias("net"),
          F.count_distinct("Operacao", "No_Oper").alias("operations"))


def stock_turnover(src: SourceTables, sales: DataFrame | None = None,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """One row per product (code trimmed and upper-cased) with valued stock
    or with sales in the look-back window."""
    sales = build_sales(src) if sales is None else sales
    day = as_of_column(as_of)
    sold = (sales.where(F.col("Data").between(F.date_sub(day, LOOKBACK_DAYS), day)
                        & F.col("Cod_Prod").isNotNull())
            .groupBy("tenant", F.upper("Cod_Prod").alias("_kp"))
            .agg(F.sum("Qtd").alias("sold_365")))
    stock = on_hand_by_product(src)
    j = stock.join(sold, ["tenant", "_kp"], "full")
    on_hand = F.col("on_hand")
    sold_365 = F.coalesce(F.col("sold_365"), F.lit(0)).cast("bigint")
    return j.select(
        "tenant", F.col("_kp").alias("Cod_Prod"),
        on_hand.cast("decimal(22,3)").alias("on_hand"), sold_365.alias("sold_365"),
        F.when(on_hand > 0, sold_365.cast("double") / on_hand.cast("double")).alias("turnover"),
        F.when(sold_365 > 0, on_hand.cast("double") * LOOKBACK_DAYS / sold_365.cast("double"))
        .alias("days_of_cover"))


def weekly_product_demand_query(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_product_demand(build_sales(SourceTables.from_folder(spark, folder)))


def stock_turnover_query(spark: SparkSession, folder: str) -> DataFrame:
    return stock_turnover(SourceTables.from_folder(spark, folder))
