"""Returned goods: where they were sold, how often products come back, and what they cost sellers.

Returns are movement lines of their own operation type with negative amounts. ``return_links``
(``tenant``, ``empdopnums``, ``cpros``, ``origdopnums``) names the sales operations that a
returned product may go back to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.functions import key, to_date
from ourives.operators import has_match
from ourives.operators.lookups import reportable_groups
from ourives.sources.tables import SourceTables

RETURN_TYPE = 91  # operation type of returns; sales are below 90


def _reportable(src: SourceTables, lines: DataFrame) -> DataFrame:
    """Lines of reported major groups, each once."""
    return has_match(lines, "ggrus", reportable_groups(src["major_groups"]), "codigos")


def returns_traced_to_sales(src: SourceTables) -> DataFrame:
    """One row per returned product of an operation, with the newest linked sale of it, if any."""
    lines = src["movement_lines"]
    returned = lines.where(F.col("tipoops") == RETURN_TYPE).groupBy(
        "tenant", key("empdopnums").alias("return_operation"), key("cpros").alias("Cod_Prod"),
    ).agg(to_date(F.max("datas")).alias("return_date"), (-F.sum("qtds")).alias("quantity"),
          (-F.sum("totas")).alias("amount"))
    links = src.raw("return_links").select(
        "tenant", key("empdopnums").alias("return_operation"), key("cpros").alias("Cod_Prod"),
        key("origdopnums").alias("sale_operation")).distinct()
    # one line per operation and product before the join, so that long sales don't multiply
    sold = _reportable(src, lines.where("tipoops < 90")).groupBy(
        "tenant", key("empdopnums").alias("sale_operation"), key("cpros").alias("Cod_Prod"),
    ).agg(F.max(F.struct("datas", key("emps").alias("store"), key("vends").alias("seller"))).alias("line"))
    newest = links.join(sold, ["tenant", "sale_operation", "Cod_Prod"]).groupBy(
        "tenant", "return_operation", "Cod_Prod",
    ).agg(F.max(F.struct("line.datas", "sale_operation", "line.store", "line.seller")).alias("sale"))
    return returned.join(newest, ["tenant", "return_operation", "Cod_Prod"], "left").select(
        *returned.columns, "sale.sale_operation", to_date("sale.datas").alias("sale_date"),
        F.col("sale.store").alias("sale_store"), F.col("sale.seller").alias("sale_seller"),
        F.datediff("return_date", to_date("sale.datas")).alias("days"))


def return_rate_by_product(src: SourceTables) -> DataFrame:
    """Quantity sold, returned from known sales and returned from unknown ones, per product."""
    sold = _reportable(src, src["movement_lines"].where("tipoops < 90")).groupBy(
        "tenant", key("cpros").alias("Cod_Prod")).agg(F.sum("qtds").alias("sold"))
    traced = F.col("sale_operation").isNotNull()
    back = returns_traced_to_sales(src).groupBy("tenant", "Cod_Prod").agg(
        F.sum(F.when(traced, F.col("quantity"))).alias("returned"),
        F.sum(F.when(~traced, F.col("quantity"))).alias("untraced"))
    out = sold.join(back, ["tenant", "Cod_Prod"], "full").select(
        "tenant", "Cod_Prod", *(F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (
            ("sold", "decimal(22,3)"), ("returned", "decimal(32,3)"), ("untraced", "decimal(32,3)"))))
    return out.withColumn("rate", F.when(F.col("sold") > 0, F.col("returned").cast("double") / F.col("sold").cast("double")))


def seller_commission_base(src: SourceTables) -> DataFrame:
    """Sales plus (negative) returns of every seller and month, each line in its own month."""
    lines = src["movement_lines"].where((F.col("tipoops") < 90) | (F.col("tipoops") == RETURN_TYPE))
    lines = _reportable(src, lines.where(key("vends") != ""))
    amount, is_sale = F.round("totas", 3), F.col("tipoops") < 90
    out = lines.groupBy("tenant", key("vends").alias("seller"), F.date_format("datas", "yyyy-MM").alias("month")).agg(
        F.sum(F.when(is_sale, amount).otherwise(0)).cast("decimal(30,3)").alias("sales"),
        F.sum(F.when(is_sale, 0).otherwise(amount)).cast("decimal(30,3)").alias("returns"))
    return out.withColumn("base", (F.col("sales") + F.col("returns")).cast("decimal(31,3)"))


def returns_traced_to_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    return returns_traced_to_sales(SourceTables.from_folder(spark, folder))


def return_rate_by_product_query(spark: SparkSession, folder: str) -> DataFrame:
    return return_rate_by_product(SourceTables.from_folder(spark, folder))


def seller_commission_base_query(spark: SparkSession, folder: str) -> DataFrame:
    return seller_commission_base(SourceTables.from_folder(spark, folder))
