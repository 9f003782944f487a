"""Monthly margins with product costs at the currency rate of each sale's day, and at today's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ourives.functions import key, to_date
from ourives.plans.fx import build_latest_fx_rate_single
from ourives.plans.sales import build_sales
from ourives.sources.tables import SourceTables


def rates_on_days(days: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``rate_then``, the newest quote up to that day, to distinct ``tenant``, ``currency``, ``day``."""
    quoted = quotes.where("datas IS NOT NULL").groupBy(
        "tenant", key("cmoes").alias("currency"), to_date("datas").alias("day"),
    ).agg(F.max(F.struct("datas", "valos")).alias("quote"))
    until = Window.partitionBy("tenant", "currency").orderBy("day")
    both = days.withColumn("wanted", F.lit(True)).join(quoted, ["tenant", "currency", "day"], "full")
    return both.withColumn("quote", F.last("quote", ignorenulls=True).over(until)).where("wanted").select(
        "tenant", "currency", "day", F.col("quote.valos").alias("rate_then"))


def margin_at_dated_rates(src: SourceTables, sales: DataFrame | None = None) -> DataFrame:
    """Net sales, cost and margin per tenant, month and major group; rows without a cost are counted."""
    sales = build_sales(src) if sales is None else sales
    sold = sales.groupBy("tenant", "Grande_Grupo", F.col("Data").alias("day"), key("Cod_Prod").alias("product")).agg(
        F.sum("Qtd").cast("decimal(18,0)").alias("units"), F.sum("Total_Liq").alias("net"), F.count("*").alias("lines"))
    costs = src["products"].groupBy("tenant", key("cpros").alias("product")).agg(
        F.max(F.struct("custofs", key("moecusfs").alias("currency"))).alias("cost"))
    sold = sold.join(costs, ["tenant", "product"], "left").select(
        "tenant", "Grande_Grupo", "day", "units", "net", "lines", "cost.custofs", "cost.currency")
    # one row per day and currency, before the rates are looked up
    sold = sold.groupBy("tenant", "Grande_Grupo", "day", "currency").agg(
        F.sum(F.col("units") * F.col("custofs")).cast("decimal(27,2)").alias("cost"), F.sum("net").alias("net"),
        F.sum(F.when(F.col("custofs").isNull(), F.col("lines")).otherwise(0)).alias("uncosted"))
    days = sold.where("currency IS NOT NULL AND day IS NOT NULL").select("tenant", "currency", "day").distinct()
    now = build_latest_fx_rate_single(src).select("tenant", key("cmoes").alias("currency"), F.col("valos").alias("rate_now"))
    rated = sold.join(rates_on_days(days, src["fx_quotes"]), ["tenant", "currency", "day"], "left").join(
        now, ["tenant", "currency"], "left")
    one = F.lit(1).cast("decimal(10,4)")
    cost = lambda rate: F.sum(F.col("cost") * F.coalesce(rate, one)).cast("decimal(38,6)")
    out = rated.groupBy("tenant", F.date_format("day", "yyyy-MM").alias("month"), "Grande_Grupo").agg(
        F.sum("net").cast("decimal(30,3)").alias("net"), cost("rate_then").alias("cost_then"),
        cost("rate_now").alias("cost_now"), F.sum("uncosted").alias("uncosted"))
    margin = lambda c: (F.col("net") - F.col(c)).cast("decimal(38,6)")
    return out.select("tenant", "month", "Grande_Grupo", "net", "cost_then", "cost_now",
                      margin("cost_then").alias("margin_then"), margin("cost_now").alias("margin_now"), "uncosted")


def margin_at_dated_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    return margin_at_dated_rates(SourceTables.from_folder(spark, folder))
