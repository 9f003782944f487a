"""Products worth forecasting and the forecast of their weekly demand.

``forecast_volume`` chooses, per tenant, the products that sell enough and often enough in a look-back
window, and gives their units per day; ``write_volume_files`` delivers them as text files.

``product_demand_forecast`` expects, for every week to come, the chance that a product sells at all times
what it sells in a week when it does. Both are averages that weigh recent weeks more, so a product that sells
seldom isn't taken for one that sells a little every week, and one that has stopped selling fades. No model is
kept: both follow from weekly sums in one aggregation.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.jobs.entrypoints import work_folder
from ourives.jobs.publish import tree_path
from ourives.operators.cumulative import running_total
from ourives.plans.sales import build_sales
from ourives.session import shared_work_dir
from ourives.sources.snapshots import new_run_id, write_tenant_snapshots
from ourives.sources.tables import SourceTables

LOOKBACK_DAYS = 730
MIN_VOLUME, MIN_POINTS, TOP_SHARE = 10, 10, 0.3
WEEKS = 4  # forecast at a time
HALF_LIFE = 26.0  # weeks after which a week counts half for the chance of a sale
SIZE_HALF_LIFE = 52.0  # the same for the units of a week with sales


def daily_units(sales: DataFrame) -> DataFrame:
    """Units of every product and day with sales."""
    return sales.groupBy("tenant", "Cod_Prod", "Data").agg(F.sum("Qtd").alias("Qtd"))


def forecast_volume(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily units (``tenant``, ``Cod_Prod``, ``Data``, ``Qtd``) of the products worth forecasting.

    Counted are the ``LOOKBACK_DAYS`` up to ``as_of``. A product needs ``MIN_VOLUME`` units on ``MIN_POINTS`` days, and less
    than ``TOP_SHARE`` of the tenant's products may sell more. Products with equal volume are chosen together.
    """
    window = daily.where(F.col("Data").between(as_of - dt.timedelta(days=LOOKBACK_DAYS), as_of))
    products = window.groupBy("tenant", "Cod_Prod").agg(F.sum("Qtd").alias("volume"), F.count("*").alias("points"))
    # running counts over distinct volumes: a tenant's products are never ranked in one task
    ranked = running_total(products.groupBy("tenant", (-F.col("volume")).alias("down")).count(), ["tenant"], "down", "count")
    top = ranked.where((F.col("_upto") - F.col("count")) < TOP_SHARE * F.col("_total")).select("tenant", (-F.col("down")).alias("volume"))
    chosen = products.where((F.col("volume") >= MIN_VOLUME) & (F.col("points") >= MIN_POINTS)).join(top, ["tenant", "volume"], "left_semi")
    same = [window[c].eqNullSafe(chosen[c]) for c in ("tenant", "Cod_Prod")]
    return window.join(chosen, same[0] & same[1], "left_semi")


def write_volume_files(chosen: DataFrame, tenants: list[str], dest: str) -> None:
    """Write ``{dest}/dataset/{tenant}_volume`` for each tenant: UTF-8 CSV with a header and ``;`` between
    fields, replacing what was there. A tenant without rows gets the header alone."""
    def write(tenant: str) -> None:
        own = chosen.where(F.col("tenant") == tenant).drop("tenant")
        rows = own if not own.isEmpty() else chosen.sparkSession.createDataFrame([], own.schema).coalesce(1)
        rows.write.mode("overwrite").csv(f"{dest.rstrip('/')}/dataset/{tenant}_volume", sep=";", header=True, encoding="UTF-8")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(inheritable_thread_target(chosen.sparkSession)(write), tenants))


def demand_forecast(daily: DataFrame, first: dt.date) -> DataFrame:
    """Expected units per chosen product for the ``WEEKS`` weeks from Monday ``first`` on, from earlier days alone."""
    known = forecast_volume(daily, first - dt.timedelta(days=1))
    age = F.floor(F.datediff(F.lit(first), F.date_add("Data", 1)) / 7)  # 0 for the last week before
    weeks = known.groupBy("tenant", "Cod_Prod", age.alias("age")).agg(F.sum("Qtd").alias("units"))
    rate, size_rate = 0.5 ** (1 / HALF_LIFE), 0.5 ** (1 / SIZE_HALF_LIFE)
    sold = F.when(F.col("units") != 0, 1.0).otherwise(0.0)
    # a product's first week bounds the weeks in which it could have sold
    all_weeks = (1 - F.pow(F.lit(rate), F.max("age") + 1)) / (1 - rate)
    recent = sold * F.pow(F.lit(size_rate), F.col("age"))
    expected = weeks.groupBy("tenant", "Cod_Prod").agg(
        (F.sum(sold * F.pow(F.lit(rate), F.col("age"))) / all_weeks).alias("chance"),
        F.try_divide(F.sum(recent * F.col("units")), F.sum(recent)).alias("size"))
    ahead = F.explode(F.array(*(F.lit(first + dt.timedelta(weeks=k)) for k in range(WEEKS)))).alias("week")
    return expected.select("tenant", "Cod_Prod", ahead, F.greatest(F.lit(0.0), F.coalesce(F.col("chance") * F.col("size"), F.lit(0.0))).alias("forecast"))


def product_demand_forecast(daily: DataFrame) -> DataFrame:
    """Forecasts for the four weeks from the newest one on, beside those that would have been made four weeks earlier.

    Returns ``phase`` (``backtest`` or ``forecast``), ``tenant``, ``Cod_Prod``, ``week`` (its Monday), ``forecast`` and ``actual``, the
    units sold in the week (NULL in phase ``forecast``). No sales give no rows.
    """
    newest = daily.agg(F.to_date(F.date_trunc("week", F.max("Data")))).first()[0] or dt.date(1970, 1, 5)
    back = newest - dt.timedelta(weeks=WEEKS)
    actual = daily.where((F.col("Data") >= back) & (F.col("Data") < newest)).groupBy(
        "tenant", "Cod_Prod", F.to_date(F.date_trunc("week", "Data")).alias("week")).agg(F.sum("Qtd").alias("actual"))
    tested = demand_forecast(daily, back).alias("f").join(actual.alias("a"), F.expr(
        "f.tenant = a.tenant AND f.Cod_Prod <=> a.Cod_Prod AND f.week = a.week"), "left").select(
        F.lit("backtest").alias("phase"), "f.*", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
    ahead = demand_forecast(daily, newest).select(F.lit("forecast").alias("phase"), "*", F.lit(None).cast("bigint").alias("actual"))
    return tested.unionByName(ahead)


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    shared_work_dir(spark)
    return daily_units(build_sales(SourceTables.from_folder(spark, folder))).checkpoint()


def forecast_volume_query(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the products worth forecasting up to the newest sale and deliver their files."""
    daily = _daily(spark, folder)
    as_of = daily.agg(F.max("Data")).first()[0] or dt.date(1970, 1, 1)
    chosen = forecast_volume(daily, as_of).checkpoint()
    in_window = daily.where(F.col("Data") >= as_of - dt.timedelta(days=LOOKBACK_DAYS)).select("tenant").distinct()
    write_volume_files(chosen, [r.tenant for r in in_window.collect()], work_folder(spark, "volume"))
    return chosen


def product_demand_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every tenant's demand and publish it below ``ai/{tenant}/volume``."""
    found = product_demand_forecast(_daily(spark, folder)).checkpoint()
    work = work_folder(spark, "forecast")
    tenants = [r.tenant for r in found.select("tenant").distinct().collect()]
    write_tenant_snapshots(found, tenants, lambda t: tree_path(work, t, "volume", "product_demand_forecast"), f"{work}/_staging", new_run_id())
    return found
