"""Newest currency quotes per tenant.

Prices are held in the product's currency and converted at the newest quote.
Rows without a date are ignored; a future date counts as newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.operators import latest_per_key, latest_single
from ourives.sources.tables import SourceTables


def newest_rates(src: SourceTables) -> DataFrame:
    """tenant, ``_key`` (currency key), cmoes, datas, valos: every distinct
    value at the currency's newest date (ties kept)."""
    return latest_per_key(src["fx_quotes"], "cmoes", "datas", "valos")


def build_latest_fx_rates(src: SourceTables) -> DataFrame:
    return newest_rates(src).select("tenant", "cmoes", "datas", "valos")


def build_latest_fx_rate_single(src: SourceTables) -> DataFrame:
    """One rate per currency: the newest, the largest value on ties, and the
    number of distinct values at that date."""
    return (latest_single(src["fx_quotes"], "cmoes", "datas", "valos")
            .select("tenant", "cmoes", "datas", "valos", "quotes"))


def latest_fx_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_latest_fx_rates(SourceTables.from_folder(spark, folder))


def latest_fx_rate_single_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_latest_fx_rate_single(SourceTables.from_folder(spark, folder))
