import datetime as dt

import pytest
from pyspark.sql import functions as F

from ourives.plans import sales_analytics as sa


def test_year_over_year_sums_the_sales_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(store):
        read.add(1)
        return store

    rows = [("t", None, dt.date(2023, 5, 2), 8), ("t", None, dt.date(2024, 5, 1), 10), ("t", "01", dt.date(2024, 5, 1), 1), ("t", None, None, 3)]
    sales = spark.createDataFrame(rows, "tenant string, Empresa string, Data date, Total_Liq int").select(
        "tenant", seen("Empresa").alias("Empresa"), "Data", F.col("Total_Liq").cast("decimal(20,3)").alias("Total_Liq"))
    out = {(r.Empresa, r.year): (r.net, r.net_prev, r.growth) for r in sa.store_year_over_year(sales).collect()}
    assert out == {(None, 2023): (8, None, None), (None, 2024): (10, 8, 0.25), ("01", 2024): (1, None, None), (None, None): (3, None, None)}
    assert read.value == len(rows)
