"""Targets next to the sales achieved in their period.

Targets cover date ranges, so this is a range join. Sales are first reduced
to one row per tenant, store, seller and day. A target stands once for each month of its period
and joins only the days of that month, so the work grows with the days inside periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.functions import key, to_date, to_integer, trim_text
from ourives.operators import dedup_by_key
from ourives.plans.sales import build_sales
from ourives.sources.tables import SourceTables


def _attain(targets: DataFrame, daily: DataFrame, keys: list[str], amount: str,
            out_cols: list[str]) -> DataFrame:
    months = F.when(F.col("Data_Inicio") <= F.col("Data_Fim"), F.expr(
        "sequence(trunc(Data_Inicio, 'MM'), trunc(Data_Fim, 'MM'), INTERVAL 1 MONTH)"))
    t = targets.withColumn("_month", F.explode_outer(months)).alias("t")
    d = daily.withColumn("_month", F.trunc("_day", "MM")).alias("d")
    same = [F.col(f"t.{k}") == F.col(f"d.{k}") for k in ("tenant", "_month", *[f"_k{k}" for k in keys])]
    j = t.join(d, [*same, F.col("_day").between(F.col("Data_Inicio"), F.col("Data_Fim"))], "left")
    g = j.groupBy(*[F.col(f"t.{c}") for c in targets.columns]).agg(F.sum("_net").alias("_sum"))
    net = F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(30,3)")).cast("decimal(30,3)")
    return g.select(*out_cols, net.alias("net"),
                    F.when(F.col(amount) != 0,
                           net.cast("double") / F.col(amount).cast("double")).alias("attainment"))


def seller_target_attainment(src: SourceTables, sales: DataFrame | None = None) -> DataFrame:
    sales = build_sales(src) if sales is None else sales
    t = dedup_by_key(
        src["seller_target_rows"],
        keys=[F.col("tenant"), key("emps").alias("_kstore"), key("usuars").alias("_kseller"),
              F.col("datinis"), F.col("datfins")],
        prefer="cotas", carry=["emps", "usuars"])
    t = t.select("tenant", "_kstore", "_kseller", "datinis", "datfins",
                 trim_text("_row.emps").alias("Empresa"), trim_text("_row.usuars").alias("Usuario"),
                 to_date("datinis").alias("Data_Inicio"), to_date("datfins").alias("Data_Fim"),
                 to_integer("_row.cotas", "int").alias("Cota"))
    daily = (sales.where(F.col("Cod_Vend").isNotNull())
             .groupBy("tenant", F.upper("Empresa").alias("_kstore"),
                      F.upper("Cod_Vend").alias("_kseller"), F.col("Data").alias("_day"))
             .agg(F.sum("Total_Liq").alias("_net")))
    return _attain(t, daily, ["store", "seller"], "Cota",
                   ["tenant", "Empresa", "Usuario", "Data_Inicio", "Data_Fim", "Cota"])


def store_target_attainment(src: SourceTables, sales: DataFrame | None = None) -> DataFrame:
    sales = build_sales(src) if sales is None else sales
    t = dedup_by_key(
        src["store_target_rows"],
        keys=[F.col("tenant"), key("emps").alias("_kstore"), F.col("dtinis"), F.col("dtfims")],
        prefer="metasemp", carry=["emps"])
    t = t.select("tenant", "_kstore", "dtinis", "dtfims",
                 trim_text("_row.emps").alias("Empresa"),
                 to_date("dtinis").alias("Data_Inicio"), to_date("dtfims").alias("Data_Fim"),
                 to_integer("_row.metasemp", "int").alias("MetasEmp"))
    daily = (sales.groupBy("tenant", F.upper("Empresa").alias("_kstore"),
                           F.col("Data").alias("_day"))
             .agg(F.sum("Total_Liq").alias("_net")))
    return _attain(t, daily, ["store"], "MetasEmp",
                   ["tenant", "Empresa", "Data_Inicio", "Data_Fim", "MetasEmp"])


def seller_target_attainment_query(spark: SparkSession, folder: str) -> DataFrame:
    return seller_target_attainment(SourceTables.from_folder(spark, folder))


def store_target_attainment_query(spark: SparkSession, folder: str) -> DataFrame:
    return store_target_attainment(SourceTables.from_folder(spark, folder))
