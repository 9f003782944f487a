"""The ``seller_targets`` and ``store_targets`` datasets.

Target rows are re-entered and repeated in the ERP. One row is kept per key
(store, seller, raw start and end timestamps): the one with the largest
amount, NULL amounts last. Timestamps compare in full, so a start typed with
a time of day is its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.functions import key, to_date, to_integer, trim_text
from ourives.operators import dedup_by_key
from ourives.sources.tables import SourceTables


def build_seller_targets(src: SourceTables) -> DataFrame:
    d = dedup_by_key(
        src["seller_target_rows"],
        keys=[F.col("tenant"), key("emps").alias("_ke"), key("usuars").alias("_ku"),
              F.col("datinis"), F.col("datfins")],
        prefer="cotas", carry=["emps", "usuars"])
    return d.select(
        "tenant",
        trim_text("_row.emps").alias("Empresa"),
        to_date("datinis").alias("Data_Inicio"),
        to_date("datfins").alias("Data_Fim"),
        trim_text("_row.usuars").alias("Usuario"),
        to_integer("_row.cotas", "int").alias("Cota"),
    )


def build_store_targets(src: SourceTables) -> DataFrame:
    d = dedup_by_key(
        src["store_target_rows"],
        keys=[F.col("tenant"), key("emps").alias("_ke"), F.col("dtinis"), F.col("dtfims")],
        prefer="metasemp", carry=["emps"])
    return d.select(
        "tenant",
        trim_text("_row.emps").alias("Empresa"),
        to_date("dtinis").alias("Data_Inicio"),
        to_date("dtfims").alias("Data_Fim"),
        to_integer("_row.metasemp", "int").alias("MetasEmp"),
    )


def seller_targets_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_seller_targets(SourceTables.from_folder(spark, folder)).orderBy(
        "tenant", "Empresa", "Usuario", "Data_Inicio")


def store_targets_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_store_targets(SourceTables.from_folder(spark, folder)).orderBy(
        "tenant", "Empresa", "Data_Inicio")
