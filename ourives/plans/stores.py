"""The ``stores`` dataset: the cleaned store list (no de-duplication)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.functions import trim_text
from ourives.sources.tables import SourceTables


def build_store_list(src: SourceTables) -> DataFrame:
    return src["stores"].select(
        "tenant",
        trim_text("cemps").alias("Empresa"),
        trim_text("class").alias("Classificacao"),
        trim_text("razas").alias("RazaoSocial"),
    )


def store_list_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_store_list(SourceTables.from_folder(spark, folder))
