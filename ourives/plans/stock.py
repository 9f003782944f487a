"""The ``stock_valuation`` dataset and the stock analyses.

Stock on hand is valued at the product's real cost and sale price, both
converted at the newest rate of the product's *cost* currency. Only stock
groups whose inventory type is 1 or 2 count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.functions import key, number_to_text, to_integer, trim_text
from ourives.operators import code_list, key_join, used_rows
from ourives.plans.fx import newest_rates
from ourives.sources.tables import SourceTables

# Inventory types (code list stock_group, flag) that are valued.
VALUED_INVENTORY_TYPES = [1, 2]

STOCK_COLUMNS = [
    "tenant", "Empresa", "Cod_Gr_Est", "Desc_Gr_Est", "Cod_Cta_Est", "Desc_Cta_Est",
    "Tipo_inventario", "Unidade", "Cod_Prod", "Custo_Produto", "Preco_Venda", "Qtd",
    "Custo_Real", "Pr_Venda_Real",
]


def valued_stock_groups(src: SourceTables) -> DataFrame:
    return code_list(src["code_lists"], "stock_group").where(
        F.col("flag").isin(VALUED_INVENTORY_TYPES))


def build_stock_valuation(src: SourceTables) -> DataFrame:
    sb = src["stock_balances"]
    # the filtering lookup goes first so the later joins see fewer rows
    sb = key_join(sb, "grupos", valued_stock_groups(src), "code",
                  {"descr": "_gdesc", "flag": "_tipo"}, how="inner")
    sb = key_join(sb, "cpros", src["products"], "cpros",
                  {"pcuss": "_pcuss", "pvens": "_pvens", "custofs": "_custofs",
                   "moecusfs": "_moe"})
    accounts = used_rows(src["parties"], "iclis", src["stock_balances"], "estos")
    sb = key_join(sb, "estos", accounts, "iclis", {"rclis": "_acct"})
    rates = newest_rates(src).select("tenant", F.col("_key").alias("_km"),
                                     F.col("valos").alias("_rate"))
    sb = sb.withColumn("_km", key("_moe")).join(rates, ["tenant", "_km"], "left")
    rate = F.coalesce("_rate", F.lit(1).cast("decimal(10,4)"))
    g = sb.groupBy(
        "tenant",
        trim_text("emps").alias("Empresa"),
        trim_text("grupos").alias("Cod_Gr_Est"),
        trim_text("estos").alias("Cod_Cta_Est"),
        F.col("_tipo").cast("string").alias("Tipo_inventario"),
        trim_text("cunis").alias("Unidade"),
        trim_text("cpros").alias("Cod_Prod"),
        F.col("_pcuss"), F.col("_pvens"),
    ).agg(
        F.max(trim_text("_gdesc")).alias("Desc_Gr_Est"),
        F.max(trim_text("_acct")).alias("Desc_Cta_Est"),
        to_integer(F.sum("sqtds"), "int").alias("Qtd"),
        F.sum(F.col("sqtds") * F.col("_custofs") * rate).alias("Custo_Real"),
        F.sum(F.col("sqtds") * F.col("_pvens") * rate).alias("Pr_Venda_Real"),
    )
    return g.select(
        "tenant", "Empresa", "Cod_Gr_Est", "Desc_Gr_Est", "Cod_Cta_Est", "Desc_Cta_Est",
        "Tipo_inventario", "Unidade", "Cod_Prod",
        number_to_text("_pcuss").alias("Custo_Produto"),
        number_to_text("_pvens").alias("Preco_Venda"),
        "Qtd",
        F.col("Custo_Real").cast("decimal(38,9)").alias("Custo_Real"),
        F.col("Pr_Venda_Real").cast("decimal(38,9)").alias("Pr_Venda_Real"),
    )


def stock_valuation_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_stock_valuation(SourceTables.from_folder(spark, folder))


def stock_value_by_store(valuation: DataFrame) -> DataFrame:
    """Stock quantity and value per tenant, store and inventory type."""
    return valuation.groupBy("tenant", "Empresa", "Tipo_inventario").agg(
        F.sum("Qtd").cast("bigint").alias("qty"),
        F.sum("Custo_Real").cast("decimal(38,9)").alias("cost"),
        F.sum("Pr_Venda_Real").cast("decimal(38,9)").alias("sale"),
        F.count_distinct("Cod_Prod").alias("products"))


def on_hand_by_product(src: SourceTables, *also: Column) -> DataFrame:
    """tenant, ``_kp`` (product key), the columns ``also``, ``on_hand``: stock of valued groups.

    Each stock row counts once (a semi-join on the stock group), NULL
    quantities are skipped; the sum aggregates partially before the shuffle.
    """
    groups = valued_stock_groups(src).select("tenant", key("code").alias("_kg")).where(
        F.col("_kg").isNotNull())
    sb = (src["stock_balances"].withColumn("_kg", key("grupos"))
          .join(groups, ["tenant", "_kg"], "left_semi"))
    return sb.groupBy("tenant", key("cpros").alias("_kp"), *also).agg(
        F.sum("sqtds").alias("on_hand"))


def stock_replenishment_needs(src: SourceTables) -> DataFrame:
    """Products with a stock policy whose stock is below the ideal level."""
    pol = (src["stock_policies"].groupBy("tenant", key("cpros").alias("_kp"))
           .agg(F.min(F.coalesce("qmins", F.lit(0).cast("decimal(12,3)"))).alias("minimum"),
                F.max("qideal").alias("ideal")))
    j = pol.join(on_hand_by_product(src), ["tenant", "_kp"], "left")
    on_hand = F.coalesce("on_hand", F.lit(0).cast("decimal(22,3)"))
    d = "decimal(22,3)"
    return (j.where(F.col("ideal").isNotNull() & (on_hand < F.col("ideal")))
             .select("tenant", F.col("_kp").alias("Cod_Prod"), on_hand.cast(d).alias("on_hand"),
                     F.col("minimum").cast(d).alias("minimum"), F.col("ideal").cast(d).alias("ideal"),
                     (F.col("ideal") - on_hand).cast(d).alias("shortfall")))


def inactive_products_with_stock(src: SourceTables) -> DataFrame:
    """Product rows that are not active (``situas`` not 1) with positive stock."""
    p = (src["products"].where(~F.coalesce(F.col("situas") == 1, F.lit(False)))
         .withColumn("_kp", key("cpros")))
    j = p.join(on_hand_by_product(src), ["tenant", "_kp"], "inner")
    return (j.where(F.col("on_hand") > 0)
             .select("tenant", trim_text("cpros").alias("Cod_Prod"),
                     trim_text("dpros").alias("Desc_Produto"), "situas",
                     F.col("on_hand").cast("decimal(22,3)").alias("on_hand")))


def stock_value_by_store_query(spark: SparkSession, folder: str) -> DataFrame:
    return stock_value_by_store(build_stock_valuation(SourceTables.from_folder(spark, folder)))


def stock_replenishment_needs_query(spark: SparkSession, folder: str) -> DataFrame:
    return stock_replenishment_needs(SourceTables.from_folder(spark, folder))


def inactive_products_with_stock_query(spark: SparkSession, folder: str) -> DataFrame:
    return inactive_products_with_stock(SourceTables.from_folder(spark, folder))
