"""The ``product_catalog`` dataset and the sold flag.

Products of reported major groups, with their hierarchy descriptions from the
code lists, prices converted at the newest rate of the cost currency, the
stock policy limits and whether the product counts as sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ourives.functions import flag_label, key, strip_marker, to_date, to_decimal, trim_text
from ourives.operators import code_list, key_join
from ourives.operators.lookups import reportable_groups
from ourives.plans.fx import newest_rates
from ourives.sources.tables import SourceTables

# Finished-goods major groups: only their products can count as sold.
FINISHED_GOODS = ["PA", "PRA"]

# Collection descriptions carry one of these markers; the first one present
# is removed wherever it occurs.
COLLECTION_MARKERS = ["COLECAO ", "COLEÇÃO "]

CATALOG_COLUMNS = [
    "tenant", "Cod_Modelo", "Colecao", "Cod_Gr", "Desc_Gr", "Cod_Subgr", "Desc_Subgr",
    "Cod_Prod", "Desc_Produto", "Markup", "Moeda", "Cotacao", "Pr_Custo", "Custo_Real",
    "Pr_Venda", "Pr_Venda_Real", "Grande_Grupo", "Desc_Grande_Grupo", "Metal", "Cor",
    "Desc_Cor", "Sub_Nivel", "Desc_Sub_Nivel", "Tab_Pr", "Cod_Finalidade", "Desc_Finalidade",
    "Encomendavel", "Status", "Vendeu", "Data_Inclusao", "Peso", "Estoque_Minimo",
    "Estoque_Ideal", "Classificacao", "Linha",
]


def reportable_line_counts(src: SourceTables) -> DataFrame:
    """tenant, ``_kp`` (product key), ``lines``: movement lines of any
    operation type whose major group is reported, repeated lines counted.

    The semi-join keeps each line once; the count aggregates partially before
    the shuffle, so only one row per product and partition moves.
    """
    lines = src["movement_lines"].select("tenant", "cpros", "ggrus")
    groups = reportable_groups(src["major_groups"]).select(
        "tenant", key("codigos").alias("_kg")).where(F.col("_kg").isNotNull())
    lines = lines.withColumn("_kg", key("ggrus")).join(groups, ["tenant", "_kg"], "left_semi")
    return lines.groupBy("tenant", key("cpros").alias("_kp")).agg(F.count(F.lit(1)).alias("lines"))


def sold_products(src: SourceTables) -> DataFrame:
    """tenant, ``_kp``, ``lines`` for product codes counted as sold: some
    product row of the code is finished goods and the code has a reportable
    line."""
    finished = (src["products"].where(key("mercs").isin(FINISHED_GOODS))
                .select("tenant", key("cpros").alias("_kp")).distinct())
    return reportable_line_counts(src).join(finished, ["tenant", "_kp"], "left_semi")


def build_product_sold_flag(src: SourceTables) -> DataFrame:
    codes = src["products"].select("tenant", trim_text("cpros").alias("Cod_Prod")).distinct()
    codes = codes.withColumn("_kp", F.upper("Cod_Prod"))
    out = codes.join(sold_products(src), ["tenant", "_kp"], "left")
    return out.select(
        "tenant", "Cod_Prod",
        F.when(F.col("lines").isNotNull(), "Sim").otherwise("Nao").alias("Vendeu"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def policy_limits(src: SourceTables) -> DataFrame:
    """tenant, ``_kp``, least qmins (NULL as 0) and greatest qideal per product."""
    return (src["stock_policies"]
            .groupBy("tenant", key("cpros").alias("_kp"))
            .agg(F.min(F.coalesce("qmins", F.lit(0).cast("decimal(12,3)"))).alias("_qmin"),
                 F.max("qideal").alias("_qideal")))


def build_product_catalog(src: SourceTables) -> DataFrame:
    cl = src["code_lists"]
    p = src["products"]
    p = key_join(p, "mercs", reportable_groups(src["major_groups"]), "codigos",
                 {"descs": "_mg_desc"}, how="inner")
    p = key_join(p, "codcors", code_list(cl, "color"), "code", {"descr": "_cor"})
    p = key_join(p, "cgrus", code_list(cl, "product_group"), "code", {"descr": "_gr"})
    # subgroup codes are the untrimmed group code followed by the subgroup code
    p = key_join(p, F.concat("cgrus", "sgrus"), code_list(cl, "subgroup"), "code",
                 {"descr": "_sgr"})
    p = key_join(p, "colecoes", code_list(cl, "collection"), "code", {"descr": "_col"})
    p = key_join(p, "codscols", code_list(cl, "sublevel"), "code", {"descr": "_subniv"})
    p = key_join(p, "codfinp", code_list(cl, "purpose"), "code", {"descr": "_fin"})
    rates = newest_rates(src).select("tenant", F.col("_key").alias("_km"),
                                     F.col("valos").alias("_rate"))
    p = p.withColumn("_km", key("moecusfs")).join(rates, ["tenant", "_km"], "left")
    p = p.withColumn("_kp", key("cpros"))
    p = p.join(policy_limits(src), ["tenant", "_kp"], "left")
    sold = sold_products(src).select("tenant", "_kp", F.lit(True).alias("_sold"))
    p = p.join(sold, ["tenant", "_kp"], "left")
    # one row per distinct product, descriptions and rate, whatever its cost
    texts = [f.name for f in p.schema if isinstance(f.dataType, StringType)]
    p = p.drop("custofs").withColumns({c: trim_text(c) for c in texts}).distinct()
    one = F.lit(1).cast("decimal(10,4)")
    return p.select(
        "tenant",
        trim_text("colecoes").alias("Cod_Modelo"),
        strip_marker("_col", COLLECTION_MARKERS).alias("Colecao"),
        trim_text("cgrus").alias("Cod_Gr"),
        trim_text("_gr").alias("Desc_Gr"),
        trim_text("sgrus").alias("Cod_Subgr"),
        trim_text("_sgr").alias("Desc_Subgr"),
        trim_text("cpros").alias("Cod_Prod"),
        trim_text("dpros").alias("Desc_Produto"),
        to_decimal("markupa", 18, 4).alias("Markup"),
        trim_text("moecusfs").alias("Moeda"),
        to_decimal("_rate", 18, 4).alias("Cotacao"),
        to_decimal("pcuss", 18, 4).alias("Pr_Custo"),
        to_decimal(F.col("pcuss") * F.coalesce("_rate", one), 18, 4).alias("Custo_Real"),
        to_decimal("pvens", 18, 4).alias("Pr_Venda"),
        to_decimal(F.col("pvens") * F.coalesce("_rate", one), 18, 4).alias("Pr_Venda_Real"),
        trim_text("mercs").alias("Grande_Grupo"),
        trim_text("_mg_desc").alias("Desc_Grande_Grupo"),
        trim_text("metals").alias("Metal"),
        trim_text("codcors").alias("Cor"),
        trim_text("_cor").alias("Desc_Cor"),
        trim_text("codscols").alias("Sub_Nivel"),
        trim_text("_subniv").alias("Desc_Sub_Nivel"),
        trim_text("cftios").alias("Tab_Pr"),
        trim_text("codfinp").alias("Cod_Finalidade"),
        trim_text("_fin").alias("Desc_Finalidade"),
        flag_label("encoms", 1, "Sim", "Nao").alias("Encomendavel"),
        flag_label("situas", 1, "Ativo", "Inativo").alias("Status"),
        F.when(F.col("_sold"), "Sim").otherwise("Nao").alias("Vendeu"),
        to_date("dtincs").alias("Data_Inclusao"),
        to_decimal("pesoms", 18, 4).alias("Peso"),
        to_decimal(F.coalesce("_qmin", F.lit(0).cast("decimal(12,3)")), 18, 4)
        .alias("Estoque_Minimo"),
        to_decimal("_qideal", 18, 4).alias("Estoque_Ideal"),
        trim_text("cclass").alias("Classificacao"),
        trim_text("linhas").alias("Linha"),
    )


def product_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_product_catalog(SourceTables.from_folder(spark, folder))


def product_sold_flag_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_product_sold_flag(SourceTables.from_folder(spark, folder))


def unsold_active_products(catalog: DataFrame) -> DataFrame:
    """Active catalogue products not flagged as sold, one row per distinct
    product description."""
    return (catalog.where((F.col("Status") == "Ativo") & (F.col("Vendeu") == "Nao"))
            .select("tenant", "Cod_Prod", "Desc_Produto", "Grande_Grupo", "Data_Inclusao")
            .distinct())


def unsold_active_products_query(spark: SparkSession, folder: str) -> DataFrame:
    return unsold_active_products(build_product_catalog(SourceTables.from_folder(spark, folder)))
