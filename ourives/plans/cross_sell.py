"""Which product to offer to customers who take several others.

Sets of products that enough baskets hold are grown level by level: two sets of a basket that differ in their
last product alone make a set with one more. As every part of a frequent set is frequent itself, only frequent sets
are grown, and a level's baskets shrink to those that still hold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.plans.sales import build_sales
from ourives.plans.sales_analytics import identified
from ourives.session import shared_work_dir
from ourives.sources.tables import SourceTables


def _frequent(held: DataFrame, min_baskets: int) -> tuple[DataFrame, DataFrame]:
    """Product sets with their number of ``baskets``, and the baskets' sets that are among them."""
    counts = held.groupBy("tenant", "items").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= min_baskets).checkpoint()
    return counts, held.join(counts.select("tenant", "items"), ["tenant", "items"], "left_semi").checkpoint()


def cross_sell_rules(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Rules from sets of two or more products (``given``) to one more ``product``.

    A basket is what an identified customer bought on one day. A rule needs ``min_baskets`` baskets with all its products.
    Returns ``tenant``, ``given`` (in code order), ``product``, ``baskets`` (with all of them), ``confidence`` (their share of the
    baskets that hold ``given``) and ``lift`` (confidence beside the product's share of all baskets).
    """
    bought = identified(sales).where("Cod_Prod IS NOT NULL").select(
        "tenant", F.struct(F.upper("Cod_Cliente"), "Data").alias("basket"), F.array(F.upper("Cod_Prod")).alias("items")).distinct().checkpoint()
    total = bought.groupBy("tenant").agg(F.count_distinct("basket").alias("total"))
    single, held = _frequent(bought, min_baskets)
    products = single.select("tenant", F.col("items")[0].alias("product"), F.col("baskets").alias("with_product"))
    below, rules, size = None, None, 1
    while not held.isEmpty():
        if size > 2:  # each product of a set in turn is the one to offer
            parts = sets.select("tenant", "baskets", F.explode("items").alias("product"), "items")
            parts = parts.select("tenant", F.array_remove("items", F.col("product")).alias("given"), "product", "baskets")
            found = parts.join(below.select("tenant", F.col("items").alias("given"), F.col("baskets").alias("with_given")), ["tenant", "given"])
            rules = found if rules is None else rules.unionByName(found)
        below = single if size == 1 else sets
        start = held.select("tenant", "basket", F.slice("items", 1, size - 1).alias("start"), F.col("items")[size - 1].alias("last"))
        pairs = start.alias("a").join(start.alias("b"), ["tenant", "basket", "start"]).where("a.last < b.last")
        sets, held = _frequent(pairs.select("tenant", "basket", F.concat("start", F.array("a.last", "b.last")).alias("items")), min_baskets)
        size += 1
    if rules is None:
        rules = single.select("tenant", F.col("items").alias("given"), F.lit("").alias("product"), "baskets", F.col("baskets").alias("with_given")).where("false")
    confidence = F.col("baskets") / F.col("with_given")
    return rules.join(products, ["tenant", "product"]).join(F.broadcast(total), "tenant").select(
        "tenant", "given", "product", "baskets", confidence.alias("confidence"), (confidence / (F.col("with_product") / F.col("total"))).alias("lift"))


def cross_sell_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    shared_work_dir(spark)
    return cross_sell_rules(build_sales(SourceTables.from_folder(spark, folder)))
