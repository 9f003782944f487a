"""Products bought together.

A basket is the set of distinct products one identified customer bought on
one day (tenant and ``ID_Venda``). For every pair of products the number of
baskets holding both is counted exactly.

Two things keep this exact and safe at scale:

* a pair can only reach ``min_baskets`` if each of its products is in at
  least that many baskets, so rarer products are dropped first;
* pairs are produced by a self-join of basket items on a *block* key: a
  basket with more than ``block_items`` products is cut into k chunks by a
  hash of the product, and each chunk pair (i, j) is its own join key. A
  basket of n products costs about (n/k)^2 per task over k^2 tasks, so one
  huge basket is spread over many tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.plans.sales import build_sales
from ourives.plans.sales_analytics import identified
from ourives.sources.tables import SourceTables


def product_pair_counts(sales: DataFrame, min_baskets: int = 2,
                        block_items: int = 2000) -> DataFrame:
    items = (identified(sales).where(F.col("Cod_Prod").isNotNull())
             .select("tenant", F.col("ID_Venda").alias("basket"), F.col("Cod_Prod").alias("p"))
             .distinct())
    support = items.groupBy("tenant", "p").agg(F.count(F.lit(1)).alias("_n"))
    items = items.join(support.where(F.col("_n") >= min_baskets).select("tenant", "p"),
                       ["tenant", "p"], "left_semi")
    sizes = items.groupBy("tenant", "basket").agg(F.count(F.lit(1)).alias("_size"))
    items = items.join(sizes.where(F.col("_size") >= 2), ["tenant", "basket"])
    k = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block_items))).cast("int")
    items = items.withColumn("_k", k).withColumn(
        "_chunk", F.pmod(F.xxhash64("p"), F.col("_k")).cast("int"))
    others = F.sequence(F.lit(0), F.col("_k") - 1)
    left = items.select("tenant", "basket", F.col("p").alias("product_a"),
                        F.col("_chunk").alias("_i"), F.explode(others).alias("_j"))
    right = items.select("tenant", "basket", F.col("p").alias("product_b"),
                         F.explode(others).alias("_i"), F.col("_chunk").alias("_j"))
    pairs = (left.join(right, ["tenant", "basket", "_i", "_j"])
             .where(F.col("product_a") < F.col("product_b")))
    counts = pairs.groupBy("tenant", "product_a", "product_b").agg(
        F.count(F.lit(1)).alias("baskets"))
    return counts.where(F.col("baskets") >= min_baskets)


def product_pair_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return product_pair_counts(build_sales(SourceTables.from_folder(spark, folder)))
