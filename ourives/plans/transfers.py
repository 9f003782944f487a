"""Which store should send stock to which other store of its tenant.

A store that holds more of a product than it sold of late can give the difference away; one
that sold more than it holds needs it. Givers and takers of a product each stand in line, largest amount first, and
the first giver serves the first taker until one of them is done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ourives.functions import key
from ourives.operators.lookups import has_match, reportable_groups
from ourives.plans.stock import on_hand_by_product
from ourives.sources.tables import SourceTables


def store_balances(src: SourceTables, as_of: dt.date | str | None = None, days: int = 90) -> DataFrame:
    """``tenant``, ``product``, ``store`` and ``balance``: valued stock on hand less what was sold in the ``days`` up to ``as_of``.

    ``as_of`` is the date of the newest movement line by default. Lines and stock without a store or product are left out."""
    lines = src["movement_lines"]
    last = F.lit(as_of).cast("date") if as_of else lines.select(F.to_date(F.max("datas"))).scalar()
    day = F.to_date("datas")
    sold = has_match(lines.where((F.col("tipoops") < 90) & (day > F.date_sub(last, days)) & (day <= last)),
                     "ggrus", reportable_groups(src["major_groups"]), "codigos")
    sold = sold.groupBy("tenant", key("cpros").alias("product"), key("emps").alias("store")).agg((-F.sum("qtds")).alias("amount"))
    held = on_hand_by_product(src, key("emps").alias("store")).select("tenant", F.col("_kp").alias("product"), "store", F.col("on_hand").alias("amount"))
    return held.unionByName(sold).dropna(subset=["product", "store"]).groupBy("tenant", "product", "store").agg(F.sum("amount").alias("balance"))


def store_transfers(balances: DataFrame) -> DataFrame:
    """Match the stores that can give (``balance`` above 0) with those in need (below 0), per tenant and product.

    Returns ``tenant``, ``Cod_Prod``, ``from_store``, ``to_store`` and ``quantity``. Equal amounts stand in line by store code.

    Both lines are laid along one axis, each store covering as much of it as its amount. Between two neighbouring ends
    of stores just one giver and one taker lie side by side, so a sorted pass finds all transfers without
    pairing the stores.
    """
    gives, size = F.col("balance") > 0, F.abs("balance")
    line = Window.partitionBy("tenant", "product", gives).orderBy(size.desc(), "store").rowsBetween(Window.unboundedPreceding, 0)
    ends = balances.where("balance <> 0").select("tenant", "product", F.sum(size).over(line).alias("end"), F.when(gives, F.col("store")).alias("giver"),
                                                 F.when(~gives, F.col("store")).alias("taker"))
    axis = Window.partitionBy("tenant", "product").orderBy("end", "giver", "taker")
    rest = axis.rowsBetween(0, Window.unboundedFollowing)
    parts = ends.select("tenant", F.col("product").alias("Cod_Prod"), F.first("giver", True).over(rest).alias("from_store"),
                        F.first("taker", True).over(rest).alias("to_store"),
                        (F.col("end") - F.coalesce(F.lag("end").over(axis), F.lit(0))).cast("decimal(22,3)").alias("quantity"))
    return parts.where("quantity > 0 AND from_store IS NOT NULL AND to_store IS NOT NULL")


def store_transfer_proposals_query(spark: SparkSession, folder: str) -> DataFrame:
    return store_transfers(store_balances(SourceTables.from_folder(spark, folder)))
