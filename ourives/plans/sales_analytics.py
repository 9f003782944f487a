"""Analyses over the ``sales`` dataset.

Every function takes the sales DataFrame (as built by
:func:`ourives.plans.sales.build_sales`) and aggregates it; the ``*_query``
wrappers build sales from a folder of source tables first. Sums of the
3-decimal amounts widen to ``decimal(30,3)``. Distinct counts are exact
unless the name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ourives.functions import month_label
from ourives.plans.sales import build_sales
from ourives.sources.tables import SourceTables

# Code of the walk-in customer, who is not an identified buyer.
WALK_IN_CUSTOMER = "000000000"


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _net() -> Column:
    return F.sum("Total_Liq").alias("net")


def _operations(*cols: str) -> Column:
    return F.count_distinct(*[F.col(c) for c in cols]).alias("operations")


def identified(sales: DataFrame) -> DataFrame:
    """Sales rows of identified customers (no NULL, no walk-in code)."""
    return sales.where(F.col("Cod_Cliente").isNotNull()
                       & (F.col("Cod_Cliente") != WALK_IN_CUSTOMER))


def daily_store_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("tenant", "Empresa", "Data").agg(
        F.sum("Qtd").alias("qty"), _net(),
        F.sum("Custo").alias("cost"), F.sum("Total_Bruto").alias("gross"),
        _operations("Operacao", "No_Oper"),
        F.count_distinct("ID_Venda").alias("customer_days"))


def monthly_major_group_sales(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("tenant", month_label("Data").alias("month"), "Grande_Grupo").agg(
        F.sum("Qtd").alias("qty"), _net(), F.sum("Custo").alias("cost"))
    return g.withColumn("margin", F.col("net") - F.col("cost"))


def event_sales(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("tenant", "Evento", "Desc_Evento").agg(
        F.count(F.lit(1)).alias("rows"), _net(), F.sum("Total_Bruto").alias("gross"),
        F.sum("Desconto").alias("discount"))
    return g.withColumn("discount_share", _ratio(F.col("discount"), F.col("gross")))


def product_margin(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("tenant", "Cod_Prod").agg(_net(), F.sum("Custo").alias("cost"))
    g = g.withColumn("margin", F.col("net") - F.col("cost"))
    return g.withColumn("margin_share", _ratio(F.col("margin"), F.col("net")))


def seller_discount_share(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("tenant", "Cod_Vend").agg(
        F.sum("Total_Bruto").alias("gross"), F.sum("Desconto").alias("discount"),
        F.sum("Desconto_validado").alias("validated"))
    return g.withColumn("share", _ratio(F.col("discount"), F.col("gross")))


def basket_metrics(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("tenant", "Empresa", month_label("Data").alias("month")).agg(
        _operations("Operacao", "No_Oper"), F.sum("Qtd").alias("items"), _net())
    return g.select("tenant", "Empresa", "month", "operations", "items", "net",
                    _ratio(F.col("net"), F.col("operations")).alias("avg_ticket"),
                    _ratio(F.col("items"), F.col("operations")).alias("items_per_operation"))


def seller_monthly_ranking(sales: DataFrame) -> DataFrame:
    """Sellers ranked by net within tenant, store and month (ties share a
    rank). Window partitions hold one row per seller of a store-month."""
    g = (sales.where(F.col("Cod_Vend").isNotNull())
         .groupBy("tenant", "Empresa", month_label("Data").alias("month"), "Cod_Vend")
         .agg(_net()))
    part = Window.partitionBy("tenant", "Empresa", "month")
    return g.select("tenant", "Empresa", "month", "Cod_Vend", "net",
                    F.rank().over(part.orderBy(F.col("net").desc())).cast("int").alias("rank"),
                    F.count(F.lit(1)).over(part).cast("int").alias("sellers"))


def top_products_per_store(sales: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by net per store, ties at the cut kept.

    ``rank() <= top`` lets Spark cut each partition to its local top rows
    before the shuffle, so a store with millions of products stays cheap.
    """
    g = sales.groupBy("tenant", "Empresa", "Cod_Prod").agg(_net(), F.sum("Qtd").alias("qty"))
    w = Window.partitionBy("tenant", "Empresa").orderBy(F.col("net").desc())
    return (g.withColumn("rank", F.rank().over(w).cast("int"))
             .where(F.col("rank") <= top)
             .select("tenant", "Empresa", "Cod_Prod", "net", "qty", "rank"))


def store_year_over_year(sales: DataFrame) -> DataFrame:
    """Monthly net per store beside the same month one year earlier.

    Each month's total also counts as the previous one of the same month a year later, so
    the sales are summed once.
    """
    g = sales.groupBy("tenant", "Empresa", F.year("Data").cast("int").alias("year"),
                      F.month("Data").cast("int").alias("month")).agg(_net(), F.lit(True).alias("sold"))
    none = F.lit(None).cast(g.schema["net"].dataType)
    both = g.select("tenant", "Empresa", "month", F.explode(F.array(
        F.struct("year", "net", none.alias("net_prev"), "sold"),
        F.struct((F.col("year") + 1).alias("year"), none.alias("net"), F.when(F.col("year").isNotNull(), F.col("net")).alias("net_prev"), F.lit(False).alias("sold")),
    )).alias("m")).select("tenant", "Empresa", "month", "m.*")
    j = both.groupBy("tenant", "Empresa", "year", "month").agg(
        F.max("net").alias("net"), F.max("net_prev").alias("net_prev"), F.max("sold").alias("sold")).where("sold")
    return j.select("tenant", "Empresa", "year", "month", "net", "net_prev",
                    F.when(F.col("net_prev") != 0,
                           F.col("net").cast("double") / F.col("net_prev").cast("double") - 1)
                    .alias("growth"))


def sales_running_total(sales: DataFrame) -> DataFrame:
    """Daily net with month- and year-to-date totals per store.

    The sales rows are reduced to one row per store and day before the
    windows, so a window partition holds at most a year of days.
    """
    d = sales.groupBy("tenant", "Empresa", "Data").agg(_net())
    upto = Window.unboundedPreceding, Window.currentRow
    mtd = (Window.partitionBy("tenant", "Empresa", F.year("Data"), F.month("Data"))
           .orderBy("Data").rowsBetween(*upto))
    ytd = (Window.partitionBy("tenant", "Empresa", F.year("Data"))
           .orderBy("Data").rowsBetween(*upto))
    return d.select("tenant", "Empresa", "Data", "net",
                    F.sum("net").over(mtd).cast("decimal(38,3)").alias("mtd"),
                    F.sum("net").over(ytd).cast("decimal(38,3)").alias("ytd"))


def customer_purchase_summary(sales: DataFrame) -> DataFrame:
    return sales.groupBy("tenant", "Cod_Cliente").agg(
        F.min("Data").alias("first_date"), F.max("Data").alias("last_date"),
        F.count_distinct("Data").alias("sale_days"), _operations("Operacao", "No_Oper"), _net())


def approx_distinct_customers(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per tenant, store and month.

    Uses mergeable HLL sketches (``hll_sketch_agg``): with ``lg_config_k``
    14 the relative standard error is below 1%, and small groups are counted
    exactly because the sketch keeps a list of hashes until it fills.
    """
    g = sales.groupBy("tenant", "Empresa", month_label("Data").alias("month")).agg(
        F.hll_sketch_agg("Cod_Cliente", lg_config_k).alias("_sketch"))
    return g.select("tenant", "Empresa", "month",
                    F.round(F.hll_sketch_estimate("_sketch")).cast("bigint").alias("customers_est"))


def approx_ticket_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of operation totals per store.

    ``percentile_approx`` keeps a bounded summary per group, so a store with
    a third of all operations costs no more memory than a small one; with
    ``accuracy`` 10000 the rank error is at most 0.01% of the operations.
    """
    ops = sales.groupBy("tenant", "Empresa", "Operacao", "No_Oper").agg(
        F.sum("Total_Liq").alias("_total"))
    return ops.groupBy("tenant", "Empresa").agg(
        F.count(F.lit(1)).alias("operations"),
        F.percentile_approx("_total", 0.5, accuracy).alias("p50"),
        F.percentile_approx("_total", 0.9, accuracy).alias("p90"))


def tenant_sales_overview(sales: DataFrame) -> DataFrame:
    """Monthly figures per tenant and each tenant's share of the month.

    The share window partitions by month over one row per tenant.
    """
    buyer = F.when(F.col("Cod_Cliente") != WALK_IN_CUSTOMER, F.col("Cod_Cliente"))
    g = sales.groupBy("tenant", month_label("Data").alias("month")).agg(
        F.count_distinct("Empresa").alias("stores"),
        _operations("Empresa", "Operacao", "No_Oper"),
        F.count_distinct(buyer).alias("buyers"), _net())
    total = F.sum("net").over(Window.partitionBy("month"))
    return g.withColumn("share", _ratio(F.col("net"), total))


def _from_folder(fn):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return fn(build_sales(SourceTables.from_folder(spark, folder)))
    query.__name__ = f"{fn.__name__}_query"
    query.__doc__ = f"{fn.__name__} over the sales built from the tables in ``folder``."
    return query


daily_store_sales_query = _from_folder(daily_store_sales)
monthly_major_group_sales_query = _from_folder(monthly_major_group_sales)
event_sales_query = _from_folder(event_sales)
product_margin_query = _from_folder(product_margin)
seller_discount_share_query = _from_folder(seller_discount_share)
basket_metrics_query = _from_folder(basket_metrics)
seller_monthly_ranking_query = _from_folder(seller_monthly_ranking)
top_products_per_store_query = _from_folder(top_products_per_store)
store_year_over_year_query = _from_folder(store_year_over_year)
sales_running_total_query = _from_folder(sales_running_total)
customer_purchase_summary_query = _from_folder(customer_purchase_summary)
approx_distinct_customers_query = _from_folder(approx_distinct_customers)
approx_ticket_quantiles_query = _from_folder(approx_ticket_quantiles)
tenant_sales_overview_query = _from_folder(tenant_sales_overview)
