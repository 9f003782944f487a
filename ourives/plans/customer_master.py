"""One master record for every person behind the customer records.

Records that share an e-mail address or tax number, also through others, are one person. Each contact field
survives on its own: the newest value that isn't blank among all the person's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.functions import key
from ourives.jobs.entrypoints import work_folder
from ourives.plans.party_graph import customer_identity_clusters
from ourives.plans.sales import build_sales
from ourives.session import shared_work_dir
from ourives.sources.tables import SourceTables

WALK_IN = "000000000"  # stands for every unknown customer


def persons_of_codes(parties: DataFrame) -> DataFrame:
    """Every party code (``tenant``, ``code``) with the ``person_id`` it belongs to, the person's least code."""
    codes = parties.where(key("iclis") != WALK_IN)
    linked = customer_identity_clusters(codes).select("tenant", F.col("iclis").alias("code"), "cluster_id")
    return codes.select("tenant", key("iclis").alias("code")).distinct().join(linked, ["tenant", "code"], "left").select(
        "tenant", "code", F.coalesce("cluster_id", "code").alias("person_id"))


def customer_master(parties: DataFrame, persons: DataFrame, sales: DataFrame) -> DataFrame:
    """Merge the records of each person in ``persons`` (see ``persons_of_codes``).

    Returns ``tenant``, ``person_id``, ``codes`` (their number), ``Nome``, ``Email``, ``CPF`` and ``Cel``, each from the record changed last
    among those that have it (equal dates: the greatest value), and ``last_date`` and ``net`` of reportable sales
    to any of the codes: NULL and 0 without any.
    """
    fields = {"Nome": F.trim("rclis"), "Email": F.lower(F.trim("emails")), "CPF": F.trim("cpfs"), "Cel": F.trim("faxs")}
    records = parties.select("tenant", key("iclis").alias("code"), "dtalts", *(v.alias(c) for c, v in fields.items()))
    newest = (F.max(F.when(F.col(c) != "", F.struct("dtalts", c)))[c].alias(c) for c in fields)
    merged = records.join(persons, ["tenant", "code"]).groupBy("tenant", "person_id").agg(F.count_distinct("code").alias("codes"), *newest)
    # one row per code before the join: a good customer's sales are summed where they lie
    bought = sales.groupBy("tenant", F.upper("Cod_Cliente").alias("code")).agg(F.max("Data").alias("last_date"), F.sum("Total_Liq").alias("net"))
    bought = bought.join(persons, ["tenant", "code"]).groupBy("tenant", "person_id").agg(F.max("last_date").alias("last_date"), F.sum("net").alias("net"))
    return merged.join(bought, ["tenant", "person_id"], "left").withColumn("net", F.coalesce("net", F.lit(0)).cast("decimal(30,3)"))


def customer_master_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the customers and keep the table that leads from every code to its person."""
    shared_work_dir(spark)
    src, path = SourceTables.from_folder(spark, folder), f"{work_folder(spark, 'persons')}/persons"
    persons_of_codes(src["parties"]).write.parquet(path)
    return customer_master(src["parties"], spark.read.parquet(path), build_sales(src))
