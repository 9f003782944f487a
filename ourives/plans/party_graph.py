"""Graph analyses over parties: account hierarchy roots and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.functions import key
from ourives.operators.graph import connected_components, walk_to_roots
from ourives.session import shared_work_dir
from ourives.sources.tables import SourceTables


def account_hierarchy_roots(parties: DataFrame) -> DataFrame:
    """Every party's top-level parent account, following parent links to the
    end. Parties with equal codes act as one node (their greatest parent
    code is its parent)."""
    nodes = (parties.where(key("iclis").isNotNull())
             .groupBy("tenant", key("iclis").alias("v"))
             .agg(F.max(key("contaprinc")).alias("p"), F.max(F.rtrim("rclis")).alias("_name")))
    walked = walk_to_roots(nodes.select("tenant", "v", "p"), ["tenant"])
    names = nodes.select("tenant", F.col("v").alias("root"), F.col("_name").alias("root_name"))
    return (walked.join(names, ["tenant", "root"], "left")
            .select("tenant", F.col("v").alias("iclis"), "root", "root_name",
                    F.col("depth").cast("int").alias("depth")))


def customer_identity_clusters(parties: DataFrame) -> DataFrame:
    """Party codes linked transitively by a shared e-mail (trimmed, lower
    case) or tax number (trimmed), in clusters of two or more codes."""
    code = key("iclis")
    email = F.lower(F.trim("emails"))
    cpf = F.trim("cpfs")
    links = (parties.where(code.isNotNull()).select(
        "tenant", code.alias("v"),
        F.array(F.when(email != "", F.concat(F.lit("e:"), email)),
                F.when(cpf != "", F.concat(F.lit("c:"), cpf))).alias("_vals"))
        .select("tenant", "v", F.explode("_vals").alias("a"))
        .where(F.col("a").isNotNull()))
    labels = connected_components(links, ["tenant"])
    sizes = labels.groupBy("tenant", "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.where(F.col("cluster_size") >= 2), ["tenant", "label"])
            .select("tenant", F.col("v").alias("iclis"), F.col("label").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


def account_hierarchy_roots_query(spark: SparkSession, folder: str) -> DataFrame:
    shared_work_dir(spark)
    return account_hierarchy_roots(SourceTables.from_folder(spark, folder)["parties"])


def customer_identity_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    shared_work_dir(spark)
    return customer_identity_clusters(SourceTables.from_folder(spark, folder)["parties"])
