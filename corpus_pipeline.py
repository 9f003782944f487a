"""From raw documents to packed training sequences, stage by stage.

Every stage gets what the one before it kept, written to the folder that all executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.llm import compression_quality, host_rules, jaccard_join, mixing, packing, queries
from ourives.llm.storage import materialize
from ourives.llm.tokens import default_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = compression_quality.score(docs, queries.quality_model(spark, sf_dir, docs))
    return scored.where(F.col("score") >= queries.GOOD_FROM).drop("score")


def rule_abiding_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of hosts that mostly do."""
    return host_rules.judge_by_host(docs, with_row=True).where("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return jaccard_join.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    mixed = mixing.take(docs, mixing.mix(docs, queries.rotating_weights))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into training sequences."""
    return packing.pack(docs, default_folder())


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", rule_abiding_documents),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
