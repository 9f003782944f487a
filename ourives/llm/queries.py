"""The operators applied to a folder of tables.

``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``)
``embeddings`` (``vec_id``, ``embedding``) and ``conversations`` (``conv_id``, ``turn``, ``role``,
``text``) are Parquet tables of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.llm import backoff_scores, compression_quality, host_rules, jaccard_join, license_scan
from ourives.llm import line_dedup, maxscore, middle_fill, mixing, packing, perspectives
from ourives.llm.tokens import default_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1024-token training sequences that mirror the corpus."""
    return packing.pack(_table(spark, folder, "documents"), default_folder())


def rotating_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2 and 3 in turn."""
    return [1.0 + i % 3 for i in range(len(sources))]


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix with rotating source weights."""
    return mixing.mix(_table(spark, folder, "documents"), rotating_weights)


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document, with its source as host."""
    return host_rules.judge_by_host(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: runs of 4 words, 85 percent in common."""
    return jaccard_join.link(_table(spark, folder, "documents"), words=4, percent=85)


HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"
GOOD_FROM = 0.3  # least score of a good document


def quality_model(spark: SparkSession, folder: str, docs: DataFrame):
    """A quality model from the labelled documents, without the fifth held out for tests."""
    return compression_quality.train(docs, _table(spark, folder, "labels").where(f"NOT {HELD_OUT}"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it counts as good."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = compression_quality.score(docs, quality_model(spark, folder, docs))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth one, in 1/256 steps."""
    sound = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    vectors = _table(spark, folder, "embeddings").where(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return maxscore.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How expected every document's words are, judged by all other documents."""
    return backoff_scores.score(_table(spark, folder, "documents"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered for each of its speakers."""
    return perspectives.render_perspectives(_table(spark, folder, "conversations"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return license_scan.scan(_table(spark, folder, "documents"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the output and of the text restored from it."""
    found = middle_fill.rearrange(_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(middle_fill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and a digest of the rest."""
    found = line_dedup.drop_common_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
