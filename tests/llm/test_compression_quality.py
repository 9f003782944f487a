import random

from pyspark.sql import functions as F

from ourives.llm.compression_quality import score, train
from ourives.llm.queries import document_quality

SCHEMA = "doc_id long, text string, label int, quality int"


def text(rng, good):
    words = ["".join(rng.choice("aeiou") + rng.choice("rstln") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 300))]
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + rng.choice(["!!", "$$", "**"]) for w in words)


def test_scores_tell_unseen_texts_apart(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, i % 4), 7, int(i % 4 > 0)) for i in range(1200)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    docs, seen = df.drop("quality"), F.col("doc_id") < 800
    model = train(docs, df.where(seen).select("doc_id", "quality"), sample=500)
    out = score(docs, model).join(df.select("doc_id", "quality"), "doc_id").where(~seen).collect()
    assert len(out) == 400 and all(0 <= r.score <= 1 for r in out)
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in out) >= 392


def test_words_count_and_not_only_their_shape(spark):
    """Both kinds of text have the same shape and differ in their words alone."""
    rng = random.Random(7)

    def text(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(120)) + "."

    df = spark.createDataFrame([(i, text("aeprst" if i % 2 else "iounlm"), 7, i % 2) for i in range(600)], SCHEMA)
    seen = F.col("doc_id") < 400
    out = score(df, train(df, df.where(seen))).where(~seen).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in out)


def test_held_out_documents_are_told_apart(spark, data_dir):
    """At the settings of the quality query, on labelled documents that the model hasn't seen."""
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.predicted for r in rows if r.quality == k] for k in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.12 * len(bad)


def test_odd_rows(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, i % 2), 7, i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    odd = spark.createDataFrame([(None, None, 1, None), (1, "", 1, 0), (1, "", 1, 0), (2, "x" * 300_000, 1, None)], SCHEMA)
    out = score(odd, train(df, df)).collect()
    assert len(out) == 4 and all(0 <= r.score <= 1 for r in out) and out[0].score == out[1].score
    assert train(df, df.where("quality = 1")) is None
    assert {r.score for r in score(odd, None).collect()} == {0.5}
    assert score(df.limit(0), train(df, df)).count() == 0
