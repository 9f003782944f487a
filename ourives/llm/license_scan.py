"""Find licence texts and notices in documents, also slightly altered ones.

Templates are the texts of common licences, the notices that files usually carry (folder
``licenses``) and short statements such as "licensed under the Apache License, Version 2.0". They and the
documents are sequences of five-word shingles. Overlapping windows of a document are reduced to MinHash
bands; a band that a template's window has too retrieves this template, and only retrieved ones are compared
with the document, exactly.

A window holds 16 shingles and gives 5 bands of one minimum each. Where a copy keeps four fifths of a
template's shingles, a window shares two thirds with its counterpart and meets it with a chance of
1 - (1/3)**5 = 0.996. Statements are shorter than a window: each of their shingles is one of its own.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ourives.llm.storage import materialize

WORDS = 5
BROADCAST_ROWS = 1_000_000  # most ids sent to all executors; more are joined by a shuffle
BLOCK = 8  # shingles; a window is two neighbouring blocks
# One random order of all shingles for each band: they are compared after an exclusive or with it.
ORDERS = (0x2545F4914F6CDD1D, -0x61C8864680B583EB, 0x5851F42D4C957F2D, -0x3C6EF372FE94F82B, 0x14057B7EF767814F)

_GNU = ("gnu {} version {}", "gnu {} v{}", "{} version {}")
# What statements call the licences that have no version in their name.
_NAMES = {
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "BSL-1.0": ["boost software license"],
    "CC0-1.0": ["creative commons zero", "creative commons cc0", "cc0 1 0"],
    "ISC": ["isc license"],
    "MIT": ["mit license", "expat license"],
}
_OPENINGS = [f"{verb} under" for verb in ("licensed", "released", "distributed", "available", "published", "provided", "shared")] + ["terms of"]
DENIALS = ("not", "never", "no", "nor", "neither", "without", "isn", "aren", "wasn", "cannot")


def statements() -> list[tuple[str, str]]:
    """Licences with the short statements that name them."""
    names = {license: list(own) for license, own in _NAMES.items()}
    for license, full, short, versions in (("GPL", "general public license", "gpl", ("2", "3")), ("LGPL", "lesser general public license", "lgpl", ("2 1", "3")),
                                           ("AGPL", "affero general public license", "agpl", ("3",))):
        for v in versions:
            names[f"{license}-{v.replace(' ', '.') if ' ' in v else v + '.0'}"] = [form.format(name, v) for name in (full, short) for form in _GNU]
    for license, name, v in (("Apache-2.0", "apache license", "2 0"), ("MPL-1.1", "mozilla public license", "1 1"), ("MPL-2.0", "mozilla public license", "2 0")):
        names[license] = [f"{name} version {v}", f"{name} {v}", f"{name} v{v}"]
    for kind in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND"):
        long = kind.replace("-NC", " noncommercial").replace("-SA", " sharealike").replace("-ND", " noderivatives")
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-BY{kind}-{v}"] = [f"{start} {v}" for start in (f"cc by{kind}", f"creative commons by{kind}", f"creative commons attribution{long}")]
    return [(license, f"{opening} {the}{name}") for license, own in names.items() for name in own for opening in _OPENINGS for the in ("", "the ", "a ")]


def templates() -> list[tuple[str, str]]:
    """Licences with their texts and usual notices."""
    files = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    return [(f.name.removesuffix(".txt").removesuffix(".notice"), f.read_text(encoding="utf-8")) for f in files]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingled(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``words`` and ``shingles``, one from each word on that four others follow."""
    split = docs.select(*columns, _words(F.col("text")).alias("words"))
    following = ", ".join(f"words[i + {k}]" for k in range(1, WORDS))
    return split.select("*", F.expr(
        f"CASE WHEN size(words) < {WORDS} THEN CAST(array() AS array<bigint>) "
        f"ELSE transform(slice(words, 1, size(words) - {WORDS - 1}), (w, i) -> xxhash64(w, {following})) END").alias("shingles"))


def _least(start: str, size: int, order: int) -> str:
    """The least of ``size`` shingles from ``start`` on, in one of the orders."""
    return f"least({', '.join(f'get(shingles, {start} + {k}) ^ {order}L' for k in range(size))})"


def _bands(shingled: DataFrame) -> DataFrame:
    """All bands of each row's windows, with the single shingles for statements."""
    blocks = f"sequence(0, greatest(size(shingles) - 1, 0) DIV {BLOCK})"
    least = shingled.select("row", "shingles", *(
        F.expr(f"transform({blocks}, b -> {_least(f'{BLOCK} * b', BLOCK, o)})").alias(f"least{k}") for k, o in enumerate(ORDERS)))
    windows = [F.expr(f"zip_with(least{k}, slice(least{k}, 2, size(least{k})), (a, b) -> least(a, b))") for k in range(len(ORDERS))]
    return least.select("row", F.explode(F.concat("shingles", *windows)).alias("band"))


def _index(known: DataFrame) -> DataFrame:
    """The bands of every window of every template: ``band`` and ``template``."""
    starts = known.where("NOT stated").select("template", "shingles", F.expr(f"sequence(0, greatest(size(shingles) - {2 * BLOCK}, 0))").alias("starts"))
    bands = F.flatten(F.array(*(F.expr(f"transform(starts, i -> {_least('i', 2 * BLOCK, o)})") for o in ORDERS)))
    single = known.where("stated").select("template", F.explode("shingles").alias("band"))
    return starts.select("template", F.explode(bands).alias("band")).unionByName(single).where("band IS NOT NULL").distinct()


def scan(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = 0.8) -> DataFrame:
    """Report the licences whose texts, notices or statements documents (``doc_id``, ``text``) hold.

    With ``notices``, only these texts are looked for, by their names.

    Returns one row per document and licence found: ``doc_id``, ``license``, ``first_word`` (the first word in common),
    ``containment`` (the share of the template's shingles in the best window as long as it, with room for
    added words; at least the one asked for) and ``stated``: the licence is only named, in a short statement.
    Statements count if whole and if none of the three words before is a denial. Of licences that share most of a
    passage, the one that has more of it is reported.

    Case and punctuation don't matter. Null and empty texts hold none. Rows with the same ``doc_id`` and text
    are reported once; rows without ``doc_id`` are reported like others. Templates need at least five words.
    """
    spark = docs.sparkSession
    texts = [(*t, False) for t in (templates() if notices is None else notices.items())] + [(*t, True) for t in statements() if notices is None]
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "template int, license string, text string, stated boolean")
    known = materialize(_shingled(known, "template", "license", "stated").drop("words").coalesce(1))

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = materialize(_bands(_shingled(rows, "row")).join(F.broadcast(materialize(_index(known))), "band").select("row", "template").distinct())
    ids = materialize(found.select("row").distinct())
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    likely = materialize(_shingled(rows.join(ids, "row", "left_semi").distinct(), "row", "doc_id"))

    sizes = known.select("template", "license", "stated", F.size(F.array_distinct("shingles")).alias("size"), F.size("shingles").alias("length"),
                         F.explode(F.array_distinct("shingles")).alias("shingle")).withColumn("step", F.greatest(F.lit(1), F.expr("length DIV 4")))
    hits = likely.select("row", "doc_id", F.posexplode("shingles").alias("at", "shingle")).join(F.broadcast(sizes), "shingle").join(found, ["row", "template"])
    windows = hits.withColumn("window", F.explode(F.expr("sequence(greatest(0, (at - length) DIV step - 1), at DIV step)"))).groupBy(
        "row", "doc_id", "template", "license", "stated", "size", "window").agg(F.count_distinct("shingle").alias("matched"), F.collect_set("at").alias("at"))
    enough = windows.withColumn("share", F.col("matched") / F.col("size")).where(F.col("share") >= F.when(F.col("stated"), 1.0).otherwise(containment))
    denied = F.expr(f"exists(slice(words, greatest(first - 2, 1), least(first, 3)), w -> w IN {DENIALS})")
    enough = enough.withColumn("first", F.array_min("at")).join(likely.select("row", "words"), "row").where(~(F.col("stated") & denied))
    best = enough.groupBy("row", "doc_id", "license", "template").agg(
        F.max_by(F.struct("license", "stated", "matched", "share", "first", "at"), F.struct("share", -F.col("window"))).alias("best"))
    better = "(d.matched > c.matched OR d.matched = c.matched AND d.share > c.share)"
    told = best.groupBy("row", "doc_id").agg(F.collect_list("best").alias("all")).select("doc_id", "row", F.explode(F.expr(
        f"filter(all, c -> NOT exists(all, d -> d.license <> c.license AND {better} AND 2 * size(array_intersect(c.at, d.at)) > size(c.at)))")).alias("w"))
    return told.groupBy("row", "doc_id", "w.license").agg(F.max(F.struct(~F.col("w.stated"), "w.share", -F.col("w.first"), "w.stated")).alias("w")).select(
        "doc_id", "license", (-F.col("w.col3")).alias("first_word"), F.col("w.share").alias("containment"), "w.stated")
