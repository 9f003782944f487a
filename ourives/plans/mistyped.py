"""Customers registered twice in spite of typing errors.

Two texts within one edit of each other have a text in common once a character is left out of either or both. So
every tax and mobile number is looked up under itself and under each of its shortened forms, and only records that meet
there are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ourives.functions import key

NAME_EDITS, NUMBER_EDITS = 2, 1


def mistyped_duplicates(parties: DataFrame) -> DataFrame:
    """Pairs of different party codes whose records are likely the same person.

    Names may differ by two edits; tax numbers or mobile numbers by one. Empty values match nothing. Returns ``tenant``,
    ``code_a`` < ``code_b`` and ``edits``, the least number of edits between their matching records' names. No such pair is missed.
    """
    records = parties.select("tenant", key("iclis").alias("code"), F.upper(F.trim("rclis")).alias("name"),
                             F.trim("cpfs").alias("c"), F.trim("faxs").alias("f")).where("code IS NOT NULL AND name <> ''").distinct()
    forms = None
    for number in ("c", "f"):
        shorter = f"transform(sequence(1, length({number})), i -> concat(left({number}, i - 1), substr({number}, i + 1)))"
        own = records.where(F.col(number) != "").select("tenant", "code", "name", F.lit(number).alias("kind"), F.col(number).alias("number"), F.explode(
            F.array_distinct(F.concat(F.array(number), F.expr(shorter)))).alias("form"))
        forms = own if forms is None else forms.unionByName(own)
    a, b = forms.alias("a"), forms.alias("b")
    edits = F.levenshtein("a.name", "b.name", NAME_EDITS)  # -1 beyond the threshold
    met = a.join(b, ["tenant", "kind", "form"]).where(
        (F.col("a.code") < F.col("b.code")) & (F.abs(F.length("a.name") - F.length("b.name")) <= NAME_EDITS)
        & (F.levenshtein("a.number", "b.number", NUMBER_EDITS) >= 0) & (edits >= 0))
    return met.groupBy("tenant", F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b")).agg(F.min(edits).alias("edits"))
