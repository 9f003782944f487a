"""One row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: list[Column], prefer: str, carry: list[str]) -> DataFrame:
    """Keep, per key, the row with the largest ``prefer`` value (NULLs last).

    Equal to ``row_number() over (partition by keys order by prefer desc
    nulls last) = 1`` with the carried columns as tie-breakers, but written as
    an aggregate with ``max_by``: partial aggregation runs before the shuffle,
    so a key repeated millions of times never lands in one task whole.

    Returns the key columns (with their aliases) and a struct column ``_row``
    holding ``prefer`` and the carried columns of the chosen row.
    """
    order = F.struct(F.col(prefer).isNotNull(), F.col(prefer), *[F.col(c) for c in carry])
    row = F.struct(F.col(prefer).alias(prefer), *[F.col(c).alias(c) for c in carry if c != prefer])
    return df.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
