"""Tenant-scoped lookups on ERP codes.

Every lookup matches within a tenant on :func:`ourives.functions.key` of the
codes, so trailing blanks and case do not matter. No lookup assumes a unique
code: a repeated code multiplies the fact rows, as the source database does.

Lookup sides are plain DataFrames; Spark picks the strategy. The fixed code
tables are far below ``spark.sql.autoBroadcastJoinThreshold`` and are
broadcast from their scan statistics; growing ones (operation headers,
parties) go through a sort-merge join that adaptive execution can still turn
into a broadcast, or split when one code is hot.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ourives.functions import key

_ids = itertools.count()


def code_list(code_lists: DataFrame, name: str) -> DataFrame:
    """Rows of one code list: tenant, code, descr, flag."""
    return code_lists.where(F.col("list_name") == name).select("tenant", "code", "descr", "flag")


def key_join(fact: DataFrame, fact_code: Column | str, dim: DataFrame, dim_code: Column | str,
             columns: dict[str, str], how: str = "left", prefix: str = "_k") -> DataFrame:
    """Join ``dim`` to ``fact`` on tenant and the keys of two codes.

    ``columns`` maps dim column -> output name. Returns the fact columns plus
    the renamed dim columns; the helper key column is dropped.
    """
    k = f"{prefix}{next(_ids)}"
    fcode = F.col(fact_code) if isinstance(fact_code, str) else fact_code
    dcode = F.col(dim_code) if isinstance(dim_code, str) else dim_code
    left = fact.withColumn(k, key(fcode))
    right = dim.select("tenant", key(dcode).alias(k),
                       *[F.col(src).alias(out) for src, out in columns.items()])
    right = right.where(F.col(k).isNotNull())
    return left.join(right, ["tenant", k], how).drop(k)


def reportable_groups(major_groups: DataFrame) -> DataFrame:
    """Major groups that are reported: relgers <> 2 (a NULL relgers is not)."""
    return major_groups.where(F.col("relgers") != 2)


def reportable_lines(lines: DataFrame, major_groups: DataFrame,
                     columns: dict[str, str] | None = None) -> DataFrame:
    """Lines whose ggrus matches a reported major group, one row per match."""
    return key_join(lines, "ggrus", reportable_groups(major_groups), "codigos",
                    columns or {}, how="inner")


def has_match(df: DataFrame, code: Column | str, dim: DataFrame, dim_code: Column | str,
              how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose code has (semi) or lacks (anti) a match in ``dim``."""
    k = f"_km{next(_ids)}"
    ccol = F.col(code) if isinstance(code, str) else code
    dcol = F.col(dim_code) if isinstance(dim_code, str) else dim_code
    left = df.withColumn(k, key(ccol))
    right = dim.select("tenant", key(dcol).alias(k)).where(F.col(k).isNotNull())
    return left.join(right, ["tenant", k], how).drop(k)


def used_rows(dim: DataFrame, dim_code: Column | str, fact: DataFrame,
              fact_code: Column | str) -> DataFrame:
    """Rows of ``dim`` whose code occurs in ``fact`` (compared as keys).

    Reducing a large lookup (e.g. all parties) to the codes a fact actually
    uses (e.g. its sellers) costs one scan of a single fact column with a
    partial distinct; the reduced side is then small enough for adaptive
    execution to broadcast, which saves a shuffle of the whole fact.
    """
    k = f"_ku{next(_ids)}"
    fcol = F.col(fact_code) if isinstance(fact_code, str) else fact_code
    dcol = F.col(dim_code) if isinstance(dim_code, str) else dim_code
    used = fact.select("tenant", key(fcol).alias(k)).where(F.col(k).isNotNull()).distinct()
    return dim.withColumn(k, key(dcol)).join(used, ["tenant", k], "left_semi").drop(k)
