"""Reading the ERP's own databases over JDBC.

Each tenant has its own database holding the ERP tables under their ERP
names; the small code tables are separate tables there. The reader maps them
to this package's table names, adds the ``tenant`` column and unions the
tenants, so the datasets run unchanged on top.

Large tables are read in parallel by ranges of a whole-number column. The ranges follow the
column's own distribution, which the database counts, so tasks get similar shares however
unevenly the keys lie; rows without a key have a range of their own. Filters and column pruning are pushed to
the database by Spark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.sources.tables import SourceTables, conform

# ERP table name of each source table.
ERP_TABLES = {
    "movement_lines": "sljgdmi",
    "operations": "sljeest",
    "parties": "sljcli",
    "products": "sljpro",
    "stock_balances": "sljest",
    "stock_policies": "sljpremp",
    "seller_target_rows": "sljremvd",
    "store_target_rows": "sljremvc",
    "fx_quotes": "sljcot",
    "stores": "sljemp",
    "major_groups": "sljggrp",
}

# The ERP's code tables that make up code_lists:
# list name -> (ERP table, code column, description column, flag column or None).
ERP_CODE_TABLES = {
    "sales_event": ("sljevent", "codevents", "desevents", None),
    "stock_group": ("sljgccr", "codigos", "descrs", "tipoinvs"),
    "color": ("sljcor", "cods", "descs", None),
    "product_group": ("sljgru", "cgrus", "dgrus", None),
    "subgroup": ("sljsgru", "cgrucods", "descricaos", None),
    "collection": ("sljcol", "colecoes", "descs", None),
    "sublevel": ("sljscol", "codigos", "descs", None),
    "purpose": ("sljcfinp", "cods", "descs", None),
}


# How databases say that a table doesn't exist (SQLSTATE): standard, PostgreSQL, SQL Server, Derby.
NO_SUCH_TABLE = {"42S02", "42P01", "S0002", "42X05"}
CELLS = 256  # equal steps into which a range of keys is counted at a time


def is_missing_table(error: Exception) -> bool:
    """Whether the database refused a statement only because a table doesn't exist."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if hasattr(cause, "getSQLState") and "SQL" in cause.getClass().getName():
            return cause.getSQLState() in NO_SUCH_TABLE
        cause = cause.getCause()
    return False


def _counted(spark, url, table, column, low, high, props) -> list[tuple[int, int, int]]:
    """(first key, last key, rows) of at most ``CELLS`` equal steps from ``low`` to ``high``, without empty ones."""
    step = (high - low) // CELLS + 1
    query = (f"(SELECT cell, COUNT(*) AS n FROM (SELECT ({column} - {low}) / {step} AS cell FROM {table} t "
             f"WHERE {column} BETWEEN {low} AND {high}) c GROUP BY cell) counted")
    return sorted((low + int(cell) * step, min(high, low + (int(cell) + 1) * step - 1), int(n))
                  for cell, n in spark.read.jdbc(url, query, properties=props).collect())


def key_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
               properties: Mapping[str, str] | None = None) -> list[str]:
    """Conditions that split ``table`` into at most about ``num_partitions`` + 1 parts of similar size.

    They are disjoint and cover every row, also those with a NULL key or with keys added
    meanwhile. Steps that hold too many rows are counted again in finer ones, down to single keys.
    """
    props = dict(properties or {})
    low, high, rows = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS n FROM {table} t) ends", properties=props).first()
    if not rows:
        return ["1 = 1"]
    share, bounds, filled = -(-int(rows) // num_partitions), [], 0
    todo = [(int(low), int(high), int(rows))]
    while todo:
        first, last, n = todo.pop(0)
        if n > share and last > first:
            todo = _counted(spark, url, table, column, first, last, props) + todo
            continue
        if filled and filled + n > share:
            bounds.append(first)
            filled = 0
        filled += n
    parts = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    ends = [f"{column} < {bounds[0]}", *parts, f"{column} >= {bounds[-1]}"] if bounds else [f"{column} IS NOT NULL"]
    return [*ends, f"{column} IS NULL"]


def jdbc_scan(spark: SparkSession, url: str, table: str,
              properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read one table (or a parenthesised query) from a database.

    With ``partition_column``, a whole-number column as the database spells it, about
    ``num_partitions`` tasks read a range of its keys each."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, predicates=key_ranges(spark, url, table, partition_column, num_partitions, props),
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def _erp_code_lists(spark, url, props) -> tuple[DataFrame | None, list[str]]:
    """All code tables that the database has as one, and the lists whose table it lacks."""
    out, absent = None, []
    for name, (table, code, descr, flag) in ERP_CODE_TABLES.items():
        try:
            df = jdbc_scan(spark, url, table, props)
        except Exception as e:
            if not is_missing_table(e):
                raise
            absent.append(name)
            continue
        cols = {c.lower(): c for c in df.columns}
        part = df.select(F.lit(name).alias("list_name"), F.col(cols[code]).alias("code"), F.col(cols[descr]).alias("descr"),
                         (F.col(cols[flag]) if flag else F.lit(None)).cast("int").alias("flag"))
        out = part if out is None else out.unionByName(part)
    return out, absent


def tenant_databases(spark: SparkSession, urls: Mapping[str, str],
                     properties: Mapping[str, str] | None = None,
                     partitioning: Mapping[str, dict] | None = None) -> SourceTables:
    """Source tables read from one database per tenant (tenant -> JDBC URL).

    ``partitioning`` maps a source table to ``jdbc_scan`` range options. A
    table that a tenant's database lacks is recorded in ``missing`` so only
    the datasets reading it fail for that tenant; an absent code table is recorded as
    ``code_lists.{list}`` and leaves its descriptions empty. Every other error of a database, such as a
    refused login, is passed on.
    """
    props = dict(properties or {})
    missing: dict[str, set[str]] = {}

    def per_tenant(table: str, tenant: str, url: str) -> DataFrame | None:
        try:
            if table == "code_lists":
                df, absent = _erp_code_lists(spark, url, props)
                missing.setdefault(tenant, set()).update(f"{table}.{name}" for name in absent)
                if df is None:
                    raise LookupError(table)
            else:
                df = jdbc_scan(spark, url, ERP_TABLES[table], props,
                               **(dict(partitioning or {}).get(table, {})))
            df.schema  # resolve now, so a missing table is known before planning
        except Exception as e:
            if not isinstance(e, LookupError) and not is_missing_table(e):
                raise
            missing.setdefault(tenant, set()).add(table)
            return None
        return conform(df.withColumn("tenant", F.lit(tenant)), table)

    def load(table: str) -> DataFrame:
        frames = [f for t, u in urls.items() if (f := per_tenant(table, t, u)) is not None]
        if not frames:
            raise LookupError(f"no tenant database has table {table}")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    src = SourceTables(spark, load, missing)
    src.missing = missing
    return src
