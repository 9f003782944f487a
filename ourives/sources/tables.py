"""Readers for the ERP source tables.

Tables come from Parquet (one dataset per table, every row tagged with
``tenant``) or from a database over JDBC. Either way each table is projected
onto its declared schema, so a dataset sees the same names and types whatever
the source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.sources.schemas import SOURCE_SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project a raw table onto its declared schema (names and types).

    A missing column is an error; casts follow ANSI rules,
    so a value that doesn't fit fails the read instead of silently changing.
    """
    schema = SOURCE_SCHEMAS[table]
    have = {c.lower(): c for c in df.columns}
    lacking = [n for n in schema.fieldNames() if n.lower() not in have]
    if lacking:
        raise ValueError(f"source table {table} lacks column(s) {', '.join(lacking)}")
    cols = []
    for f in schema.fields:
        src = have[f.name.lower()]
        if df.schema[src].dataType == f.dataType:
            # an alias for every column makes Spark's plan of a filter on all of them explode
            cols.append(F.col(src) if src == f.name else F.col(src).alias(f.name))
        else:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``{folder}/{table}.parquet`` with its declared schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), table)


class SourceTables:
    """The source tables of one build, loaded lazily and at most once.

    ``loader(name)`` returns the raw DataFrame of a table; it is conformed to
    the declared schema here.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame],
                 missing: Mapping[str, set[str]] | None = None):
        self.spark = spark
        self._loader = loader
        self._raw: dict[str, DataFrame] = {}
        # tenant -> tables that tenant's source lacks (e.g. from a catalog check
        # of per-tenant databases); tables that cannot be read at all are
        # missing for every tenant
        self.missing: dict[str, set[str]] = {k: set(v) for k, v in (missing or {}).items()}

    def readable(self, name: str) -> bool:
        """Whether the table exists. Any other trouble in reading it is an error of its own."""
        try:
            self.raw(name).schema
            return True
        except LookupError:
            return False
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    def missing_for(self, tenant: str, tables) -> list[str]:
        """Tables among ``tables`` that the tenant's source lacks."""
        return [t for t in tables if not self.readable(t) or t in self.missing.get(tenant, set())]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> SourceTables:
        base = folder.rstrip("/")
        out = cls(spark, lambda t: spark.read.parquet(f"{base}/{t}.parquet"))
        out.folder = base
        return out

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> SourceTables:
        return cls(spark, lambda t: frames[t])

    def raw(self, name: str) -> DataFrame:
        """The table as its source has it."""
        if name not in self._raw:
            self._raw[name] = self._loader(name)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        return conform(self.raw(name), name)

    __getitem__ = table

    def _derived(self, loader: Callable[[str], DataFrame]) -> SourceTables:
        other = SourceTables(self.spark, loader)
        other.missing = self.missing  # one record: loading a table may add to it
        return other

    def with_override(self, name: str, df: DataFrame) -> SourceTables:
        """A copy where one table is replaced, e.g. by a stream or a batch."""
        return self._derived(lambda t: df if t == name else self.raw(t))

    def for_tenants(self, tenants: list[str]) -> SourceTables:
        """A view restricted to some tenants (pushed down to the scans)."""
        return self._derived(lambda t: self.raw(t).where(F.col("tenant").isin(list(tenants))))
