"""Numeric expressions: truncation, decimal rounding and currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ourives.functions.text import ColumnOrName, _col


def to_integer(c: ColumnOrName, kind: str = "int") -> Column:
    """Truncate toward zero to ``int`` or ``bigint``; overflow fails in ANSI mode."""
    return _col(c).cast(kind)


def to_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Round half away from zero to ``decimal(precision, scale)``."""
    return _col(c).cast(DecimalType(precision, scale))
