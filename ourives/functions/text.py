"""Text expressions for blank-padded ERP codes and names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Drop trailing blanks only; leading blanks, tabs and inner blanks stay."""
    return F.rtrim(_col(c))


def key(c: ColumnOrName) -> Column:
    """Comparison form of a code: trailing blanks and case do not matter.

    ``'AB'``, ``'AB  '`` and ``'ab'`` give the same key; ``' AB'`` does not.
    """
    return F.upper(F.rtrim(_col(c)))


def number_to_text(c: ColumnOrName) -> Column:
    """A number as text. Decimals keep their scale (``12.50``)."""
    return _col(c).cast("string")


def normalize_email(c: ColumnOrName) -> Column:
    """E-mail without trailing blanks, lower-cased."""
    return F.lower(F.rtrim(_col(c)))


def strip_marker(c: ColumnOrName, markers: list[str]) -> Column:
    """Remove every occurrence of the first marker present (case-insensitive).

    The text is right-trimmed first; markers are matched literally.
    """
    text = F.rtrim(_col(c))
    out = text
    for m in reversed(markers):
        pattern = "(?iu)" + re.escape(m)
        out = F.when(text.rlike(pattern), F.regexp_replace(text, pattern, "")).otherwise(out)
    return out


def concat_id(code: ColumnOrName, day: ColumnOrName) -> Column:
    """``code-yyyy-MM-dd`` with a NULL code taken as empty text."""
    return F.concat_ws("", F.rtrim(_col(code)), F.lit("-"),
                       F.date_format(_col(day), "yyyy-MM-dd"))


def flag_label(c: ColumnOrName, value, yes: str, no: str) -> Column:
    """``yes`` when ``c`` equals ``value``; ``no`` otherwise, NULL included."""
    return F.when(_col(c) == F.lit(value), F.lit(yes)).otherwise(F.lit(no))
