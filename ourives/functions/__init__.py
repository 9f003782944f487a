"""Column expressions shared by the datasets.

ERP codes are CHAR-style text: the source compares them ignoring trailing
blanks and case, while Spark compares strings exactly. Every join and lookup
therefore goes through :func:`key`, and every text output through
:func:`trim_text`.
"""

from ourives.functions.text import (
    key, trim_text, number_to_text, normalize_email, strip_marker, concat_id,
    flag_label,
)
from ourives.functions.dates import to_date, calendar_years, month_label
from ourives.functions.numeric import to_integer, to_decimal

__all__ = [
    "key", "trim_text", "number_to_text", "normalize_email", "strip_marker",
    "concat_id", "flag_label", "to_date", "calendar_years",
    "month_label", "to_integer", "to_decimal",
]
