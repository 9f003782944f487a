"""Reusable DataFrame operators the datasets are composed of."""

from ourives.operators.lookups import (
    code_list, key_join, reportable_lines, has_match, used_rows,
)
from ourives.operators.latest import latest_per_key, latest_single
from ourives.operators.dedup import dedup_by_key

__all__ = [
    "code_list", "key_join", "reportable_lines", "has_match", "used_rows",
    "latest_per_key", "latest_single", "dedup_by_key",
]
