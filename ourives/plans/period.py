"""Sales rows for chosen tenants and an inclusive date range.

The tenants and dates are bound to the statement as named parameters, never
spliced into its text, so a value holding quotes or SQL is plain data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.plans.sales import build_sales
from ourives.sources.tables import SourceTables

PERIOD_SQL = """
SELECT * FROM IDENTIFIER(:view)
WHERE tenant IN ({tenants}) AND IDENTIFIER(:day) >= :date_from
  AND IDENTIFIER(:day) < date_add(:date_to, 1)
"""


def _date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def sales_for_period(spark: SparkSession, sales: DataFrame, tenants: list[str],
                     date_from: dt.date | str, date_to: dt.date | str,
                     day: str = "Data") -> DataFrame:
    """The rows of ``sales`` whose ``day`` is in the period. Movement lines can be narrowed the
    same way by their ``datas``, before the sales are built from them."""
    if not tenants:
        return sales.where(F.lit(False))
    view = f"sales_period_{uuid.uuid4().hex[:12]}"
    sales.createOrReplaceTempView(view)
    values = {f"tenant{i}": str(t) for i, t in enumerate(tenants)}
    return spark.sql(PERIOD_SQL.format(tenants=", ".join(f":{n}" for n in values)), args={
        "view": view, "day": day, "date_from": _date(date_from), "date_to": _date(date_to), **values})


# The ready-made run reports the 2024 calendar year for every tenant.
DEFAULT_PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def sales_for_period_query(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables.from_folder(spark, folder)
    tenants = sorted(r[0] for r in src["movement_lines"].select("tenant").distinct().collect()
                     if r[0] is not None)
    lines = sales_for_period(spark, src["movement_lines"], tenants, *DEFAULT_PERIOD, day="datas")
    return build_sales(src, lines=lines)
