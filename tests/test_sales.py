import pytest
from compare import assert_same, duck

from ourives.plans.reference_sql import reference_sql
from ourives.plans.sales import sales_query


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_matches_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    df = sales_query(spark, folder)
    assert_same(df, duck(folder), reference_sql("sales"))
