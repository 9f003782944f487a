import pytest
from compare import assert_same, duck

from ourives.plans import demand
from ourives.plans.reference_sql import reference_sql

CASES = {"weekly_product_demand": demand.weekly_product_demand_query,
         "stock_turnover": demand.stock_turnover_query}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(CASES[name](spark, folder), duck(folder), reference_sql(name))
