import pytest
from compare import assert_same, duck

from ourives.plans import dated_margin, retention, returns
from ourives.plans.reference_sql import reference_sql
from ourives.sources.schemas import SOURCE_TABLES

CASES = {"returns_traced_to_sales": returns.returns_traced_to_sales_query,
         "return_rate_by_product": returns.return_rate_by_product_query,
         "seller_commission_base": returns.seller_commission_base_query,
         "customer_retention_cohorts": retention.customer_retention_cohorts_query,
         "margin_at_dated_rates": dated_margin.margin_at_dated_rates_query}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(CASES[name](spark, folder), duck(folder, (*SOURCE_TABLES, "return_links")), reference_sql(name))
