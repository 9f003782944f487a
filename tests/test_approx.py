from collections import defaultdict

from pyspark.sql import functions as F

from ourives.plans.sales import build_sales
from ourives.plans.sales_analytics import approx_distinct_customers, approx_ticket_quantiles
from ourives.sources.tables import SourceTables


def test_distinct_customer_estimates_within_tolerance(spark, data_dir):
    sales = build_sales(SourceTables.from_folder(spark, f"{data_dir}/sf0.1"))
    exact = {(r.tenant, r.Empresa, r.month): r.n for r in sales.groupBy(
        "tenant", "Empresa", F.date_format("Data", "yyyy-MM").alias("month")).agg(
        F.count_distinct("Cod_Cliente").alias("n")).collect()}
    est = {(r.tenant, r.Empresa, r.month): r.customers_est
           for r in approx_distinct_customers(sales).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n < 20:
            assert est[k] == n, (k, n, est[k])
        else:
            assert abs(est[k] - n) <= 0.05 * n, (k, n, est[k])


def test_ticket_quantiles_have_the_right_rank(spark, data_dir):
    sales = build_sales(SourceTables.from_folder(spark, f"{data_dir}/sf0.1"))
    ops = sales.groupBy("tenant", "Empresa", "Operacao", "No_Oper").agg(
        F.sum("Total_Liq").alias("t")).collect()
    totals = defaultdict(list)
    for r in ops:
        totals[(r.tenant, r.Empresa)].append(r.t)
    got = {(r.tenant, r.Empresa): r for r in approx_ticket_quantiles(sales).collect()}
    assert set(got) == set(totals)
    for k, vals in totals.items():
        vals.sort()
        n = len(vals)
        assert got[k].operations == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            # ranks (1-based) at which v sits in the sorted totals
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo <= hi, (k, v)
            target = q * n
            assert lo - tol <= target <= hi + tol, (k, q, target, lo, hi)
