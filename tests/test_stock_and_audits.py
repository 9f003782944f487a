import pytest
from pyspark.sql import functions as F

from ourives.plans import catalog, transfers


def test_first_giver_serves_first_taker_until_one_is_done(spark):
    rows = [("t", "p", "A", 5), ("t", "p", "B", 7), ("t", "p", "C", -6), ("t", "p", "D", -6), ("t", "p", "E", 0), ("t", "p", "F", -3),
            ("t", "q", "A", 2), ("u", "q", "B", -2)]
    balances = spark.createDataFrame(rows, "tenant string, product string, store string, balance int").withColumn("balance", F.expr("CAST(balance AS decimal(22,3))"))
    found = {(r.Cod_Prod, r.from_store, r.to_store): int(r.quantity) for r in transfers.store_transfers(balances).collect()}
    assert found == {("p", "B", "C"): 6, ("p", "B", "D"): 1, ("p", "A", "D"): 5}
