import datetime as dt
from collections import defaultdict

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from ourives.functions import key
from ourives.plans import customer_master, volume
from ourives.plans.reference_sql import reference_sql
from ourives.plans.sales import build_sales
from ourives.sources.tables import SourceTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chosen_products_match_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(volume.forecast_volume_query(spark, folder), duck(folder), reference_sql("forecast_volume"))


def test_files_hold_the_rows_or_the_header_alone(spark, tmp_path):
    rows = [("a", "p;1", dt.date(2024, 1, 1), 3), ("a", "é", dt.date(2024, 1, 2), -1)]
    df = spark.createDataFrame(rows, "tenant string, Cod_Prod string, Data date, Qtd bigint")
    volume.write_volume_files(df, ["a", "b"], str(tmp_path))
    read = lambda t: sorted(line for f in (tmp_path / f"dataset/{t}_volume").glob("part-*") for line in f.read_text("utf-8").splitlines())
    assert [x for x in read("a") if x != "Cod_Prod;Data;Qtd"] == ['"p;1";2024-01-01;3', "é;2024-01-02;-1"]
    assert read("b") == ["Cod_Prod;Data;Qtd"]


def test_backtest_error_and_later_rows(spark, data_dir):
    daily = volume.daily_units(build_sales(SourceTables.from_folder(spark, f"{data_dir}/sf0.1"))).checkpoint()
    out = volume.product_demand_forecast(daily).checkpoint()
    newest = out.where("phase = 'forecast'").agg(F.min("week")).first()[0]
    first = newest - dt.timedelta(weeks=4)
    assert newest.weekday() == 0 and out.groupBy("phase", "tenant", "Cod_Prod", "week").count().where("count > 1").isEmpty()
    assert out.where("forecast < 0 OR isnan(forecast) OR (phase = 'backtest') <> (actual IS NOT NULL)").isEmpty()
    year = daily.where(F.col("Data").between(first - dt.timedelta(weeks=52), first - dt.timedelta(days=1))).groupBy(
        "tenant", "Cod_Prod").agg((F.sum("Qtd") / 52).alias("mean"))
    r = out.where("phase = 'backtest'").join(year, ["tenant", "Cod_Prod"], "left").agg(
        F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)).alias("own"), F.sum(F.pow(F.coalesce("mean", F.lit(0)) - F.col("actual"), 2)).alias("plain")).first()
    print("error beside that of the yearly mean:", r.own / r.plain)
    assert r.own <= 1.1 * r.plain
    # what is sold from the first week on changes no forecast made before it
    more = daily.where(F.col("Data") < first).unionByName(daily.where(F.col("Data") >= first).withColumn("Qtd", F.col("Qtd") * 1000))
    assert sorted(volume.demand_forecast(more, first).collect()) == sorted(volume.demand_forecast(daily, first).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_master_records_match_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    src = SourceTables.from_folder(spark, folder)
    parties = src["parties"].withColumn("code", key("iclis")).where("code <> '000000000'").collect()
    person = {(r.tenant, r.code): r.code for r in parties}
    links = defaultdict(set)
    for r in parties:
        for kind, value in (("e", (r.emails or "").strip(" ").lower()), ("c", (r.cpfs or "").strip(" "))):
            if value:
                links[r.tenant, kind, value].add(r.code)
    changed = True
    while changed:
        changed = False
        for (tenant, *_), codes in links.items():
            least = min(person[tenant, c] for c in codes)
            for c in codes:
                if person[tenant, c] != least:
                    person[tenant, c], changed = least, True
    want = defaultdict(lambda: [set(), {}, None, 0])
    for r in parties:
        own = want[r.tenant, person[r.tenant, r.code]]
        own[0].add(r.code)
        for c, v in (("Nome", r.rclis), ("Email", (r.emails or "").lower()), ("CPF", r.cpfs), ("Cel", r.faxs)):
            v = (v or "").strip(" ")
            if v:
                own[1][c] = max(own[1].get(c, (dt.datetime.min, "")), (r.dtalts or dt.datetime.min, v))
    for r in build_sales(src).select("tenant", F.upper("Cod_Cliente").alias("code"), "Data", "Total_Liq").collect():
        if (r.tenant, r.code) in person:
            own = want[r.tenant, person[r.tenant, r.code]]
            own[2], own[3] = max(own[2] or r.Data, r.Data), own[3] + r.Total_Liq
    out = customer_master.customer_master_query(spark, folder).collect()
    found = {(r.tenant, r.person_id): (r.codes, r.Nome, r.Email, r.CPF, r.Cel, r.last_date, r.net) for r in out}
    assert len(out) == len(found)
    assert found == {k: (len(codes), *(f.get(c, (None, None))[1] for c in ("Nome", "Email", "CPF", "Cel")), last, net)
                     for k, (codes, f, last, net) in want.items()}
