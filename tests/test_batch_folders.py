import pytest
from rows import GROUPS, T, line, tables

from ourives.streaming import sales_table
from ourives.streaming.batch_folders import put_batch, read_batches

SCHEMA = "k string, n long"


def test_batches_count_once_for_each_stream(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = lambda *r: spark.createDataFrame(r, SCHEMA)
    schema = rows(("a", 1)).schema
    assert read_batches(spark, table, schema).count() == 0
    assert put_batch(rows(("a", 1), ("b", 2)), table, "first", 0)
    assert put_batch(rows(("b", 3)), table, "second", 0)
    assert not put_batch(rows(("b", 3)), table, "second", 0)
    assert put_batch(rows(("b", 4)), table, "first", 1)
    assert sorted(r.n for r in read_batches(spark, table, schema).collect()) == [1, 2, 3, 4]


def test_a_batch_cut_short_counts_only_once_it_is_repeated(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    put_batch(rows, table, "s", 0)
    with pytest.raises(Exception, match="stopped"):
        put_batch(rows.selectExpr("k", "raise_error('stopped') AS n"), table, "s", 1)
    assert read_batches(spark, table, rows.schema).count() == 1
    assert put_batch(rows, table, "s", 1)
    assert read_batches(spark, table, rows.schema).count() == 2


def test_a_larger_sales_table_is_added_up_by_more_tasks(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "sales")
    lines = [line(numes=n, datas=T(f"2024-01-02 09:00:{n:02}")) for n in range(40)]
    src = tables(spark, movement_lines=lines, major_groups=GROUPS)  # made up for the test
    for batch in range(2):
        sales_table.merge_lines(src, table, src["movement_lines"], "s", batch)
    monkeypatch.setattr(sales_table, "TASK_BYTES", 500, raising=False)
    found = sales_table.read_sales_table(spark, table, src)
    assert found.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r.No_Oper, r.Qtd) for r in found.collect()) == [(n, 2) for n in range(40)]
