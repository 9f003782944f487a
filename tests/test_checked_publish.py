from test_publishing import put

from ourives.jobs.build import default_run_log
from ourives.jobs.checked_publish import publish_after_checks
from ourives.jobs.publish import tree_path
from ourives.sources.snapshots import read_tenant_snapshot


def test_only_datasets_without_an_emptied_column_are_published(spark, tmp_path):
    base, dest = str(tmp_path / "snapshots"), str(tmp_path / "copies")
    schema = "code string, mail string, spare string"
    for tenant in "abcd":
        put(spark, base, tenant, [("1", "x@y", None), ("2", None, None)], schema)
    first = publish_after_checks(spark, base, dest, "x").collect()
    assert len(first) == 12 and {(r.status, r.emptied, r.rows_before) for r in first} == {("published", False, None)}
    put(spark, base, "a", [("1", None, None), ("3", None, None)], schema)  # lost all mail addresses
    put(spark, base, "b", [("3", " ", None)], schema)  # blank text is a value
    put(spark, base, "c", [], schema)
    put(spark, base, "d", [("3", "x@y")], "code string, mail string")  # lost a column that was empty before
    found = {(r.tenant, r.column_name): tuple(r)[3:] for r in publish_after_checks(spark, base, dest, "x").collect()}
    assert found["a", "mail"] == (2, 2, 2, 1, True, "held") and found["a", "code"] == (2, 0, 2, 0, False, "held")
    assert found["b", "mail"] == (1, 0, 2, 1, False, "published") and found["c", "code"] == (0, 0, 2, 0, True, "held")
    assert found["c", "spare"] == (0, 0, 2, 2, False, "held") and found["d", "spare"] == (1, 1, 2, 2, False, "published")
    codes = {t: sorted(r.code for r in read_tenant_snapshot(spark, tree_path(dest, t, "x", "lojas")).collect()) for t in "abcd"}
    assert codes == {"a": ["1", "2"], "b": ["3"], "c": ["1", "2"], "d": ["3"]}
    log = spark.read.option("mergeSchema", True).parquet(default_run_log(base)).where("phase = 'check' AND tenant = 'a' AND status = 'held'")
    assert [(r.rows, r.nulls) for r in log.collect()] == [(2, {"code": 0, "mail": 2, "spare": 2})]
