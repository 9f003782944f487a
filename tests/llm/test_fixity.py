from ourives.llm.fixity import audit

SCHEMA = "archive string, offset long, record string, node int, digest string"


def test_audit_finds_exactly_the_damage(spark):
    whole = {(f"a{a}", 100 * k): f"record {a} {k}" for a in range(5) for k in range(400)}
    damaged = dict(whole)
    damaged["a1", 300] = "flipped"  # deliberately damaged copies, made up for the test
    damaged["a3", 39900] = "flipped too"
    del damaged["a2", 0]
    damaged["a2", 50_000_000] = "surplus"
    for k in range(400):
        del damaged["a4", 100 * k]
    frame = lambda rows: spark.createDataFrame([(*k, v, 1, "x") for k, v in rows.items()], SCHEMA).repartition(3)
    out = {(r.archive, r.offset): r.damage for r in audit(frame(whole), frame(damaged), span=1000).collect()}
    assert out == {("a1", 300): "changed", ("a3", 39900): "changed", ("a2", 0): "missing", ("a2", 50_000_000): "extra",
                   **{("a4", 100 * k): "missing" for k in range(400)}}
    assert audit(frame(whole), frame(whole), span=1000).count() == 0


def test_odd_rows(spark):
    rows = [("a", 0, None, 1, "x"), ("a", 0, None, 1, "x"), (None, 0, "r", 1, "x"), ("a", None, "r", 1, "x")]
    df, none = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)
    assert [(r.archive, r.offset, r.damage) for r in audit(df, none).collect()] == [("a", 0, "missing")]
    assert audit(none, none).count() == 0 and audit(df, df.where("offset = 0")).count() == 0


def test_records_that_share_an_offset(spark):
    both = [("a", 0, "one", 1, "x"), ("a", 0, "two", 1, "x")]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    near = ("a", 10, "three", 1, "x")
    out = audit(frame([*both, near]), frame([*both, ("a", 10, "damaged for the test", 1, "x")])).collect()
    assert [(r.offset, r.damage) for r in out] == [(10, "changed")]
    assert [(r.offset, r.damage) for r in audit(frame([*both, near]), frame([both[0], near])).collect()] == [(0, "missing")]
