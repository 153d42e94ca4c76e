from nestsync.llm.key_filter import split_by_key


def test_rows_are_split_without_loss(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 7 as place", "'x' as bits", "null as word")
    keys = spark.range(0, 20_000, 5).withColumnRenamed("id", "listed")
    may_be, others = split_by_key(rows, rows["id"], keys, keys["listed"])
    assert may_be.columns == others.columns == rows.columns
    found, rest = ({r["id"] for r in part.collect()} for part in (may_be, others))
    assert found >= set(range(0, 20_000, 5)) and len(found) < 4100
    assert found.isdisjoint(rest) and len(found | rest) == 20_000


def test_no_keys(spark):
    rows = spark.range(3)
    may_be, others = split_by_key(rows, rows["id"], rows.limit(0), rows["id"])
    assert may_be.count() == 0 and others.count() == 3
