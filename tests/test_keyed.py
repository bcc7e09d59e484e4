from pyspark.sql import functions as F

from tablewash.sinks.keyed import KeyedTable, latest_per_key

SCHEMA = "k BIGINT, v STRING, t BIGINT"


def test_upsert_appends_new_keys_and_rewrites_changed(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["k"], buckets=4)
    merge = latest_per_key(["k"], [F.col("t")])
    table.upsert(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (2, "b2", 2)], SCHEMA), merge)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, "a", 1), (2, "b2", 2)]
    batch = spark.createDataFrame([(1, "old", 0), (3, "c", 1), (4, "d", 5)], SCHEMA)
    table.upsert(batch, merge)
    table.upsert(batch, merge)  # a replayed batch changes nothing
    got = sorted(tuple(r) for r in table.read(spark).collect())
    assert got == [(1, "a", 1), (2, "b2", 2), (3, "c", 1), (4, "d", 5)]
    table.upsert(spark.createDataFrame([(4, "d2", 6)], SCHEMA), merge)
    assert {r.k: r.v for r in table.read(spark).collect()}[4] == "d2"
    assert table.read(spark).count() == 4
