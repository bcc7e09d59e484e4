import pytest
from pyspark.sql import functions as F

from tablewash.sinks import tables
from tablewash.sinks.schema import SchemaError

SCHEMA = "ID BIGINT, FirstName STRING, LastName STRING, Address STRING"


def _rows(spark, n, start=0):
    return spark.createDataFrame([(start + i, f"f{i}", "l", "a") for i in range(n)], SCHEMA)


@pytest.mark.parametrize("before", [None, 0, 3])
def test_write_modes(spark, scratch, before):
    results = {}
    for mode in ["append", "truncate", "if_empty"]:
        target = f"{scratch}/{mode}"
        if before is not None:
            tables.write_append(_rows(spark, before, 100), target, schema=SCHEMA)
        new = _rows(spark, 2)
        if mode == "append":
            tables.write_append(new, target, schema=SCHEMA)
        elif mode == "truncate":
            tables.write_truncate(new, target, schema=SCHEMA)
        else:
            try:
                tables.write_if_empty(new, target, schema=SCHEMA)
            except tables.TargetError:
                results[mode] = ("error", spark.read.parquet(target).count())
                continue
        results[mode] = spark.read.parquet(target).count()
    expected = {None: {"append": 2, "truncate": 2, "if_empty": 2}, 0: {"append": 2, "truncate": 2, "if_empty": 2},
                3: {"append": 5, "truncate": 2, "if_empty": ("error", 3)}}
    assert results == expected[before]


def test_failed_truncate_keeps_old_rows(spark, scratch):
    target = f"{scratch}/t"
    tables.write_append(_rows(spark, 3), target, schema=SCHEMA)
    bad = spark.createDataFrame([("x", "a", "b", "c")], "ID STRING, FirstName STRING, LastName STRING, Address STRING")
    with pytest.raises(Exception):
        tables.write_truncate(bad, target, schema=SCHEMA)
    assert spark.read.parquet(target).count() == 3
    tables.write_truncate(spark.createDataFrame([], SCHEMA), target)
    assert spark.read.parquet(target).count() == 0


def test_target_schema(spark, scratch):
    target = f"{scratch}/t"
    tables.write_append(_rows(spark, 3), target, schema=SCHEMA + ", UUID STRING")
    text = spark.createDataFrame([("7", "a", "b", "c")], "id STRING, firstname STRING, LastName STRING, Address STRING")
    tables.write_target_schema(text, target)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(7, "a", "b", "c", None)]
    with pytest.raises(SchemaError):
        tables.write_target_schema(text.withColumn("extra", F.lit(1)), target)
    with pytest.raises(Exception):
        tables.write_target_schema(text.withColumn("id", F.lit("x")), target)
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(tables.TargetError):
        tables.write_target_schema(text, f"{scratch}/missing")


def test_export_csv_round_trip(spark, scratch):
    # Made-up values covering quoting, NULL versus '', and embedded breaks.
    rows = [
        (1, None, "", "  padded  "),
        (2, 'say "hi"', "a,b", "line1\nline2"),
        (3, "\t", "\r\n", " "),
        (None, "x", None, "é　ü"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = f"{scratch}/export"
    tables.export_csv(df, folder)
    back = tables.read_exported_csv(spark, folder, SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(tables.TargetError):
        tables.export_csv(df, folder)


def test_staged_sides_single_pass(spark, scratch):
    df = spark.range(10).select(F.col("id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("side"))
    with tables.StagedSides(df, "side", f"{scratch}/x") as staged:
        assert staged.count("a") == 4 and staged.count("b") == 6 and staged.count("c") == 0
        staged.install("a", f"{scratch}/a")
        staged.install("c", f"{scratch}/c")
    assert spark.read.parquet(f"{scratch}/a").count() == 4
    assert spark.read.parquet(f"{scratch}/c").count() == 0


def test_paths_without_a_scheme_mean_what_spark_reads(spark, scratch):
    from tablewash.sinks import fs

    plain = "/" + scratch.removeprefix("file:").lstrip("/")
    tables.write_truncate(_rows(spark, 2), f"{plain}/t")
    tables.write_truncate(_rows(spark, 3), f"{plain}/t")
    assert spark.read.parquet(f"{plain}/t").count() == 3
    assert fs.exists(f"{plain}/t") and fs.exists(f"{scratch}/t") and not fs.exists(f"{plain}/u")
    with pytest.raises(FileExistsError):
        fs.move(f"{plain}/t", f"{scratch}/t")
