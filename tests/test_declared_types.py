"""Bulk loads under a target's own types; the values are made up for the test."""

import datetime
import time
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tablewash.functions.numbers import parse_date, parse_decimal, parse_long
from tablewash.plans.lines import avocado_load_declared_types, bulk_load_csv
from tablewash.sinks import tables


def parsed(spark, values, column):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(column(F.col("v"))).collect()]


def test_decimals_round_their_written_value(spark):
    good = ["1", "+2.5", "-0.005", "0.005", "0.00499999999999999999999999999999999999999999999999", "2.675", "1.005", ".5", "5.", "1e3",
            "12.345E-1", " 7\t", "-0", "9999999999999999.994", "0e99999999", "3e-99999999", "-1.235e+0", "00012.10", "1" + "0" * 60 + "e-60"]
    got = parsed(spark, good, lambda v: parse_decimal(v, "decimal(18,2)"))
    exact = [Decimal(0) if "99999999" in v and "e" in v else Decimal(v.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in good]
    assert got == exact
    bad = ["", "x", "NaN", "inf", "-Infinity", "1,5", "1e", "0x1", "1 2", "1e16", "9999999999999999.995", "1e99999999", "--1", ".", None]
    assert parsed(spark, bad, lambda v: parse_decimal(v, "decimal(18,2)")) == [None] * len(bad)


def test_huge_exponents_take_no_time(spark):
    start = time.time()
    assert parsed(spark, ["1e-999999999", "1e999999999", "1e-2147483649"], lambda v: parse_decimal(v, "decimal(18,2)")) == [0, None, 0]
    assert time.time() - start < 20


def test_dates_and_small_integers(spark):
    dates = {"2026-02-28": datetime.date(2026, 2, 28), "2024/02/29": datetime.date(2024, 2, 29)}
    bad = ["2026-02-29", "2026-1-05", "2026-01/05", " 2026-01-05", "2026-01-05T00:00", "20260105", "2026-13-01", "", None]
    assert parsed(spark, [*dates, *bad], parse_date) == [*dates.values(), *[None] * len(bad)]
    numbers = ["2147483647", " -2147483648 ", "+07", "2147483648", "7.0", ""]
    assert parsed(spark, numbers, lambda v: parse_long(v, "int")) == [2147483647, -2147483648, 7, None, None, None]


def test_the_target_decides(spark, scratch):
    target = f"{scratch}/t"
    tables.write_append(spark.createDataFrame([(9, None, None, "old")], "n smallint, d date, p decimal(6,1), t string"), target)
    values = ["header", "1,2026-01-05,2.25,a", "40000,2026-01-05,1,b", '"2",,"-2.25"," ""x"", y "', "3,2026-02-30,1,c", "4,2026-01-05,1"]
    lines = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string")
    assert bulk_load_csv(lines, target, "truncate_target_schema", budget=3) == 3
    got = spark.read.parquet(target)
    assert got.schema.simpleString() == "struct<n:smallint,d:date,p:decimal(6,1),t:string>"
    assert sorted(map(tuple, got.collect())) == [(1, datetime.date(2026, 1, 5), Decimal("2.3"), "a"), (2, None, Decimal("-2.3"), ' "x", y ')]


def test_price_files(spark, sf001):
    """The same lines load as under text and floating-point types, but for those that don't fit."""
    got = avocado_load_declared_types(spark, sf001)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["int", "date", *["decimal(18,2)"] * 9, "string", "int", "string"]
    assert got.count() > 1000 and got.filter("Date is null and region is null").count() == 0
