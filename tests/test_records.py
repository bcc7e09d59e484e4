import json

import pytest

from tablewash.functions.numbers import parse_double, parse_long
from tablewash.operators import records as R
from tablewash.plans.lines import BudgetExceeded, bulk_load_csv
from tablewash.sinks import tables
from tablewash.sinks.schema import SchemaError, parse_schema

# Lines made up for the tests, several deliberately malformed.
LINE_CASES = json.loads(
    r'''[["1,Ann,Lee,1 Main", [1, "Ann", "Lee", "1 Main"], [1, "Ann", "Lee", "1 Main"]],
 [" +02 , Bo ,,", [2, " Bo ", "", ""], [2, " Bo ", "", ""]],
 ["3,Cy,Ng,\"5 Oak, Apt 2\"", [3, "Cy", "Ng", "\"5 Oak"], [3, "Cy", "Ng", "\"5 Oak"]],
 ["4,Di", "error", [4, "Di", null, null]],
 ["ID,FirstName,LastName,Address", "error", "dropped"],
 ["7.0,a,b,c", "error", "dropped"],
 ["99999999999999999999,a,b,c", "error", "dropped"],
 ["8,a,b,c\n", [8, "a", "b", "c\n"], [8, "a", "b", "c\n"]],
 ["", "error", "dropped"]]'''
)


def _lines(spark, values, file_name="f.csv"):
    rows = [(file_name, 1, "ID,FirstName,LastName,Address")] + [(file_name, i + 2, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING")


def test_strict_and_lenient(spark):
    values = [c[0] for c in LINE_CASES]
    strict = {r.line_no: r for r in R.parse_strict(_lines(spark, values), R.PERSON_LAYOUT).collect()}
    for i, (line, want_strict, _) in enumerate(LINE_CASES):
        if line == "":
            assert i + 2 not in strict  # empty lines are skipped
            continue
        got = strict[i + 2]
        if want_strict == "error":
            assert not got.ok and got.ID is None, line
        else:
            assert got.ok and [got.ID, got.FirstName, got.LastName, got.Address] == want_strict, line
    msgs = spark.createDataFrame([(v,) for v in values], "value STRING")
    lenient = [tuple(r)[1:] for r in R.parse_lenient(msgs, R.PERSON_LAYOUT).collect()]
    assert lenient == [tuple(c[2]) for c in LINE_CASES if c[2] != "dropped"]
    rejects = [r.value for r in R.lenient_rejects(msgs).collect()]
    assert rejects == [c[0] for c in LINE_CASES if c[2] == "dropped"]


def test_file_refused_whole(spark):
    good = _lines(spark, ["1,a,b,c", "2,a,b,c"], "good.csv")
    bad = _lines(spark, ["3,a,b,c", "x,a,b,c"], "bad.csv")
    parsed = R.parse_strict(good.unionByName(bad), R.PERSON_LAYOUT)
    assert sorted(r.ID for r in R.accepted_files(parsed).collect()) == [1, 2]
    verdict = {(r.file_name, r.line_no): r.file_ok for r in R.with_file_verdict(parsed).collect()}
    assert verdict[("bad.csv", 2)] is False and verdict[("good.csv", 2)] is True
    refused = R.refused_files(parsed).collect()
    assert [(r.file_name, r.bad_lines, r.first_bad_line) for r in refused] == [("bad.csv", 1, 3)]


def test_number_parsing(spark):
    cases = {
        " +02 ": (2, 2.0), "007": (7, 7.0), "7.0": (None, 7.0), "1e3": (None, 1000.0), "NaN": (None, "nan"),
        "-inf": (None, float("-inf")), "Infinity": (None, float("inf")), "": (None, None), "N/A": (None, None),
        "1,234": (None, None), "1_0": (None, None), "0x1F": (None, None), "1.5d": (None, None),
        "9223372036854775807": (9223372036854775807, 9.223372036854776e18), "9223372036854775808": (None, 9.223372036854776e18),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v STRING")
    for r in df.select("v", parse_long("v").alias("l"), parse_double("v").alias("d")).collect():
        want_l, want_d = cases[r.v]
        assert r.l == want_l, r.v
        if want_d == "nan":
            assert r.d != r.d
        else:
            assert r.d == want_d, r.v


def test_csv_exact(spark):
    good = "1,2026-01-01,1.5,2,3,4,5,6,7,8,9,conventional,2026,West"
    cases = {
        good: True,
        '1,2026-01-01,"1.5",2,3,4,5,6,7,8,9,"organic, big",2026,"W ""x"""': True,
        "1,2026-01-01,,2,3,4,5,6,7,8,9,conventional,2026,": True,
        '1,2026-01-01,"1,234.5",2,3,4,5,6,7,8,9,conventional,2026,West': False,
        "1,2026-01-01,N/A,2,3,4,5,6,7,8,9,conventional,2026,West": False,
        "1,2026-01-01,1.5,2,3,4,5,6,7,8,9,conventional,2026.0,West": False,
        good + ",extra": False,
        "1,2026-01-01,1.5": False,
    }
    lines = spark.createDataFrame(
        [("f", 1, "header")] + [("f", i + 2, v) for i, v in enumerate(cases)], "file_name STRING, line_no BIGINT, value STRING"
    )
    got = {r.value: r for r in R.parse_csv_exact(lines, R.SALES_LAYOUT).collect()}
    for v, ok in cases.items():
        assert got[v].ok == ok, v
    quoted = got['1,2026-01-01,"1.5",2,3,4,5,6,7,8,9,"organic, big",2026,"W ""x"""']
    assert quoted.type == "organic, big" and quoted.region == 'W "x"' and quoted.AveragePrice == 1.5
    empty = got["1,2026-01-01,,2,3,4,5,6,7,8,9,conventional,2026,"]
    assert empty.AveragePrice is None and empty.region is None


def test_duplicate_schema_names_refused():
    fields = [{"name": n, "type": "FLOAT"} for n in ["Index", "N4046", "N4225", "N4046"]]
    with pytest.raises(SchemaError):
        parse_schema(fields)
    assert parse_schema("Index:INTEGER,Price:FLOAT").simpleString() == "struct<Index:bigint,Price:double>"


def test_bulk_load_budget(spark, scratch):
    lines = spark.createDataFrame(
        [("f", 1, "h"), ("f", 2, "1,d,1,1,1,1,1,1,1,1,1,t,2026,r"), ("f", 3, "bad")],
        "file_name STRING, line_no BIGINT, value STRING",
    )
    schema = R.layout_schema(R.SALES_LAYOUT)
    target = f"{scratch}/sales"
    with pytest.raises(BudgetExceeded):
        bulk_load_csv(lines, target, "if_empty", schema=schema, budget=0)
    assert not tables.table_exists(target)
    assert bulk_load_csv(lines, target, "if_empty", schema=schema, budget=1) == 1
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(tables.TargetError):
        bulk_load_csv(lines, target, "if_empty", schema=schema, budget=1)
    with pytest.raises(BudgetExceeded):
        bulk_load_csv(lines, target, "truncate_target_schema", budget=0)
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(tables.TargetError):
        bulk_load_csv(lines, f"{scratch}/missing", "truncate_target_schema", budget=5)


def test_parse_plan_is_codegen(spark):
    lines = spark.createDataFrame([("f", 2, "1,a,b,c")], "file_name STRING, line_no BIGINT, value STRING")
    plan = R.parse_csv_exact(lines, R.SALES_LAYOUT)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert len(plan) < 60_000


def test_rename_select(spark):
    df = spark.createDataFrame([("1", "Lee", "x")], "ID STRING, LAST_NAME STRING, PHONE STRING")
    out = R.rename_select(df, {"ID": "ID", "LAST_NAME": "LastName", "ADDR": "Address"})
    assert out.columns == ["ID", "LastName"] and out.collect()[0] == ("1", "Lee")


def test_lenient_parse_runs_once_under_its_filter(spark):
    msgs = spark.createDataFrame([("1,a,b,c",), ("x",)], "value STRING")
    plan = R.parse_lenient(msgs, R.PERSON_LAYOUT)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract(") == 1
