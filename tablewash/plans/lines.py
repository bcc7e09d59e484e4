"""Load jobs over line tables (``file_name, line_no, value``).

``person_lines`` and ``avocado_lines`` hold text files line by line.  The jobs
skip each file's header line and empty lines, parse the rest strictly or as
CSV, refuse bad files or quarantine bad lines, and write typed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.delimited import split_plain
from tablewash.functions.text import WS
from tablewash.operators import records as R
from tablewash.plans.people import PERSON_SCHEMA, cleanse_to_tables
from tablewash.session import new_folder, read_table
from tablewash.sinks import tables
from tablewash.sinks.schema import parse_schema

SALES_SCHEMA = R.layout_schema(R.SALES_LAYOUT)


class BudgetExceeded(RuntimeError):
    """More bad lines than the load's budget allows."""


def text_lines_skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the person text files without each header line and empty lines."""
    return R.data_lines(read_table(spark, data_dir, "person_lines")).select("value")


def validate_lines_job(lines: DataFrame, layout: R.Layout, report: str, quarantine: str, extra=()) -> DataFrame:
    """Write per-line and per-file validity to ``report`` and bad lines to ``quarantine``.

    Lines are parsed once into a staged table; the bad-file verdict and both
    outputs are read from it.
    """
    with tables.StagedTable(R.parse_strict(lines, layout), report) as parsed:
        tables.write_append(parsed.filter(~F.col("ok")).select("file_name", "line_no", "value"), quarantine)
        checked = R.with_file_verdict(parsed)
        tables.write_truncate(checked.select(*checked.columns, *extra), report)
    return lines.sparkSession.read.parquet(report)


def person_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data line of the person files: validity, file validity and typed fields."""
    out = new_folder(spark, "person_line_validation")
    lines = read_table(spark, data_dir, "person_lines")
    checked = validate_lines_job(lines, R.PERSON_LAYOUT, f"{out}/report", f"{out}/quarantine")
    return checked.select("file_name", "line_no", "ok", "file_ok", "ID", "FirstName", "LastName", "Address")


def avocado_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data line of the avocado files: field count, validity and file validity."""
    out = new_folder(spark, "avocado_line_validation")
    lines = read_table(spark, data_dir, "avocado_lines")
    fields = F.size(split_plain(F.col("value"))).cast("bigint").alias("fields")
    checked = validate_lines_job(lines, R.SALES_LAYOUT, f"{out}/report", f"{out}/quarantine", extra=(fields,))
    return checked.select("file_name", "line_no", "fields", "ok", "file_ok")


def person_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person text file: its data lines, bad lines, first bad line and
    whether the strict load takes it (a file with any bad line is refused)."""
    return R.file_report(R.parse_strict(read_table(spark, data_dir, "person_lines"), R.PERSON_LAYOUT))


def person_line_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded person text file and rule: rows the rule table's filters reject.

    Rows are those of the strict load (files with a bad line are refused);
    each rejected row counts once, under the first filter that rejects it.
    """
    from tablewash.operators import cleansing as C

    rules = read_table(spark, data_dir, "cleansing_rules")
    parsed = R.accepted_files(R.parse_strict(read_table(spark, data_dir, "person_lines"), R.PERSON_LAYOUT))
    rows = parsed.select("file_name", *[n for n, _ in R.PERSON_LAYOUT])
    chains = C.chains_from_table(rules, rows.drop("file_name").schema)
    return C.quarantine_report(rows, chains, ["file_name"])


def strict_load(
    lines: DataFrame, layout: R.Layout, write_rows, refused_report: str | None = None, near: str | None = None
) -> None:
    """Parse once, refuse files with a bad line, and hand the typed rows of
    the other files to ``write_rows``; refused files go to the report."""
    with tables.StagedTable(R.parse_strict(lines, layout), near or refused_report) as parsed:
        if refused_report is not None:
            tables.write_truncate(R.refused_files(parsed), refused_report)
        write_rows(R.accepted_files(parsed).select(*[n for n, _ in layout]))


def person_csv_load_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the person files into a replaced table; the table after the job."""
    out = new_folder(spark, "person_csv_load_truncate")
    strict_load(
        read_table(spark, data_dir, "person_lines"),
        R.PERSON_LAYOUT,
        lambda rows: tables.write_truncate(rows, f"{out}/persons", schema=PERSON_SCHEMA),
        f"{out}/refused_files",
    )
    return spark.read.parquet(f"{out}/persons")


def person_lines_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict person load cleansed with the rule table; the accepted table."""
    out = new_folder(spark, "person_lines_to_clean_table")
    rules = read_table(spark, data_dir, "cleansing_rules")
    strict_load(
        read_table(spark, data_dir, "person_lines"),
        R.PERSON_LAYOUT,
        lambda rows: cleanse_to_tables(rows, rules, f"{out}/accepted", f"{out}/quarantined", schema=PERSON_SCHEMA),
        f"{out}/refused_files",
    )
    return spark.read.parquet(f"{out}/accepted")


def avocado_csv_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict avocado load appended to a created table; the table after the job."""
    out = new_folder(spark, "avocado_csv_load_append")
    strict_load(
        read_table(spark, data_dir, "avocado_lines"),
        R.SALES_LAYOUT,
        lambda rows: tables.write_append(rows, f"{out}/sales", schema=SALES_SCHEMA),
        f"{out}/refused_files",
    )
    return spark.read.parquet(f"{out}/sales")


def load_lines_with_quarantine(lines: DataFrame, layout: R.Layout, target: str, quarantine: str) -> None:
    """Append good lines as typed rows to ``target``; bad lines to ``quarantine``.

    Lines are parsed once into a staged table that both writes read.
    """
    with tables.StagedTable(R.parse_strict(lines, layout), target) as parsed:
        tables.write_append(parsed.filter("ok").select(*[n for n, _ in layout]), target, schema=R.layout_schema(layout))
        tables.write_append(parsed.filter(~F.col("ok")).select("file_name", "line_no", "value"), quarantine)


def avocado_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good avocado lines appended as typed rows, bad ones quarantined; the typed table."""
    out = new_folder(spark, "avocado_load_with_quarantine")
    lines = read_table(spark, data_dir, "avocado_lines")
    load_lines_with_quarantine(lines, R.SALES_LAYOUT, f"{out}/sales", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/sales")


def bulk_load_csv(
    lines: DataFrame,
    target: str,
    mode: str,
    schema=None,
    budget: int | None = 0,
) -> int:
    """Bulk CSV load with a bad-line budget (None: any number); returns the number of bad lines.

    ``mode`` is ``if_empty`` (target must be missing or empty; ``schema`` is
    declared) or ``truncate_target_schema`` (target must exist; its columns and
    their types apply).  Rows are parsed and staged in one pass; the bad
    side is counted from the staging folder; above the budget the job fails
    and the target is untouched.
    """
    spark = lines.sparkSession
    if mode == "if_empty":
        declared = parse_schema(schema)
        if tables.table_has_rows(spark, target):
            raise tables.TargetError(f"target {target} already has rows")
    elif mode == "truncate_target_schema":
        declared = tables.target_schema(spark, target)
    else:
        raise ValueError(f"unknown bulk load mode {mode!r}")
    layout = R.schema_layout(declared)
    parsed = R.parse_csv_exact(lines, layout)
    sided = parsed.select(
        *[n for n, _ in layout], F.when(F.col("ok"), F.lit("good")).otherwise(F.lit("bad")).alias("__side")
    )
    with tables.StagedSides(sided, "__side", target, schema=declared) as staged:
        bad = staged.count("bad")
        if budget is not None and bad > budget:
            raise BudgetExceeded(f"{bad} bad lines, budget {budget}")
        if mode == "if_empty" and tables.table_has_rows(spark, target):
            raise tables.TargetError(f"target {target} already has rows")
        staged.install("good", target)
    return bad


def avocado_bulk_load_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load into a missing target, whatever the number of bad lines."""
    lines = read_table(spark, data_dir, "avocado_lines")
    target = new_folder(spark, "avocado_bulk_load_if_empty")
    bulk_load_csv(lines, target, "if_empty", schema=SALES_SCHEMA, budget=None)
    return spark.read.parquet(target)


def avocado_bulk_load_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load under an existing target's schema, replacing its earlier rows."""
    lines = read_table(spark, data_dir, "avocado_lines")
    target = new_folder(spark, "avocado_bulk_load_truncate")
    earlier = spark.createDataFrame(
        [(0, "2000-01-01", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "earlier", 2000, "Nowhere")],
        SALES_SCHEMA,
    )
    tables.write_append(earlier, target, schema=SALES_SCHEMA)
    bulk_load_csv(lines, target, "truncate_target_schema", budget=None)
    return spark.read.parquet(target)


# A price table whose owner chose exact and small types.
PRICES_SCHEMA = "Index INT, Date DATE, " + ", ".join(
    f"{name} DECIMAL(18,2)" for name, kind in R.SALES_LAYOUT if kind == "double") + ", type STRING, year INT, region STRING"


def avocado_load_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load under an existing target's dates, decimals and small integers, replacing its rows."""
    target = new_folder(spark, "avocado_load_declared_types")
    tables.write_append(spark.createDataFrame([], PRICES_SCHEMA), target)
    bulk_load_csv(read_table(spark, data_dir, "avocado_lines"), target, "truncate_target_schema", budget=None)
    return spark.read.parquet(target)


# Expected-result SQL (DuckDB dialect) for the line jobs, used by the tests.
_WS = WS


def _int_sql(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '^{_WS}*([+-]?[0-9]+){_WS}*$', 1) AS BIGINT)"


def _dbl_sql(x: str) -> str:
    pattern = rf"^{_WS}*([+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))){_WS}*$"
    return f"TRY_CAST(regexp_replace(regexp_extract({x}, '{pattern}', 1), '^[+-]((?i)nan)$', '\\1') AS DOUBLE)"


_PERSON_PARSED = f"""
WITH l AS (SELECT file_name, line_no, value, string_split(value, ',') AS p
           FROM person_lines WHERE line_no > 1 AND value <> ''),
t AS (SELECT *, {_int_sql('p[1]')} AS id FROM l)
SELECT file_name, line_no, value, p, id, (len(p) >= 4 AND id IS NOT NULL) AS ok FROM t
"""

TEXT_LINES_SKIP_HEADER_SQL = "SELECT value FROM person_lines WHERE line_no > 1 AND value <> ''"

PERSON_LINE_VALIDATION_SQL = f"""
SELECT file_name, line_no, ok, bool_and(ok) OVER (PARTITION BY file_name) AS file_ok,
       CASE WHEN ok THEN id END AS ID, CASE WHEN ok THEN p[2] END AS FirstName,
       CASE WHEN ok THEN p[3] END AS LastName, CASE WHEN ok THEN p[4] END AS Address
FROM ({_PERSON_PARSED})
"""

PERSON_FILE_LOAD_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS bad_lines,
       min(line_no) FILTER (WHERE NOT ok) AS first_bad_line, bool_and(ok) AS loaded
FROM ({_PERSON_PARSED}) GROUP BY file_name
"""

PERSON_STRICT_ROWS_SQL = f"""
SELECT ID, FirstName, LastName, Address FROM ({PERSON_LINE_VALIDATION_SQL}) WHERE file_ok
"""

_SALES_DOUBLES = ["AveragePrice", "TotalVolume", "N4046", "N4225", "N4770", "TotalBags", "SmallBags", "LargeBags", "XLargeBags"]

_SALES_PARSED = f"""
WITH l AS (SELECT file_name, line_no, value, string_split(value, ',') AS p
           FROM avocado_lines WHERE line_no > 1 AND value <> ''),
t AS (SELECT *, {_int_sql('p[1]')} AS "Index", p[2] AS "Date",
             {", ".join(f"{_dbl_sql(f'p[{i + 3}]')} AS {n}" for i, n in enumerate(_SALES_DOUBLES))},
             p[12] AS type, {_int_sql('p[13]')} AS year, p[14] AS region FROM l)
SELECT *, (len(p) >= 14 AND "Index" IS NOT NULL AND year IS NOT NULL
           AND {" AND ".join(f"{n} IS NOT NULL" for n in _SALES_DOUBLES)}) AS ok FROM t
"""

_SALES_COLUMNS = '"Index", "Date", ' + ", ".join(_SALES_DOUBLES) + ", type, year, region"

AVOCADO_LINE_VALIDATION_SQL = f"""
SELECT file_name, line_no, len(p) AS fields, ok, bool_and(ok) OVER (PARTITION BY file_name) AS file_ok
FROM ({_SALES_PARSED})
"""

AVOCADO_STRICT_ROWS_SQL = f"""
SELECT {_SALES_COLUMNS} FROM (
  SELECT *, bool_and(ok) OVER (PARTITION BY file_name) AS file_ok FROM ({_SALES_PARSED})) WHERE file_ok
"""

AVOCADO_GOOD_LINES_SQL = f"SELECT {_SALES_COLUMNS} FROM ({_SALES_PARSED}) WHERE ok"


def _person_lines_cleansed_sql() -> str:
    from tablewash.plans.people import cleansed_sql

    return f"""
SELECT ID, fn AS FirstName, ln AS LastName, addr AS Address
FROM ({cleansed_sql(f'({PERSON_STRICT_ROWS_SQL})')}) WHERE NOT rejected
"""


PERSON_LINES_TO_CLEAN_TABLE_SQL = _person_lines_cleansed_sql()


def _person_line_quarantine_report_sql() -> str:
    from tablewash.plans.people import _rule_chain_sql

    source = f"(SELECT file_name, ID, FirstName, LastName, Address FROM ({PERSON_LINE_VALIDATION_SQL}) WHERE file_ok)"
    return f"""
{_rule_chain_sql(source)},
hits AS (SELECT c.rid, r.ColName, r."Order", r.FuncName FROM chain c JOIN r ON r.ColName = c.col AND r.pos = c.pos WHERE c.hit),
firsts AS (
  SELECT rid, arg_min(ColName, (ColName, "Order")) AS ColName, arg_min("Order", (ColName, "Order")) AS "Order",
         arg_min(FuncName, (ColName, "Order")) AS FuncName
  FROM hits GROUP BY rid)
SELECT s.file_name, f.ColName, f."Order", f.FuncName, count(*) AS rejected
FROM firsts f JOIN src s USING (rid) GROUP BY ALL
"""


PERSON_LINE_QUARANTINE_REPORT_SQL = _person_line_quarantine_report_sql()
