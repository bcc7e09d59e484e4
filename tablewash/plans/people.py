"""Cleansing and write jobs over the ``people`` warehouse table.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables as
``<name>.parquet``.  Jobs that write put their tables in a fresh folder under
the session's shared work folder and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.rules import DEFAULT_RULES, RuleRegistry
from tablewash.functions.text import WS
from tablewash.operators import cleansing as C
from tablewash.session import new_folder, read_table
from tablewash.sinks import tables

PERSON_SCHEMA = "ID BIGINT, FirstName STRING, LastName STRING, Address STRING"
PERSON_TEXT_COLUMNS = ["FirstName", "LastName", "Address"]

# The rule lists of the JSON-configured cleansing job.
PERSON_RULES_JSON = """{
  "FirstName": ["trim_whitespaces"],
  "LastName": ["trim_whitespaces"],
  "Address": ["skip_row_with_value: 42", "trim_whitespaces", "remove_extra_whitespaces"]
}"""


def cleanse_to_tables(
    source: DataFrame,
    rules: DataFrame,
    target: str,
    quarantine: str,
    registry: RuleRegistry = DEFAULT_RULES,
    schema=None,
) -> None:
    """Validate the rule table, then write accepted rows to ``target`` and
    rejected rows, unchanged, to ``quarantine``, replacing both, in one pass."""
    chains = C.chains_from_table(rules, source.schema, registry)
    tables.write_sides(
        C.cleanse_sides(source, chains),
        C.SIDE,
        {C.ACCEPTED: target, C.QUARANTINED: quarantine},
        schema=schema,
    )


def _flagship(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    people = read_table(spark, data_dir, "people")
    rules = read_table(spark, data_dir, "cleansing_rules")
    out = new_folder(spark, "person_cleanse")
    target, quarantine = f"{out}/accepted", f"{out}/quarantined"
    cleanse_to_tables(people, rules, target, quarantine, schema=PERSON_SCHEMA)
    return spark.read.parquet(target if side == C.ACCEPTED else quarantine)


def person_cleanse_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: cleanse people with the rule table; the accepted table after the job."""
    return _flagship(spark, data_dir, C.ACCEPTED)


def person_cleanse_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of the flagship job: rejected rows exactly as read."""
    return _flagship(spark, data_dir, C.QUARANTINED)


def person_cleanse_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules from the rule table, rejected rows dropped, target replaced."""
    people = read_table(spark, data_dir, "people")
    chains = C.chains_from_table(read_table(spark, data_dir, "cleansing_rules"), people.schema)
    target = new_folder(spark, "person_cleanse_rule_table")
    tables.write_truncate(C.cleanse_accepted(people, chains), target, schema=PERSON_SCHEMA)
    return spark.read.parquet(target)


def person_cleanse_config_json(spark: SparkSession, data_dir: str, config: str = PERSON_RULES_JSON) -> DataFrame:
    """Rules from a JSON document, rejected rows dropped, appended to a created target."""
    people = read_table(spark, data_dir, "people")
    chains = C.chains_from_config(config, people.schema)
    target = new_folder(spark, "person_cleanse_config_json")
    tables.write_append(C.cleanse_accepted(people, chains), target, schema=PERSON_SCHEMA)
    return spark.read.parquet(target)


def resolve_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule table resolved into one ordered chain per column."""
    return C.resolve_rule_table(read_table(spark, data_dir, "cleansing_rules"))


def validate_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rule row judged against the vocabulary and the people schema."""
    people_schema = read_table(spark, data_dir, "people").schema
    return C.validate_rule_table(read_table(spark, data_dir, "cleansing_rules"), people_schema)


def rule_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resolved rule: rows reaching it, rows it changed, rows it rejected."""
    people = read_table(spark, data_dir, "people")
    chains = C.chains_from_table(read_table(spark, data_dir, "cleansing_rules"), people.schema)
    return C.rule_impact(people, chains)


def trim_person_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with leading and trailing whitespace stripped from the text columns."""
    return C.trim_columns(read_table(spark, data_dir, "people"), PERSON_TEXT_COLUMNS)


def collapse_person_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with whitespace runs collapsed and ends stripped in the text columns."""
    return C.collapse_columns(read_table(spark, data_dir, "people"), PERSON_TEXT_COLUMNS)


def drop_people_containing(spark: SparkSession, data_dir: str, column: str = "Address", literal: str = "42") -> DataFrame:
    """People except rows whose ``column`` contains ``literal`` (NULL kept)."""
    return C.drop_rows_containing(read_table(spark, data_dir, "people"), column, literal)


def flag_people_containing(spark: SparkSession, data_dir: str, column: str = "Address", literal: str = "42") -> DataFrame:
    """People with ``column`` replaced by 'FILTERED' where it contains ``literal``."""
    return C.flag_values_containing(read_table(spark, data_dir, "people"), column, literal)


def person_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs held by more than one row, with the number of different rows among them.

    Two-level aggregation: identical rows collapse map-side first, so an ID
    carrying a large share of the table never lands whole in one task.
    """
    people = read_table(spark, data_dir, "people")
    per_row = people.groupBy("ID", "FirstName", "LastName", "Address").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("ID")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def table_write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append people twice into a missing target created from the declared schema."""
    people = read_table(spark, data_dir, "people")
    target = new_folder(spark, "table_write_append")
    tables.write_append(people, target, schema=PERSON_SCHEMA)
    tables.write_append(people, target, schema=PERSON_SCHEMA)
    return spark.read.parquet(target)


def table_write_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a target holding earlier rows with the people rows."""
    people = read_table(spark, data_dir, "people")
    target = new_folder(spark, "table_write_truncate")
    earlier = people.select(
        (F.col("ID") + 1).alias("ID"), F.lit("earlier").alias("FirstName"), "LastName", "Address"
    )
    tables.write_append(earlier, target, schema=PERSON_SCHEMA)
    tables.write_truncate(people, target, schema=PERSON_SCHEMA)
    return spark.read.parquet(target)


def table_write_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write into a missing target, then attempt the same write again and get refused."""
    people = read_table(spark, data_dir, "people")
    target = new_folder(spark, "table_write_if_empty")
    tables.write_if_empty(people, target, schema=PERSON_SCHEMA)
    try:
        tables.write_if_empty(people, target, schema=PERSON_SCHEMA)
    except tables.TargetError:
        pass
    else:
        raise AssertionError("a write into a table with rows was not refused")
    return spark.read.parquet(target)


def table_write_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write people (ID as text) under an existing target's schema, replacing its rows."""
    people = read_table(spark, data_dir, "people")
    target = new_folder(spark, "table_write_target_schema")
    earlier = people.select(
        (F.col("ID") + 1).alias("ID"), "FirstName", "LastName", "Address", F.lit("earlier").alias("UUID")
    )
    tables.write_append(earlier, target, schema=PERSON_SCHEMA + ", UUID STRING")
    text_ids = people.select(F.col("ID").cast("string").alias("id"), "FirstName", "lastname", "Address")
    tables.write_target_schema(text_ids, target)
    return spark.read.parquet(target)


def export_people_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish people as headed CSV into a new folder and read it back."""
    people = read_table(spark, data_dir, "people")
    folder = new_folder(spark, "export_people_csv")
    tables.export_csv(people, folder)
    return tables.read_exported_csv(spark, folder, PERSON_SCHEMA)


# Expected-result SQL (DuckDB dialect) stating what the jobs above return,
# used by the tests.  The rule chain is interpreted from the cleansing_rules
# table itself.  The whitespace class WS is valid in DuckDB's regexes too.
_WS_RE = WS


def _trim_sql(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^{_WS_RE}+|{_WS_RE}+$', '', 'g')"


def _collapse_sql(x: str) -> str:
    return f"regexp_replace(regexp_replace(coalesce({x}, ''), '{_WS_RE}+', ' ', 'g'), '^ | $', '', 'g')"


def _rule_chain_sql(source: str) -> str:
    """Every resolved rule of ``cleansing_rules`` run over the text columns of
    ``source`` (DuckDB): one row per (row, column, position) with the value
    after that rule, whether the row is rejected so far, and per-step flags."""
    return f"""
WITH RECURSIVE
picked AS (SELECT ColName, "Order", max(FuncName) AS FuncName FROM cleansing_rules GROUP BY ALL),
r AS (
  SELECT ColName, "Order", FuncName, row_number() OVER (PARTITION BY ColName ORDER BY "Order") AS pos,
         regexp_replace(CASE WHEN strpos(FuncName, ':') > 0 THEN split_part(FuncName, ':', 1) ELSE FuncName END,
                        '^{_WS_RE}+|{_WS_RE}+$', '', 'g') AS rule,
         CASE WHEN strpos(FuncName, ':') > 0
              THEN regexp_replace(substr(FuncName, strpos(FuncName, ':') + 1), '^{_WS_RE}+|{_WS_RE}+$', '', 'g') END AS arg
  FROM picked),
src AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM {source}),
cells AS (
  SELECT rid, 'FirstName' AS col, FirstName AS v FROM src UNION ALL
  SELECT rid, 'LastName', LastName FROM src UNION ALL
  SELECT rid, 'Address', Address FROM src),
chain(rid, col, pos, v, rej, seen, changed, hit) AS (
  SELECT rid, col, 0::BIGINT, v, false, false, false, false FROM cells
  UNION ALL
  SELECT c.rid, c.col, c.pos + 1,
         CASE r.rule WHEN 'trim_whitespaces' THEN {_trim_sql('c.v')}
                     WHEN 'remove_extra_whitespaces' THEN {_collapse_sql('c.v')} ELSE c.v END,
         c.rej OR (r.rule = 'skip_row_with_value' AND coalesce(contains(c.v, r.arg), false)),
         NOT c.rej,
         NOT c.rej AND r.rule <> 'skip_row_with_value' AND c.v IS DISTINCT FROM
           (CASE r.rule WHEN 'trim_whitespaces' THEN {_trim_sql('c.v')} ELSE {_collapse_sql('c.v')} END),
         NOT c.rej AND r.rule = 'skip_row_with_value' AND coalesce(contains(c.v, r.arg), false)
  FROM chain c JOIN r ON r.ColName = c.col AND r.pos = c.pos + 1)
"""


def cleansed_sql(source: str) -> str:
    """``source`` with cleaned columns fn/ln/addr and a ``rejected`` flag (DuckDB)."""
    return f"""
{_rule_chain_sql(source)},
last AS (SELECT rid, col, arg_max(v, pos) AS v, bool_or(rej) AS rej FROM chain GROUP BY rid, col),
wide AS (
  SELECT rid, bool_or(rej) AS rejected,
         max(v) FILTER (WHERE col = 'FirstName') AS fn, max(v) FILTER (WHERE col = 'LastName') AS ln,
         max(v) FILTER (WHERE col = 'Address') AS addr
  FROM last GROUP BY rid)
SELECT s.*, w.fn, w.ln, w.addr, w.rejected FROM src s JOIN wide w USING (rid)
"""


PERSON_CLEANSE_ACCEPTED_SQL = f"""
SELECT ID, fn AS FirstName, ln AS LastName, addr AS Address
FROM ({cleansed_sql('people')}) WHERE NOT rejected
"""

PERSON_CLEANSE_QUARANTINED_SQL = f"""
SELECT ID, FirstName, LastName, Address FROM ({cleansed_sql('people')}) WHERE rejected
"""

PERSON_CLEANSE_CONFIG_JSON_SQL = f"""
SELECT ID, {_trim_sql('FirstName')} AS FirstName, {_trim_sql('LastName')} AS LastName,
       {_collapse_sql(_trim_sql('Address'))} AS Address
FROM people WHERE NOT coalesce(contains(Address, '42'), false)
"""

RESOLVE_RULE_TABLE_SQL = r"""
WITH picked AS (
  SELECT ColName, "Order", max(FuncName) AS FuncName FROM cleansing_rules GROUP BY ColName, "Order")
SELECT ColName, "Order", FuncName,
       trim(CASE WHEN strpos(FuncName, ':') > 0 THEN split_part(FuncName, ':', 1) ELSE FuncName END) AS rule,
       CASE WHEN strpos(FuncName, ':') > 0 THEN trim(substr(FuncName, strpos(FuncName, ':') + 1)) END AS arg,
       row_number() OVER (PARTITION BY ColName ORDER BY "Order") AS position
FROM picked
"""

VALIDATE_RULE_TABLE_SQL = r"""
WITH r AS (
  SELECT DISTINCT ColName, "Order", FuncName,
         trim(CASE WHEN strpos(FuncName, ':') > 0 THEN split_part(FuncName, ':', 1) ELSE FuncName END) AS rule,
         CASE WHEN strpos(FuncName, ':') > 0 THEN trim(substr(FuncName, strpos(FuncName, ':') + 1)) END AS arg
  FROM cleansing_rules),
p AS (
  SELECT ColName, "Order", FuncName,
    CASE WHEN ColName NOT IN ('ID', 'FirstName', 'LastName', 'Address') THEN 'unknown_column'
         WHEN ColName = 'ID' THEN 'not_text_column'
         WHEN rule NOT IN ('trim_whitespaces', 'remove_extra_whitespaces', 'skip_row_with_value') THEN 'unknown_rule'
         WHEN rule = 'skip_row_with_value' AND coalesce(arg, '') = '' THEN 'bad_argument'
         WHEN rule <> 'skip_row_with_value' AND coalesce(arg, '') <> '' THEN 'bad_argument'
    END AS problem
  FROM r)
SELECT ColName, "Order", FuncName, problem IS NULL AS valid, problem FROM p
"""

TRIM_PERSON_FIELDS_SQL = f"""
SELECT ID, {_trim_sql('FirstName')} AS FirstName, {_trim_sql('LastName')} AS LastName,
       {_trim_sql('Address')} AS Address FROM people
"""

COLLAPSE_PERSON_FIELDS_SQL = f"""
SELECT ID, {_collapse_sql('FirstName')} AS FirstName, {_collapse_sql('LastName')} AS LastName,
       {_collapse_sql('Address')} AS Address FROM people
"""

DROP_PEOPLE_CONTAINING_SQL = """
SELECT * FROM people WHERE Address IS NULL OR NOT contains(Address, '42')
"""

FLAG_PEOPLE_CONTAINING_SQL = """
SELECT ID, FirstName, LastName,
       CASE WHEN contains(Address, '42') THEN 'FILTERED' ELSE Address END AS Address FROM people
"""

PERSON_DUPLICATE_IDS_SQL = """
SELECT ID, count(*) AS rows,
       count(DISTINCT (FirstName, LastName, Address)) AS distinct_rows
FROM people GROUP BY ID HAVING count(*) > 1
"""

RULE_IMPACT_REPORT_SQL = f"""
{_rule_chain_sql('people')}
SELECT r.ColName, r."Order", r.FuncName,
       count(*) FILTER (WHERE c.seen) AS rows_seen, count(*) FILTER (WHERE c.changed) AS rows_changed,
       count(*) FILTER (WHERE c.hit) AS rows_rejected
FROM chain c JOIN r ON r.ColName = c.col AND r.pos = c.pos
WHERE c.pos > 0 GROUP BY ALL
"""

# Writers return exactly the rows they were given.
PEOPLE_AS_READ_SQL = "SELECT ID, FirstName, LastName, Address FROM people"
PEOPLE_TWICE_SQL = "SELECT ID, FirstName, LastName, Address FROM people UNION ALL SELECT ID, FirstName, LastName, Address FROM people"
PEOPLE_WITH_NULL_UUID_SQL = "SELECT ID, FirstName, LastName, Address, CAST(NULL AS VARCHAR) AS UUID FROM people"


# Rules added on top of the rule table by the custom-rule job.
CUSTOM_RULE_ROWS = [
    ("FirstName", 50, "strip_accents"),
    ("LastName", 50, "title_case"),
    ("FirstName", 60, "skip_row_shorter_than: 2"),
    ("Address", 60, "skip_row_matching: ^[^0-9]"),
]


def custom_rule_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse people with the rule table extended by user-registered rules.

    ``strip_accents`` (a Python rule), ``title_case``, ``skip_row_shorter_than``
    and ``skip_row_matching`` are registered on a copy of the default
    vocabulary and used from rule rows like the built-in ones.
    """
    from tablewash.functions.custom_rules import extended_rules

    people = read_table(spark, data_dir, "people")
    extra = spark.createDataFrame(CUSTOM_RULE_ROWS, "ColName STRING, Order BIGINT, FuncName STRING")
    rules = read_table(spark, data_dir, "cleansing_rules").unionByName(extra)
    out = new_folder(spark, "custom_rule_cleanse")
    cleanse_to_tables(people, rules, f"{out}/accepted", f"{out}/quarantined", registry=extended_rules(), schema=PERSON_SCHEMA)
    return spark.read.parquet(f"{out}/accepted")


def collapse_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace rules on long free text: trim and collapse ``documents.text``.

    The same rule chain machinery as the person jobs, applied to documents of
    up to tens of thousands of words; every document is kept.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chains = C.chains_from_config({"text": ["trim_whitespaces", "remove_extra_whitespaces"]}, docs.schema)
    return C.cleanse_accepted(docs, chains)


COLLAPSE_DOCUMENT_TEXT_SQL = f"SELECT doc_id, {_collapse_sql('text')} AS text FROM documents"
