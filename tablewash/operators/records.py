"""Parsing delimited lines into typed records.

Input is a *line table*: ``file_name, line_no, value`` with 1-based line
numbers, as produced by :mod:`tablewash.sources.files` from real files.  Line 1
of each file is a header; empty lines are skipped.

Three parsers share one record layout (a list of ``(name, kind)`` with kind
``long``, ``double``, ``string`` or one of the SQL types in ``_typed``):

* strict: split on every comma with no quoting; at least as many fields as
  the layout, extras ignored; typed fields must parse.  A file with any bad
  line is refused whole.
* lenient: a message is kept only if its first field is an integer; missing
  fields are NULL and extras ignored.
* csv: RFC 4180 quoting, exactly as many fields as the layout, an empty field
  loads as NULL; decimals may not be infinite.

Everything is column expressions: no Python runs on the executors, and the
only shuffle is the small per-file verdict used to refuse whole files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.functions.delimited import (
    csv_fields_well_formed,
    field,
    split_csv,
    split_plain,
    unquote_csv,
)
from tablewash.functions.numbers import parse_date, parse_decimal, parse_double, parse_long
from tablewash.operators.common import keep_filters_above

Layout = list[tuple[str, str]]

PERSON_LAYOUT: Layout = [("ID", "long"), ("FirstName", "string"), ("LastName", "string"), ("Address", "string")]

SALES_LAYOUT: Layout = [
    ("Index", "long"),
    ("Date", "string"),
    ("AveragePrice", "double"),
    ("TotalVolume", "double"),
    ("N4046", "double"),
    ("N4225", "double"),
    ("N4770", "double"),
    ("TotalBags", "double"),
    ("SmallBags", "double"),
    ("LargeBags", "double"),
    ("XLargeBags", "double"),
    ("type", "string"),
    ("year", "long"),
    ("region", "string"),
]

SQL_TYPES = {"long": "bigint", "double": "double", "string": "string"}


def layout_schema(layout: Layout) -> str:
    """The Spark DDL schema of a record layout."""
    return ", ".join(f"`{n}` {SQL_TYPES[k]}" for n, k in layout)


def _typed(raw: Column, kind: str) -> Column:
    if kind == "long":
        return parse_long(raw)
    if kind == "double":
        return parse_double(raw)
    if kind in ("int", "smallint", "tinyint"):
        return parse_long(raw, kind)
    if kind.startswith("decimal"):
        return parse_decimal(raw, kind)
    if kind == "date":
        return parse_date(raw)
    if kind == "string":
        return raw
    raise ValueError(f"no text format for columns of type {kind}")


def schema_layout(schema: T.StructType) -> Layout:
    """The record layout of a table's columns, in their own types."""
    kinds = {sql: kind for kind, sql in SQL_TYPES.items()}
    return [(f.name, kinds.get(f.dataType.simpleString(), f.dataType.simpleString())) for f in schema.fields]


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop line 1 of each file (the header) and empty lines."""
    return lines.filter((F.col("line_no") > 1) & (F.col("value") != ""))


def _typed_step(df: DataFrame, layout: Layout, parts: str, passthrough: list[str]) -> DataFrame:
    """Project the typed fields from an array column, once each, as ``__t<i>``."""
    typed = []
    for i, (_, kind) in enumerate(layout):
        raw = field(F.col(parts), i)
        typed.append(_typed(raw, kind).alias(f"__t{i}"))
    return df.select(*passthrough, parts, *typed)


def _finish(df: DataFrame, layout: Layout, ok: Column, passthrough: list[str]) -> DataFrame:
    """Select ``ok`` and the typed fields (NULL where not ok), under their names."""
    with_ok = df.withColumn("ok", F.coalesce(ok, F.lit(False)))
    cols = [F.when(F.col("ok"), F.col(f"__t{i}")).alias(n) for i, (n, _) in enumerate(layout)]
    return with_ok.select(*passthrough, "ok", *cols)


def typed_columns(rows: DataFrame, layout: Layout, parts: str, keep: list[str]) -> DataFrame:
    """``ok`` and the typed fields of text fields in layout order, which must all be there; numbers must be finite."""
    typed = _typed_step(rows, layout, parts, keep)
    checks = [F.get(F.col(parts), i).isNotNull() if k == "string" else F.abs(F.col(f"__t{i}")) < F.lit(float("inf")) if k == "double"
              else F.col(f"__t{i}").isNotNull() for i, (_, k) in enumerate(layout)]
    return _finish(typed, layout, reduce(lambda a, b: a & b, checks), keep)


def parse_strict(lines: DataFrame, layout: Layout, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Each data line with ``ok`` and its typed fields (NULL when not ok).

    Each step is its own projection so the split and every field parse are
    evaluated once per line; the optimizer keeps non-trivial expressions from
    being duplicated when it merges projections.
    """
    passthrough = [*keep, "value"]
    split = data_lines(lines).select(*passthrough, split_plain(F.col("value")).alias("__parts"))
    typed = _typed_step(split, layout, "__parts", passthrough)
    checks = [F.size("__parts") >= len(layout)] + [
        F.col(f"__t{i}").isNotNull() for i, (_, k) in enumerate(layout) if k != "string"
    ]
    return _finish(typed, layout, reduce(lambda a, b: a & b, checks), passthrough)


def with_file_verdict(parsed: DataFrame) -> DataFrame:
    """Add ``file_ok``: whether every parsed line of the same file is ok.

    The bad files are found by a distinct over the bad lines only (usually a
    small set that adaptive execution broadcasts); the lines are never grouped
    by file, so one huge file cannot overload a task.
    """
    bad_files = parsed.filter(~F.col("ok")).select("file_name").distinct().withColumn("file_bad", F.lit(True))
    return parsed.join(bad_files, "file_name", "left").withColumn(
        "file_ok", F.col("file_bad").isNull()
    ).drop("file_bad")


def accepted_files(parsed: DataFrame) -> DataFrame:
    """Parsed lines of files whose every line is ok."""
    bad_files = parsed.filter(~F.col("ok")).select("file_name").distinct()
    return parsed.join(bad_files, "file_name", "left_anti")


def refused_files(parsed: DataFrame) -> DataFrame:
    """One row per refused file with its number of bad lines and the first bad line."""
    return (
        parsed.filter(~F.col("ok"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
    )


def file_report(parsed: DataFrame) -> DataFrame:
    """Per file: data lines, bad lines, the first bad line and whether it loads.

    One aggregation with map-side partial counts, so a huge file is not a
    hot task.
    """
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("ok")).alias("bad_lines"),
        F.min(F.when(~F.col("ok"), F.col("line_no"))).alias("first_bad_line"),
        F.bool_and("ok").alias("loaded"),
    )


def parse_lenient(values: DataFrame, layout: Layout, value: str = "value") -> DataFrame:
    """Messages parsed leniently: kept when field 0 is a 64-bit integer.

    Fields beyond the message are NULL; extra fields are ignored; the value is
    never split on line breaks.  Adds the layout's columns to ``values``.
    """
    passthrough = list(values.columns)
    split = values.select(*passthrough, split_plain(F.col(value)).alias("__parts"))
    typed = keep_filters_above(_typed_step(split, layout, "__parts", passthrough))
    return typed.filter(F.col("__t0").isNotNull()).select(
        *passthrough, *[F.col(f"__t{i}").alias(n) for i, (n, _) in enumerate(layout)]
    )


def lenient_rejects(values: DataFrame, value: str = "value") -> DataFrame:
    """The messages :func:`parse_lenient` drops, unchanged."""
    return values.filter(parse_long(F.get(split_plain(F.col(value)), 0)).isNull())


def reject_kinds(rejects: DataFrame, value: str = "value") -> DataFrame:
    """Rejected messages counted by kind: ``empty``, ``header`` (first field
    is ``ID`` in any case), ``overflow`` (an integer beyond 64 bits) or
    ``not_integer``."""
    from tablewash.functions.numbers import INTEGER_PATTERN
    from tablewash.functions.text import strip_py

    first = F.get(split_plain(F.col(value)), 0)
    kind = (
        F.when(F.col(value) == "", F.lit("empty"))
        .when(F.lower(strip_py(first)) == "id", F.lit("header"))
        .when(first.rlike(INTEGER_PATTERN), F.lit("overflow"))
        .otherwise(F.lit("not_integer"))
    )
    return rejects.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("deliveries"))


def parse_csv_exact(lines: DataFrame, layout: Layout) -> DataFrame:
    """RFC 4180 lines with exactly the layout's field count; empty fields load as NULL."""
    passthrough = ["file_name", "line_no", "value"]
    raw = data_lines(lines).select(*passthrough, split_csv(F.col("value")).alias("__raw"))
    fields = raw.select(
        *passthrough,
        csv_fields_well_formed(F.col("__raw")).alias("__well"),
        F.size("__raw").alias("__n"),
        F.transform(unquote_csv(F.col("__raw")), lambda x: F.nullif(x, F.lit(""))).alias("__parts"),
    )
    typed = _typed_step(fields, layout, "__parts", passthrough + ["__well", "__n"])
    # Bulk CSV numbers allow exponent form and NaN, but not infinities.
    checks = [F.col("__well"), F.col("__n") == len(layout)] + [
        F.get(F.col("__parts"), i).isNull()
        | (F.col(f"__t{i}").isNotNull() & ((F.abs(F.col(f"__t{i}")) != F.lit(float("inf"))) if k == "double" else F.lit(True)))
        for i, (_, k) in enumerate(layout)
        if k != "string"
    ]
    return _finish(typed, layout, reduce(lambda a, b: a & b, checks), passthrough)


def rename_select(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapped columns under their new names and drop the others.

    A mapping entry whose source column is absent is ignored.
    """
    from tablewash.functions.columns import qcol

    return df.select(*[qcol(src).alias(dst) for src, dst in mapping.items() if src in df.columns])
