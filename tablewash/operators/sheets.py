"""Typed records from headed CSV files that belong to someone else.

Such files come with columns in any order, with more columns than asked for,
or broken.  A file that can't be trusted is refused whole; in the others every
record is judged on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.delimited import split_csv, unquote_csv
from tablewash.operators import records as R
from tablewash.sources.files import raw_records

PRICE_LAYOUT: R.Layout = [("region", "string"), ("week", "long"), ("price", "double")]


def open_sheets(files: DataFrame, layout: R.Layout) -> DataFrame:
    """``file_name, header, records, error`` of every file of ``file_name, content``.

    ``error`` says why a file is refused: it isn't UTF-8, leaves a quote open, or
    its first record doesn't name every column of the layout exactly once.  An
    empty file holds no records and is fine.
    """
    text = F.col("content").cast("string")
    checks = files.select("file_name", F.when(~F.is_valid_utf8(text), "not UTF-8").when(
        F.regexp_count(text, F.lit('"')) % 2 == 1, "a quote is left open").alias("fault"), (F.length("content") > 0).alias("filled"), "content")
    found = raw_records(checks, "fault", "filled").withColumn("header", unquote_csv(split_csv(F.get("records", 0))))
    named = reduce(lambda a, b: a & b, [F.size(F.filter("header", lambda h: h == F.lit(name))) == 1 for name, _ in layout])
    wrong = F.col("filled") & ~F.coalesce(named, F.lit(False))
    names = ", ".join(name for name, _ in layout)
    return found.select("file_name", "header", F.slice("records", 2, 2_147_483_647).alias("records"),
                        F.coalesce("fault", F.when(wrong, F.lit(f"the header must name {names} once each"))).alias("error"))


def sheet_records(opened: DataFrame, layout: R.Layout) -> DataFrame:
    """``file_name, record, ok`` and the typed columns of every record in the files that aren't refused.

    A record is good if it has a field for every column, and its numbers are
    finite numbers of the column's type.
    """
    lines = opened.filter("error is null").select("file_name", "header", F.explode("records").alias("record"))
    split = lines.select("file_name", "header", "record", unquote_csv(split_csv(F.col("record"))).alias("fields"))
    places = [(F.array_position("header", F.lit(name)) - 1).cast("int") for name, _ in layout]
    ordered = split.select("file_name", "record", F.array(*[F.get("fields", p) for p in places]).alias("parts"))
    return R.typed_columns(ordered, layout, "parts", ["file_name", "record"])
