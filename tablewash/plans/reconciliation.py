"""Comparing a named warehouse table with everything that was delivered to it."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.numbers import parse_long
from tablewash.plans.files import PERSON_HEADER_MAPPING
from tablewash.session import new_folder, read_table, table_path
from tablewash.sources import files as FS


def _first_field(value: str) -> Column:
    return parse_long(F.substring_index(value, ",", 1))


def reconcile_persons(people: str, lines: DataFrame, files: DataFrame, messages: DataFrame, target: str, path: str | None = None) -> None:
    """Count, per person id, the records in the catalog table ``people`` and in each delivery.

    The result replaces the catalog table ``target``, which lies at ``path``, or
    where the warehouse puts it.  Records without an id within 64 bits are left
    out; a message that was delivered again counts once.
    """
    spark = lines.sparkSession
    found = {
        "table_rows": spark.table(people).select("ID"),
        "line_rows": lines.filter("line_no > 1").select(_first_field("value").alias("ID")),
        "csv_rows": FS.header_mapped_rows(files, PERSON_HEADER_MAPPING).select(parse_long("ID").alias("ID")),
        "message_rows": messages.select("message_id", _first_field("value").alias("ID")).distinct().select("ID"),
    }
    # Every source adds ones to its own column, so one aggregation with partial sums counts them all.
    marked = [rows.dropna().select("ID", *[F.lit(int(name == column)).cast("bigint").alias(column) for column in found])
              for name, rows in found.items()]
    counts = reduce(DataFrame.unionAll, marked).groupBy("ID").agg(*[F.sum(c).alias(c) for c in found])
    writer = counts.write.mode("overwrite").format("parquet")
    (writer.option("path", path) if path else writer).saveAsTable(target)


def person_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person id, how many records the person table, text files, CSV files and messages hold."""
    run = uuid.uuid4().hex[:12]
    people, target = f"people_{run}", f"person_sources_{run}"
    spark.catalog.createTable(people, table_path(data_dir, "people"), source="parquet")
    lines, files, messages = (read_table(spark, data_dir, name) for name in ("person_lines", "person_csv_files", "person_messages"))
    reconcile_persons(people, lines, files, messages, target, new_folder(spark, "person_source_reconciliation"))
    return spark.table(target)
