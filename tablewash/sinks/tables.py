"""Write modes for Parquet tables stored at a path.

* append: add rows; a rerun duplicates them.
* truncate: replace the rows.  New rows are written to a hidden sibling folder
  first, so a failed job leaves the old rows in place.  An empty input leaves
  an empty table.
* if_empty: write only into a missing or row-less target, else refuse.
* target_schema: no declared schema; conform rows by name to the existing
  target and replace its rows.

A declared schema creates the table when it is missing: rows are selected in
schema order with strict casts (missing columns become NULL, extra columns are
an error).

A replacement survives a stop at any moment.  The complete new content lies in
``.<name>.next`` until it has taken the table's place; whoever writes to the
table next, or calls :func:`finish_replacement`, first repeats an unfinished
replacement from there.  One job at a time may write to a table.  Readers that
must never see a table without rows need a transactional table format.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewash.functions.columns import qcol
from tablewash.sinks import fs
from tablewash.sinks.schema import SchemaError, conform, conform_columns, parse_schema


class TargetError(RuntimeError):
    """The target table is in a state the write mode does not accept."""


def table_exists(path: str) -> bool:
    """Whether a table folder exists at ``path``."""
    return fs.exists(path)


def table_has_rows(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` exists and holds at least one row."""
    if not fs.exists(path):
        return False
    try:
        return not spark.read.parquet(path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a folder without data files
            return False
        raise


def _prepare(df: DataFrame, schema) -> DataFrame:
    return conform(df, parse_schema(schema)) if schema is not None else df


def staging_path(path: str, tag: str) -> str:
    """A fresh hidden sibling of ``path`` (Spark readers skip names starting with '.')."""
    parent, name = fs.parent_and_name(path)
    return f"{parent}/.{name}.{tag}-{uuid.uuid4().hex[:12]}"


def _next(path: str) -> str:
    """Where the complete new content of ``path`` waits to take its place."""
    parent, name = fs.parent_and_name(path)
    return f"{parent}/.{name}.next"


def replace_folder(path: str, produce: Callable[[str], None]) -> None:
    """Run ``produce(stage)`` to fill a staging folder, then put its content at ``path``.

    If ``produce`` fails, the staging folder (made here) is removed and the
    existing folder is untouched.  An existing folder must be a Parquet table.
    """
    finish_replacement(path)
    stage = staging_path(path, "staging")
    try:
        produce(stage)
    except BaseException:
        fs.delete_tree(stage)
        raise
    fs.move(stage, _next(path))  # from here on the replacement will happen
    if _take_place(path):
        fs.delete_tree(_next(path))


def _take_place(path: str) -> bool:
    """Bring the waiting content to ``path``; says whether it also stays where it waited."""
    if not fs.exists(path):
        fs.move(_next(path), path)
        return False
    spark = SparkSession.active()
    spark.read.parquet(_next(path)).write.mode("overwrite").parquet(path)
    return True


def finish_replacement(path: str) -> bool:
    """Repeat a replacement of ``path`` that a stopped job left unfinished; says whether there was one.

    All writers call this first.  Call it before reading a table whose last
    writer may have been stopped.  What a stopped job left behind is kept under
    another hidden name, as only its own run may remove it.
    """
    if not fs.exists(_next(path)):
        return False
    if _take_place(path):
        fs.move(_next(path), staging_path(path, "replaced"))
    return True


def write_append(df: DataFrame, path: str, schema=None) -> None:
    """Add rows to the table at ``path`` (created from ``schema`` when given and missing)."""
    finish_replacement(path)
    _prepare(df, schema).write.mode("append").parquet(path)


def write_truncate(df: DataFrame, path: str, schema=None) -> None:
    """Replace the rows of the table at ``path``; a failed job keeps the old rows."""
    out = _prepare(df, schema)
    replace_folder(path, lambda stage: out.write.mode("errorifexists").parquet(stage))


def write_if_empty(df: DataFrame, path: str, schema=None) -> None:
    """Write rows only into a missing or empty table; refuse a table with rows."""
    spark = df.sparkSession
    finish_replacement(path)
    if table_has_rows(spark, path):
        raise TargetError(f"target {path} already has rows")
    out = _prepare(df, schema)
    if fs.exists(path):
        # An existing but empty table: replace it so its schema follows the declaration.
        write_truncate(out, path)
    else:
        out.write.mode("errorifexists").parquet(path)


def target_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema of the existing table at ``path``; fails when it is missing."""
    finish_replacement(path)
    if not fs.exists(path):
        raise TargetError(f"target {path} does not exist")
    return spark.read.parquet(path).schema


def write_target_schema(df: DataFrame, path: str) -> None:
    """Conform rows by name (ignoring case) to the existing target and replace its rows."""
    schema = target_schema(df.sparkSession, path)
    write_truncate(conform(df, schema, ignore_case=True), path)


class StagedSides:
    """Rows written once, partitioned by a side column, into a hidden staging folder.

    Each side can then be counted cheaply, installed as a table (replacing
    it), appended to a table, or discarded, without another pass over the
    input.  Use as a context manager so the staging folder is always removed.
    """

    def __init__(self, df: DataFrame, side_column: str, near: str, schema=None):
        self.spark = df.sparkSession
        self.side_column = side_column
        if schema is not None:
            body = conform_columns(df, parse_schema(schema), exclude=(side_column,))
            df = df.select(*body, qcol(side_column))
        self.value_schema = df.drop(side_column).schema
        self.stage = staging_path(near, "sides")
        try:
            df.write.mode("errorifexists").partitionBy(side_column).parquet(self.stage)
        except BaseException:
            fs.delete_tree(self.stage)
            raise

    def __enter__(self) -> StagedSides:
        return self

    def __exit__(self, *exc) -> None:
        self.discard()

    def part(self, side: str) -> str:
        return f"{self.stage}/{self.side_column}={side}"

    def has(self, side: str) -> bool:
        return fs.exists(self.part(side))

    def read(self, side: str) -> DataFrame:
        if self.has(side):
            return self.spark.read.schema(self.value_schema).parquet(self.part(side))
        return self.spark.createDataFrame([], self.value_schema)

    def count(self, side: str) -> int:
        return self.read(side).count() if self.has(side) else 0

    def install(self, side: str, target: str) -> None:
        """Replace ``target`` with this side (an empty table when the side has no rows)."""
        def produce(dest):
            if self.has(side):
                fs.move(self.part(side), dest)
            else:
                self.spark.createDataFrame([], self.value_schema).write.parquet(dest)

        replace_folder(target, produce)

    def append_to(self, side: str, target: str) -> None:
        """Add this side's files to ``target`` (created if missing)."""
        finish_replacement(target)
        if self.has(side):
            fs.move_files_into(self.part(side), target)
        elif not fs.exists(target):
            self.spark.createDataFrame([], self.value_schema).write.parquet(target)

    def discard(self) -> None:
        fs.delete_tree(self.stage)


def write_sides(df: DataFrame, side_column: str, targets: dict[str, str], schema=None) -> None:
    """Write each side of ``df`` to its own table in one pass, replacing each.

    ``df`` carries a ``side_column`` whose values are the keys of ``targets``.
    A side with no rows yields an empty table with the same schema.
    """
    with StagedSides(df, side_column, list(targets.values())[0], schema) as staged:
        for side, target in targets.items():
            staged.install(side, target)


def export_csv(df: DataFrame, folder: str) -> None:
    """Publish rows as headed CSV in ``folder``; the folder appears only when complete.

    Values are quoted where needed with doubled inner quotes; leading and
    trailing whitespace is kept; NULL is written as an empty unquoted field
    and '' as ``""``, so reading back with :func:`read_exported_csv` tells them
    apart.
    """
    if fs.exists(folder):
        raise TargetError(f"destination {folder} already exists")

    def produce(stage):
        (
            df.write.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", '""')
            .option("lineSep", "\n")
            .csv(stage)
        )

    replace_folder(folder, produce)


# On reading, an unquoted empty field is reported by the CSV parser as this
# text, and a quoted empty field as '', so NULL and '' stay apart.
_UNQUOTED_EMPTY = "\u0000\u0001null\u0001\u0000"


def read_exported_csv(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read back a folder written by :func:`export_csv` with the same dialect."""
    return (
        spark.read.schema(parse_schema(schema))
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(folder)
    )


__all__ = [
    "SchemaError",
    "TargetError",
    "export_csv",
    "finish_replacement",
    "read_exported_csv",
    "replace_folder",
    "table_exists",
    "table_has_rows",
    "write_append",
    "write_if_empty",
    "write_sides",
    "StagedSides",
    "write_target_schema",
    "write_truncate",
]


class StagedTable:
    """``df`` written once to a hidden Parquet folder next to ``near``.

    Use it to compute an expensive frame once and read it several times
    (columnar, so later passes read only the columns they need), with the
    lineage cut.  The folder is removed when the ``with`` block ends, so
    every result derived from it must be written inside the block.
    """

    def __init__(self, df: DataFrame, near: str):
        self.spark = df.sparkSession
        self.path = staging_path(near, "stage")
        self.schema = df.schema
        try:
            df.write.mode("errorifexists").parquet(self.path)
        except BaseException:
            fs.delete_tree(self.path)
            raise

    def __enter__(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def __exit__(self, *exc) -> None:
        fs.delete_tree(self.path)
