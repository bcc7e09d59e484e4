"""Jobs over stored files: line reads, header-driven CSV loads and cleansing.

``person_csv_files`` is a file table (``file_name, content``), the same shape
Spark's ``binaryFile`` source yields for files on a file system.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.plans.people import cleanse_to_tables
from tablewash.session import new_folder, read_table
from tablewash.sinks import tables
from tablewash.sources import files as FS

# Header names of the person CSV files and the table columns they load into.
PERSON_HEADER_MAPPING = {"ID": "ID", "FIRST_NAME": "FirstName", "LAST_NAME": "LastName", "ADDR": "Address"}
PERSON_UUID_SCHEMA = "ID STRING, FirstName STRING, LastName STRING, Address STRING, UUID STRING"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_csv_files")


# Every file of the table, whatever its extension and case.
PERSON_CSV_PATTERN = "**"


def compressed_file_lines(spark: SparkSession, data_dir: str, pattern: str = PERSON_CSV_PATTERN) -> DataFrame:
    """Lines of every file matched by one pattern, gzip inflated by extension."""
    matched = FS.match_files(_files(spark, data_dir), pattern)
    return FS.lines(FS.decompressed(matched)).select("file_name", "value")


def manifest_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the files matched by a per-folder manifest of patterns."""
    files = _files(spark, data_dir)
    matched = FS.expand_manifest(FS.manifest_from_folders(files), files)
    return FS.lines(FS.decompressed(matched)).select("file_name", "value")


def csv_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-empty file: header columns, data record count, compressed flag."""
    return FS.header_layouts(_files(spark, data_dir))


def load_header_csv(files: DataFrame, target: str) -> None:
    """Header-driven load with a UUID per row, replacing ``target``."""
    rows = FS.with_uuid(FS.header_mapped_rows(files, PERSON_HEADER_MAPPING))
    tables.write_truncate(rows, target, schema=PERSON_UUID_SCHEMA)


def person_header_csv_load(spark: SparkSession, data_dir: str, pattern: str = PERSON_CSV_PATTERN) -> DataFrame:
    """Load every file matching ``pattern`` (failing when none does)."""
    target = new_folder(spark, "person_header_csv_load")
    load_header_csv(FS.match_files(_files(spark, data_dir), pattern), target)
    return spark.read.parquet(target)


def load_stored_files(files: DataFrame, target: str, refused: str, compression: Column | None = None) -> None:
    """Header-driven load of every file that can be unpacked, with its name, replacing ``target``.

    Files that can't be unpacked go to ``refused`` with the reason.  Each file is
    unpacked once.
    """
    with tables.StagedTable(FS.unpacked(files, compression), target) as opened:
        tables.write_truncate(FS.refused(opened), refused)
        readable = opened.filter(F.col("error").isNull() & (F.length("content") > 0))
        tables.write_truncate(FS.mapped_records(readable, PERSON_HEADER_MAPPING, keep_file_name=True), target)


def person_csv_to_clean_table(spark: SparkSession, data_dir: str, pattern: str = PERSON_CSV_PATTERN) -> DataFrame:
    """Header-driven load cleansed with the rule table; UUIDs are assigned
    before the split and written once, so both sides keep them."""
    out = new_folder(spark, "person_csv_to_clean_table")
    matched = FS.match_files(_files(spark, data_dir), pattern)
    rows = FS.with_uuid(FS.header_mapped_rows(matched, PERSON_HEADER_MAPPING))
    rules = read_table(spark, data_dir, "cleansing_rules")
    cleanse_to_tables(rows, rules, f"{out}/accepted", f"{out}/quarantined", schema=PERSON_UUID_SCHEMA)
    return spark.read.parquet(f"{out}/accepted")


def person_csv_quarantine_report(spark: SparkSession, data_dir: str, pattern: str = PERSON_CSV_PATTERN) -> DataFrame:
    """Per person CSV file and rule: rows the rule table's filters reject,
    each under its first rejecting filter."""
    from tablewash.operators import cleansing as C

    matched = FS.match_files(_files(spark, data_dir), pattern)
    rows = FS.header_mapped_rows(matched, PERSON_HEADER_MAPPING, keep_file_name=True)
    rules = read_table(spark, data_dir, "cleansing_rules")
    chains = C.chains_from_table(rules, rows.drop("file_name").schema)
    return C.quarantine_report(rows, chains, ["file_name"])
