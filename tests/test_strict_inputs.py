"""Inputs that must fail or be rejected by name instead of losing rows."""

import bz2
import gzip

import pytest
from tablewash.operators.catalog import first_n
from tablewash.sinks.tables import table_has_rows
from tablewash.sources import files as FS

FILES = "file_name string, content binary"


def test_damaged_gzip_fails_by_name(spark):
    data = gzip.compress(b"ID\n1\n2\n" * 50)
    files = spark.createDataFrame([("a/cut.csv.gz", bytearray(data[:-12]))], FILES)
    with pytest.raises(Exception, match="cut.csv.gz"):
        FS.decompressed(files).collect()


def test_bzip2_is_inflated_and_others_refused(spark):
    files = spark.createDataFrame([("a/x.csv.bz2", bytearray(bz2.compress(b"ID\n1")))], FILES)
    assert bytes(FS.decompressed(files).first()["content"]) == b"ID\n1"
    other = spark.createDataFrame([("a/x.csv.zst", bytearray(b"?"))], FILES)
    with pytest.raises(Exception, match="x.csv.zst"):
        FS.decompressed(other).collect()


def test_negated_class_in_manifest(spark):
    files = spark.createDataFrame([(f"d/{n}.csv", bytearray(b"")) for n in "abc"], FILES)
    manifest = spark.createDataFrame([("d/[!a].csv",)], "pattern string")
    assert {r["file_name"] for r in FS.expand_manifest(manifest, files).collect()} == {"d/b.csv", "d/c.csv"}


def test_first_ids_among_many_copies(spark):
    rows = spark.createDataFrame([("a", "x")] * 40 + [("b", "y"), ("c", "z")], "id string, name string")
    assert [r["id"] for r in first_n(rows, 2).collect()] == ["a", "b"]
