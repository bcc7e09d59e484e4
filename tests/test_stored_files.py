"""Files in any compression, with damaged and unknown ones among them; all contents are made up for the test."""

import bz2
import gzip
import zlib

import pytest
from pyspark.sql import functions as F

from tablewash.plans.files import load_stored_files
from tablewash.sources import files as FS

PLAIN = b"LAST_NAME,ID\nDoe,1\n\"A\nB\",2\n"
FILES = {
    "a.csv": PLAIN, "a.CSV.GZ": gzip.compress(PLAIN), "b/a.csv.bz2": bz2.compress(PLAIN), "a.csv.deflate": zlib.compress(PLAIN),
    "no_ending": PLAIN, "empty.csv": b"", "empty.csv.gz": b"", "unpacks_to_nothing.deflate": zlib.compress(b""), "header.txt": b"ID\n",
    "cut.csv.gz": gzip.compress(PLAIN)[:-9], "cut.csv.bz2": bz2.compress(PLAIN)[:-5], "cut.deflate": zlib.compress(PLAIN)[:-5],
    "text.csv.gz": PLAIN, "a.csv.zst": PLAIN, "a.csv.Z": PLAIN,
}
REFUSED = {"cut.csv.gz", "cut.csv.bz2", "cut.deflate", "text.csv.gz", "a.csv.zst", "a.csv.Z"}


def table(spark, files):
    return spark.createDataFrame([(n, bytearray(c)) for n, c in files], "file_name string, content binary").repartition(3)


def test_bad_files_are_reported_and_the_others_load(spark, scratch):
    load_stored_files(table(spark, FILES.items()), f"{scratch}/t", f"{scratch}/refused")
    got = sorted((r.file_name, r.ID, r.FirstName, r.LastName) for r in spark.read.parquet(f"{scratch}/t").collect())
    good = ["a.csv", "a.CSV.GZ", "b/a.csv.bz2", "a.csv.deflate", "no_ending"]
    assert got == sorted((n, *r) for n in good for r in (("1", None, "Doe"), ("2", None, "A\nB")))
    refused = {r.file_name: r.error for r in spark.read.parquet(f"{scratch}/refused").collect()}
    assert set(refused) == REFUSED and all(refused.values())


def test_strict_reads_fail_with_the_name(spark):
    for name in REFUSED:
        with pytest.raises(Exception, match=name.replace(".", r"\.")):
            FS.decompressed(table(spark, [(name, FILES[name])])).collect()


def test_stated_compression_and_wildcards_in_folders(spark):
    files = table(spark, [("a1/bx/1.csv", gzip.compress(PLAIN)), ("a2/by/2.csv", gzip.compress(PLAIN)), ("a2/by/c/3.csv", PLAIN),
                          ("a2/bxx/4.csv", PLAIN), ("p/5.csv.gz", PLAIN), ("p/6.csv.gz", gzip.compress(PLAIN))])
    rows = [("a*/b?/*.csv", "gzip"), ("a2/*/*", "gzip"), ("p/5*", "none"), ("p/6*", None), ("none/*", "auto"), ("p/[!5]*", "odd")]
    manifest = spark.createDataFrame(rows, "pattern string, compression string")
    for at_once in (500, 2):
        named = FS.manifest_files(files, manifest, at_once)
        assert "Exchange" not in named._jdf.queryExecution().executedPlan().toString().replace("Exchange RoundRobin", "")
        got = [(r.file_name, r.error is None) for r in FS.unpacked(named, F.col("compression")).collect()]
        assert sorted(got) == [("a1/bx/1.csv", True), ("a2/bxx/4.csv", False), ("a2/by/2.csv", True), ("a2/by/2.csv", True),
                               ("p/5.csv.gz", True), ("p/6.csv.gz", False), ("p/6.csv.gz", True)]
    assert FS.manifest_files(files, manifest.limit(0)).collect() == []
