import gzip

import pytest

from tablewash.sources import files as FS

# File contents made up for the tests, including a broken-line CSV field.
FILES = {
    "in/a.csv": b'ID,LAST_NAME,FIRST_NAME,ADDR,PHONE\n1,Lee,Ann,"5 Oak, Apt 2",555\n2,"O""Neil",,"l1\nl2",556\n',
    "in/b.csv": b"FIRST_NAME,ID,LAST_NAME\r\nCy,3,Ng\r\n",
    "in/c.csv.gz": gzip.compress(b"ID,ADDR\n4,x\n5\n"),
    "in/empty.csv": b"",
    "in/header_only.csv": b"ID,ADDR",
    "other/d.txt": b"one\rtwo\r\n\nthree",
}
MAPPING = {"ID": "ID", "FIRST_NAME": "FirstName", "LAST_NAME": "LastName", "ADDR": "Address"}


@pytest.fixture()
def files(spark):
    return spark.createDataFrame(list(FILES.items()), "file_name STRING, content BINARY")


def test_header_driven_rows(spark, files):
    rows = sorted(tuple(r) for r in FS.header_mapped_rows(files.filter("file_name like 'in/%'"), MAPPING).collect())
    assert rows == sorted([
        ("1", "Ann", "Lee", "5 Oak, Apt 2"),
        ("2", "", 'O"Neil', "l1\nl2"),
        ("3", "Cy", "Ng", None),
        ("4", None, None, "x"),
        ("5", None, None, ""),
    ])


def test_layouts(spark, files):
    got = {r.file_name: (r.columns, r.records, r.compressed) for r in FS.header_layouts(files).collect()}
    assert "in/empty.csv" not in got
    assert got["in/a.csv"] == (["ID", "LAST_NAME", "FIRST_NAME", "ADDR", "PHONE"], 2, False)
    assert got["in/c.csv.gz"] == (["ID", "ADDR"], 2, True)
    assert got["in/header_only.csv"] == (["ID", "ADDR"], 0, False)


def test_lines(spark, files):
    got = [(r.file_name, r.line_no, r.value) for r in FS.lines(FS.decompressed(files)).orderBy("file_name", "line_no").collect()]
    d = [(f, n, v) for f, n, v in got if f == "other/d.txt"]
    assert [v for _, _, v in d] == ["one", "two", "", "three"]
    assert [v for f, _, v in got if f == "in/c.csv.gz"] == ["ID,ADDR", "4,x", "5"]
    assert not [x for x in got if x[0] == "in/empty.csv"]
    assert [v for f, _, v in got if f == "in/a.csv"][2:4] == ['2,"O""Neil",,"l1', 'l2",556']


def test_patterns(spark, files):
    assert FS.match_files(files, "in/*.csv").count() == 4
    with pytest.raises(FS.NoFilesMatched):
        FS.match_files(files, "nowhere/*")
    manifest = FS.manifest_from_folders(files)
    assert sorted(r.pattern for r in manifest.collect()) == ["in/*", "other/*"]
    assert FS.expand_manifest(manifest, files).count() == len(FILES)
    only_gz = spark.createDataFrame([("in/*.gz",)], "pattern STRING")
    assert [r.file_name for r in FS.expand_manifest(only_gz, files).collect()] == ["in/c.csv.gz"]


def test_real_files(spark, scratch):
    import os

    root = scratch.split(":", 1)[-1] if scratch.startswith("file:") else scratch
    os.makedirs(root)
    with open(os.path.join(root, "x.csv"), "wb") as fh:
        fh.write(b"a\nb\n")
    with gzip.open(os.path.join(root, "y.csv.gz"), "wb") as fh:
        fh.write(b"c\n")
    found = FS.binary_files(spark, root + "/*.csv*")
    assert sorted(r.value for r in FS.lines(FS.decompressed(found)).collect()) == ["a", "b", "c"]
    with pytest.raises(Exception):
        FS.binary_files(spark, root + "/*.none").count()


def test_uuid(spark, files):
    rows = FS.with_uuid(FS.header_mapped_rows(files, MAPPING)).collect()
    ids = [r.UUID for r in rows]
    assert len(set(ids)) == len(ids) and all(len(i) == 32 and i == i.lower() for i in ids)


def test_globs():
    import re

    assert re.match(FS.glob_to_regex("**/*.csv*"), "a/b/c.csv.gz")
    assert re.match(FS.glob_to_regex("**/*.csv*"), "c.csv")
    assert not re.match(FS.glob_to_regex("*.csv"), "a/c.csv")
    assert re.match(FS.glob_to_regex("in/{a,b}.csv"), "in/b.csv")
    assert not re.match(FS.glob_to_regex("in/[!a].csv"), "in/a.csv")


def test_read_text_lines_skips_each_header(spark, scratch):
    import os

    root = scratch.split(":", 1)[-1]
    os.makedirs(root)
    for name, body in [("a.csv", b"h\n1,a\n\n2,b\n"), ("b.csv", b"h\r\n3,c")]:
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
    got = sorted(r.value for r in FS.read_text_lines(spark, root + "/*.csv").collect())
    assert got == ["1,a", "2,b", "3,c"]


def test_tasks_share_a_text_file(spark, scratch):
    import os

    root = scratch.split(":", 1)[-1]
    os.makedirs(root)
    # Made up for the test: line ends of every kind, empty lines, lines equal to the header, a line longer than a part.
    ends = ["\n", "\r\n", "\n\n"]
    bodies = {"large.csv": "".join(f"{'h' if i % 50 == 0 else 'é' * (i % 23)}{ends[i % 3]}" for i in range(3000)) + "x" * 9000 + "\nlast",
              "small.txt": "h\n1\n", "one+ 100%.txt": "h", "nothing.csv": "", "blank.csv": "\nh\n2"}
    for name, body in bodies.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body.encode())
    with gzip.open(os.path.join(root, "packed.csv.gz"), "wb") as fh:
        fh.write(b"h\n3\n")
    expected = {(n, i, v) for n, b in (bodies | {"packed.csv.gz": "h\n3\n"}).items()
                for i, v in enumerate(b.replace("\r\n", "\n").removesuffix("\n").split("\n") if b else [], 1)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(root + "/large.csv").rdd.getNumPartitions() > 8
        for skip in (False, True):
            rows = FS.read_text_lines(spark, root + "/*", skip_header=skip).collect()
            got = [(os.path.basename(r.file_name), r.line_no, r.value) for r in rows]
            assert sorted(got) == sorted(x for x in expected if not skip or (x[1] > 1 and x[2]))
        only = FS.read_text_lines(spark, root + "/large.csv")
        plan = only._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
