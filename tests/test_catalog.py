import datetime as dt

from tablewash.operators import catalog as K
from tablewash.operators import changes as CH

CATALOG = "id STRING, name STRING, mimeType STRING, parents ARRAY<STRING>"
FOLDER = K.FOLDER_TYPE


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG)


def test_types_and_manifest(spark):
    rows = [
        ("c", "c.csv", "text/csv", ["F"]), ("t", "t.txt", "text/plain", ["F"]),
        ("x", "x.xls", "application/vnd.ms-excel", ["F"]),
        ("y", "y.xlsx", "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet", ["G"]),
        ("z", "z.xlsb", "application/vnd.ms-excel.sheet.binary.macroenabled.12", None),
        ("p", "p.pdf", "application/pdf", ["F"]), ("F", "folder", FOLDER, ["root"]), ("c", "c.csv", "text/csv", ["F"]),
    ]
    cat = _catalog(spark, rows)
    assert K.allowed_types(cat).count() == 5
    assert [r.id for r in K.of_type(cat).collect()] == ["F"]
    manifests = {r.folder_id: (r.ids, r.files) for r in K.id_manifests(cat).collect()}
    assert manifests == {"F": ("c,t,x", 3), "G": ("y", 1), None: ("z", 1)}
    none = _catalog(spark, [("p", "p.pdf", "application/pdf", ["F"])])
    assert [tuple(r) for r in K.id_manifests(none).collect()] == [(None, "ignore", 0)]


def test_more_than_a_page_is_listed(spark):
    cat = _catalog(spark, [(f"id{i:04d}", f"n{i}", "text/csv", ["F"]) for i in range(250)])
    assert K.allowed_types(cat).count() == 250
    assert [r.id for r in K.first_n(cat, 3).collect()] == ["id0000", "id0001", "id0002"]


def test_paths_and_cycles(spark):
    rows = [
        ("A", "top", FOLDER, ["root"]), ("B", "mid", FOLDER, ["A"]), ("C", "leaf.csv", "text/csv", ["B"]),
        ("X", "x", FOLDER, ["Y"]), ("Y", "y", FOLDER, ["X"]), ("Z", "z.csv", "text/csv", ["X"]),
        ("N", "n", "text/csv", None), ("S", "self", FOLDER, ["S"]),
    ]
    got = {r.id: (r.path, r.depth, r.top_id) for r in K.full_paths(_catalog(spark, rows)).collect()}
    assert got["C"] == ("top/mid/leaf.csv", 3, "root")
    assert got["A"] == ("top", 1, "root")
    assert got["N"] == ("n", 1, None)
    assert got["Z"] == (None, None, "X")
    assert got["X"] == (None, None, "X")
    assert got["S"] == (None, None, "S")
    counts = {r.folder_id: (r.direct_files, r.files, r.subfolders) for r in K.tree_counts(_catalog(spark, rows)).collect()}
    assert counts["A"] == (0, 1, 1) and counts["B"] == (1, 1, 0)
    assert counts["X"] == (1, 1, 1) and counts["Y"] == (0, 1, 1)


def test_deep_chain_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [("f0", "f0", FOLDER, ["root"])]
    for i in range(1, 300):
        parent = f"f{rnd.randrange(i)}"
        rows.append((f"f{i}", f"f{i}", FOLDER if i % 3 else "text/plain", [parent]))
    by_id = {r[0]: r for r in rows}

    def brute(i):
        names, cur = [], i
        while cur in by_id:
            names.append(by_id[cur][1])
            cur = by_id[cur][3][0]
        return "/".join(reversed(names)), len(names), cur

    got = {r.id: (r.path, r.depth, r.top_id) for r in K.full_paths(_catalog(spark, rows)).collect()}
    assert got == {i: brute(i) for i in by_id}


def test_orphans(spark):
    rows = [
        ("F", "f", FOLDER, ["root"]), ("G", "g", FOLDER, ["root"]), ("a", "a", "text/csv", None),
        ("b", "b", "text/csv", ["missing"]), ("c", "c", "text/csv", ["d"]), ("d", "d", "text/csv", ["F"]),
        ("e", "e", "text/csv", ["F", "G"]), ("h", "h", "text/csv", []),
    ]
    got = {r.id: r.problem for r in K.orphans(_catalog(spark, rows)).collect()}
    assert got == {"a": "no_parent", "b": "unlisted_parent", "c": "parent_not_folder", "e": "several_parents", "h": "no_parent"}


def test_change_feed_poll(spark, scratch):
    t = dt.datetime(2026, 1, 5)
    schema = "seq BIGINT, fileId STRING, removed BOOLEAN, changeType STRING, time TIMESTAMP"
    log = spark.createDataFrame([(1, "a", False, "file", t), (2, None, False, "drive", t), (3, "b", False, "file", t),
                                 (4, "a", True, "file", t)], schema)
    cursor = CH.CursorStore(spark, f"{scratch}/cursor")
    assert CH.poll(log, cursor, f"{scratch}/p1") == (0, 4)
    assert [r.fileId for r in CH.read_polled(spark, f"{scratch}/p1").collect()] == ["a", "b", "a"]
    assert CH.poll(log, cursor, f"{scratch}/p2") == (4, 4)
    assert spark.read.parquet(f"{scratch}/p2").count() == 0
    more = log.unionByName(spark.createDataFrame([(5, "c", False, "file", t)], schema))
    assert CH.poll(more, cursor, f"{scratch}/p3") == (4, 5)
    assert [r.fileId for r in spark.read.parquet(f"{scratch}/p3").collect()] == ["c"]
    latest = {r.fileId: (r.last_seq, r.removed, r.changes) for r in CH.latest_per_file(log).collect()}
    assert latest == {"a": (4, True, 2), "b": (3, False, 1)}


def test_first_n_with_many_copies(spark):
    # Made-up listing where the smallest id is listed many times.
    rows = [("a", "n", "text/csv", ["F"])] * 50 + [(f"b{i}", "n", "text/csv", ["F"]) for i in range(5)]
    got = [r.id for r in K.first_n(_catalog(spark, rows), 3).collect()]
    assert got == ["a", "b0", "b1"]
    assert [r.id for r in K.first_n(_catalog(spark, rows[:50]), 3).collect()] == ["a"]


def test_nothing_loadable_lands_nothing(spark):
    cat = _catalog(spark, [("p", "p.pdf", "application/pdf", ["F"]), ("F", "f", FOLDER, ["root"])])
    blobs = spark.createDataFrame([("p", b"%PDF")], "id STRING, content BINARY")
    assert K.landing_rows(cat, blobs).count() == 0
    assert K.missing_bytes(cat, blobs).count() == 0


def test_landing_rows_and_missing_bytes(spark):
    cat = _catalog(spark, [("a", "a.csv", "text/csv", ["F"]), ("b", "b.txt", "text/plain", ["F"]),
                           ("a", "a.csv", "text/csv", ["F"])])
    blobs = spark.createDataFrame([("a", b"")], "id STRING, content BINARY")
    landed = [tuple(r) for r in K.landing_rows(cat, blobs).collect()]
    assert landed == [("a", "processed_file_a.csv", "text/csv", bytearray(b""))]
    assert [r.id for r in K.missing_bytes(cat, blobs).collect()] == ["b"]


def test_only_new_changes_land_and_a_repeated_poll_writes_once(spark, scratch):
    from tablewash.plans.drive import land_changes
    from tablewash.sinks.keyed import KeyedTable

    t = dt.datetime(2026, 1, 5)
    schema = "seq BIGINT, fileId STRING, removed BOOLEAN, changeType STRING, time TIMESTAMP"
    log = [(1, "a", False, "file", t), (2, "b", False, "file", t)]
    cat = _catalog(spark, [("a", "a.csv", "text/csv", ["F"]), ("b", "b.csv", "text/csv", ["F"])])
    cursor, landing = CH.CursorStore(spark, f"{scratch}/cursor"), KeyedTable(f"{scratch}/landing", ["id"], 4)
    old = spark.createDataFrame([("a", b"1"), ("b", b"1")], "id STRING, content BINARY")
    assert land_changes(spark.createDataFrame(log, schema), cat, old, cursor, landing) == (0, 2)
    new = spark.createDataFrame([("a", b"2"), ("b", b"2")], "id STRING, content BINARY")
    more = spark.createDataFrame([*log, (3, "b", False, "file", t)], schema)
    assert land_changes(more, cat, new, cursor, landing) == (2, 3)
    assert land_changes(more, cat, new, cursor, landing) == (3, 3)
    assert {r.id: bytes(r.content) for r in landing.read(spark).collect()} == {"a": b"1", "b": b"2"}

    for _ in range(2):  # the cursor of the first try was lost
        CH.poll(more, CH.CursorStore(spark, f"{scratch}/other-{_}"), f"{scratch}/polled")
    assert [r.seq for r in CH.read_polled(spark, f"{scratch}/polled").collect()] == [1, 2, 3]


def test_listing_leaves_nothing_out(spark, tmp_path):
    from tablewash.sinks import fs
    from tablewash.sources.catalog_fs import list_tree

    for folder in ("a b/_c", "empty", ".d"):
        (tmp_path / folder).mkdir(parents=True)
    for file in ("none.csv", "_x.txt", ".y", "a b/_c/z%20.PDF", ".d/w"):
        (tmp_path / file).write_bytes(b"" if file == "none.csv" else b"1")
    got = {r.id: (r.name, r.parents) for r in list_tree(spark, str(tmp_path)).collect()}
    want = {str(p.relative_to(tmp_path)) for p in tmp_path.rglob("*")}
    assert set(got) == want == {name for name, _ in fs.walk(str(tmp_path))}
    assert got["a b/_c/z%20.PDF"] == ("z%20.PDF", ["a b/_c"]) and got["empty"] == ("empty", ["root"])


def test_manifest_parts(spark):
    """Parts are full but for the last, in order, whatever the listing's order and repeats."""
    from tablewash.operators.catalog import manifest_parts

    ids = [f"id{i:03}" for i in range(25)]
    rows = [(i, "text/csv") for i in reversed(ids)] + [(ids[0], "text/csv"), ("x", "image/png")]
    files = spark.createDataFrame(rows, "id string, mimeType string").repartition(7)
    got = [tuple(r) for r in manifest_parts(files, size=10).orderBy("part").collect()]
    assert got == [(1, ",".join(ids[:10]), 10), (2, ",".join(ids[10:20]), 10), (3, ",".join(ids[20:]), 5)]
    assert [tuple(r) for r in manifest_parts(files.filter("id = 'x'")).collect()] == [(1, "ignore", 0)]
