"""A price table that follows its source files over several runs; the files are made up for the test."""

from tablewash.plans.drive import follow_price_sheets, refused_price_sheets

HEAD = b"region,week,price\n"


class Drive:
    """A drive whose files can be changed and removed."""

    def __init__(self, spark, out):
        self.spark, self.out, self.files, self.feed = spark, out, {}, []

    def put(self, name, content, kind="text/csv"):
        self.files[name] = (content, kind)
        self.feed.append((len(self.feed) + 1, name, False))

    def remove(self, name):
        self.feed.append((len(self.feed) + 1, name, True))

    def run(self):
        make = self.spark.createDataFrame
        catalog = make([(n, k) for n, (_, k) in self.files.items()] * 2, "id string, mimeType string")
        blobs = make([(n, bytearray(c)) for n, (c, _) in self.files.items() if c is not None], "id string, content binary")
        changes = make([(s, n, r, None) for s, n, r in self.feed], "seq bigint, fileId string, removed boolean, time timestamp")
        return follow_price_sheets(catalog, changes, blobs, self.out)

    def rows(self, name="prices", columns=("file_id", "region", "week", "price")):
        return sorted(map(tuple, self.spark.read.parquet(f"{self.out}/{name}").select(*columns).collect()))

    def refused(self):
        return {r.file_id for r in refused_price_sheets(self.spark, self.out).collect()}


def test_rows_follow_their_files(spark, scratch):
    drive = Drive(spark, scratch)
    drive.put("a", HEAD + b"north,1,2.5\r\nnorth,1,2.5\n\n\"s, \"\"x\"\"\", +2 ,1e1\n")
    drive.put("b", b"price,more,week,region\n1,x,7,west\n1,x,7\n,x,7,west\nNaN,x,7,west\n1e999,x,7,w\n1,x,7.0,w\n2,x,9223372036854775808,w\n")
    drive.put("twice", b"region,week,week,price\na,1,1,1\n")
    drive.put("case", b"Region,week,price\na,1,1\n")
    drive.put("latin", HEAD + "é,1,1\n".encode("latin-1"))
    drive.put("open", HEAD + b"a,1,1\n\"b,2,2\n")
    drive.put("empty", b"")
    drive.put("header", HEAD)
    drive.put("text", HEAD + b"t,1,1\n", "text/plain")
    drive.put("no bytes", None)
    drive.files["never mentioned"] = (HEAD + b"quiet,3,3", "text/csv")
    assert drive.run() == 9
    first = [("a", 's, "x"', 2, 10.0), ("a", "north", 1, 2.5), ("a", "north", 1, 2.5)]
    assert drive.rows() == sorted([*first, ("b", "west", 7, 1.0), ("never mentioned", "quiet", 3, 3.0)])
    assert len(drive.rows("quarantine", ("file_id", "record"))) == 6
    assert drive.refused() == {"twice", "case", "latin", "open"}
    assert drive.run() == 0

    drive.put("b", HEAD + b"east,8,4\n")
    drive.put("case", HEAD + b"fixed,1,1\n")
    drive.put("a", HEAD + b"\"broken,1,1\n")
    drive.remove("never mentioned")
    del drive.files["empty"]
    assert drive.run() == 5
    assert drive.rows() == [("b", "east", 8, 4.0), ("case", "fixed", 1, 1.0)]
    assert drive.rows("quarantine", ("file_id",)) == []
    assert drive.refused() == {"twice", "latin", "open", "a"}
    drive.put("a", HEAD + b"back,1,1\n")
    assert drive.run() == 1 and ("a", "back", 1, 1.0) in drive.rows()


def test_nothing_to_load(spark, scratch):
    drive = Drive(spark, scratch)
    drive.put("text", HEAD, "text/plain")
    assert drive.run() == 0 and drive.refused() == set()
