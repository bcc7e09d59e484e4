"""Jobs that are stopped between any two steps and started again lose nothing."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tablewash.operators.changes import CursorStore
from tablewash.sinks import fs, tables
from tablewash.sinks.keyed import BUCKET, KeyedTable, latest_per_key

SCHEMA = "k BIGINT, v STRING, t BIGINT"


class Stopped(BaseException):
    """Stands for the end of the process."""


@pytest.fixture()
def stop_after(monkeypatch):
    """Run a job until its n-th step that changes files; nothing works after that.  False when it ends before."""
    def run(job, steps):
        left = [steps]

        def limited(step):
            def call(*args, **kwargs):
                if not left[0]:
                    raise Stopped
                left[0] -= 1
                return step(*args, **kwargs)
            return call

        with monkeypatch.context() as patch:
            for owner, name in ((fs, "move"), (fs, "delete_tree"), (DataFrameWriter, "parquet")):
                patch.setattr(owner, name, limited(getattr(owner, name)))
            try:
                job()
            except Stopped:
                return True
        return False

    return run


def table(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def content(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).select("k", "v", "t").collect()))


def test_replaced_table(spark, scratch, stop_after):
    """After a stop the old or the new rows are there, and repeating the job gives the new ones."""
    old, new = table(spark, (1, "a", 1), (2, "b", 1)), table(spark, (3, "c", 1))
    for steps in range(20):
        path = f"{scratch}/t{steps}"
        tables.write_truncate(old, path)
        stopped = stop_after(lambda: tables.write_truncate(new, path), steps)
        tables.finish_replacement(path)
        assert content(spark, path) in (content_of(old), content_of(new))
        tables.write_truncate(new, path)
        assert content(spark, path) == content_of(new)
        if not stopped:
            break
    assert 3 <= steps < 20


def content_of(rows):
    return sorted(map(tuple, rows.collect()))


def test_stop_while_the_table_is_overwritten(spark, scratch, monkeypatch):
    """Even rows that are gone from the table come back, also for a job that adds to them."""
    path = f"{scratch}/t"
    tables.write_truncate(table(spark, (1, "a", 1)), path)

    def half(path):
        table(spark).write.mode("overwrite").parquet(path)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_take_place", half)
        with pytest.raises(Stopped):
            tables.write_truncate(table(spark, (2, "b", 1)), path)
    assert content(spark, path) == []
    tables.write_append(table(spark, (3, "c", 1)), path)
    assert content(spark, path) == [(2, "b", 1), (3, "c", 1)]


def test_upsert(spark, scratch, stop_after):
    merge = latest_per_key(["k"], ["t"])
    first = table(spark, *((k, "old", 1) for k in range(20)))
    batch = table(spark, *((k, "new", 2) for k in range(10, 30)))
    for steps in range(20):
        keyed = KeyedTable(f"{scratch}/u{steps}", ["k"], buckets=3)
        keyed.upsert(first, merge)
        stopped = stop_after(lambda: keyed.upsert(batch, merge), steps)
        keyed.upsert(batch, merge)
        assert content(spark, keyed.path) == [(k, *(("old", 1) if k < 10 else ("new", 2))) for k in range(30)]
        if not stopped:
            break
    assert 4 <= steps < 20


def test_stop_between_two_buckets(spark, scratch, monkeypatch):
    """A bucket that was removed but not yet replaced is restored by the next upsert, whatever its rows."""
    merge, keyed = latest_per_key(["k"], ["t"]), KeyedTable(f"{scratch}/u", ["k"], buckets=2)
    keyed.upsert(table(spark, *((k, "old", 1) for k in range(20))), merge)

    def half(self, session):
        lost = spark.read.parquet(self.path).filter(f"{BUCKET} = 0")
        spark.createDataFrame([], lost.drop(BUCKET).schema).write.mode("overwrite").parquet(f"{self.path}/{BUCKET}=0")
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_overwrite", half)
        with pytest.raises(Stopped):
            keyed.upsert(table(spark, *((k, "new", 2) for k in range(20))), merge)
    assert keyed.read(spark).count() < 20
    keyed.upsert(table(spark, (99, "other", 1)), merge)
    assert content(spark, keyed.path) == [*((k, "new", 2) for k in range(20)), (99, "other", 1)]


def test_emptied_buckets(spark, scratch):
    keyed = KeyedTable(f"{scratch}/u", ["k"], buckets=2)
    keyed.upsert(table(spark, *((k, "old", 1) for k in range(20))), latest_per_key(["k"], ["t"]))
    keyed.replace_buckets(table(spark), [1])
    assert 0 < keyed.read(spark).count() < 20
    keyed.replace_buckets(table(spark), [0, 1])
    assert keyed.read(spark).count() == 0


def test_cursor_never_moves_back(spark, scratch, stop_after):
    cursor = CursorStore(spark, f"{scratch}/cursor")
    assert cursor.load() == 0
    for new in (5, 9):
        before = cursor.load()
        assert stop_after(lambda: cursor.save(new), 0)
        assert cursor.load() == before
        cursor.save(new)
        cursor.save(before)  # an older save that is repeated late
        assert cursor.load() == new
