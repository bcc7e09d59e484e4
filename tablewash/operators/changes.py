"""The drive change feed: ``seq, fileId, removed, changeType, time``.

Feed order is by ``seq`` (``time`` can run backwards).  A poll reads the
changes after a saved cursor and advances the cursor only after its output is
written, so a crash between the two repeats a poll instead of losing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.sinks import fs
from tablewash.sinks.tables import write_truncate

#: Partition column of polled changes: the cursor that the poll started from.
POLL = "after"


class CursorStore:
    """A saved feed position: a table to which every save adds a row.

    The greatest row counts, so a stop during a save, or a save repeated after
    a restart, never moves the position back.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, default: int = 0) -> int:
        if not fs.exists(self.path):
            return default
        saved = self.spark.read.schema("cursor BIGINT").parquet(self.path).agg(F.max("cursor")).first()[0]
        return default if saved is None else saved

    def save(self, cursor: int) -> None:
        self.spark.createDataFrame([(cursor,)], "cursor BIGINT").coalesce(1).write.mode("append").parquet(self.path)


def latest_per_file(changes: DataFrame) -> DataFrame:
    """Per non-NULL fileId: last seq, removed and time of that change, and the change count."""
    last = F.max_by(F.struct("seq", "removed", "time"), "seq")
    return (
        changes.filter(F.col("fileId").isNotNull())
        .groupBy("fileId")
        .agg(last.alias("__last"), F.count(F.lit(1)).alias("changes"))
        .select(
            "fileId",
            F.col("__last.seq").alias("last_seq"),
            F.col("__last.removed").alias("removed"),
            F.col("__last.time").alias("last_time"),
            "changes",
        )
    )


def changed_ids(changes: DataFrame) -> DataFrame:
    """The distinct non-NULL file ids mentioned by the feed."""
    return changes.filter(F.col("fileId").isNotNull()).select("fileId").distinct()


def poll(changes: DataFrame, cursor: CursorStore, output: str) -> tuple[int, int]:
    """Add the changes after the saved cursor (non-NULL fileIds) to ``output``
    and advance the cursor.  Returns (old cursor, new cursor).

    The new cursor is the greatest seq present at the start, NULL fileIds
    included; changes that arrive meanwhile wait for the next poll.  It is saved
    only after the output is written, and a poll repeated from the same cursor
    replaces its own part of the output.
    """
    start = cursor.load()
    top = changes.filter(F.col("seq") > start).agg(F.max("seq")).first()[0]
    new = start if top is None else top
    found = changes.filter((F.col("seq") > start) & (F.col("seq") <= new) & F.col("fileId").isNotNull())
    write_truncate(found.select("seq", "fileId"), f"{output}/{POLL}={start}")
    if new != start:
        cursor.save(new)
    return start, new


def read_polled(spark: SparkSession, output: str) -> DataFrame:
    """Polled changes in feed order."""
    return spark.read.parquet(output).drop(POLL).orderBy("seq")
