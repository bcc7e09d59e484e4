"""Upserts into a Parquet table keyed by columns.

The table is partitioned into a fixed number of buckets by a hash of its key.
An upsert merges the new rows per key with a caller-supplied reduction.  Rows
with new keys are appended to their buckets; buckets in which an existing key
changes are merged and replaced with Spark's dynamic partition overwrite.

An upsert survives a stop at any moment.  The merged buckets are complete in
``.<name>.buckets`` before any of them is replaced, and the next upsert first
repeats an unfinished replacement from there.  The stopped batch can then be
given again: merging it twice changes nothing when the reduction is idempotent
(as "latest wins", max and OR reductions are).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.columns import qcol
from tablewash.sinks import fs
from tablewash.sinks.tables import StagedTable, staging_path

BUCKET = "bucket"


class KeyedTable:
    def __init__(self, path: str, keys: list[str], buckets: int = 64):
        self.path = path.rstrip("/")
        self.keys = keys
        self.buckets = buckets

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[qcol(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All rows; with ``schema``, a missing table reads as empty."""
        if schema is not None and not fs.exists(self.path):
            return spark.createDataFrame([], schema)
        return spark.read.parquet(self.path).drop(BUCKET)

    def read_buckets(self, spark: SparkSession, touched: list[int]) -> DataFrame:
        return spark.read.parquet(self.path).filter(F.col(BUCKET).isin(touched)).drop(BUCKET)

    def replace_buckets(self, rows: DataFrame, touched: list[int]) -> None:
        """Replace the given buckets with ``rows`` (which must cover exactly those buckets)."""
        self.finish_replacement(rows.sparkSession)
        self._install(rows.withColumn(BUCKET, self.bucket_of()), touched)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Let ``rows``, any number per key, take the place of all rows of the given ``keys``.

        A key without new rows disappears.  ``rows`` may only have these keys.
        """
        spark = rows.sparkSession
        self.finish_replacement(spark)
        named = keys.select(*[qcol(k) for k in self.keys]).distinct().withColumn(BUCKET, self.bucket_of())
        touched = sorted(r[0] for r in named.select(BUCKET).distinct().collect())
        new = rows.withColumn(BUCKET, self.bucket_of())
        if touched and fs.exists(self.path):
            old = spark.read.parquet(self.path).filter(F.col(BUCKET).isin(touched))
            new = old.join(named, [*self.keys, BUCKET], "left_anti").select(*new.columns).unionByName(new)
        if touched:
            self._install(new, touched)

    def upsert(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Merge ``rows`` into the table; returns the buckets it touched.

        ``merge`` takes rows with the table's columns and returns one row per
        key; it must be associative and idempotent.  Finding which keys exist
        reads only the key columns of the touched buckets.
        """
        spark = rows.sparkSession
        self.finish_replacement(spark)
        with StagedTable(merge(rows).withColumn(BUCKET, self.bucket_of()), self.path) as batch:
            touched = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())
            changed: list[int] = []
            if touched and fs.exists(self.path):
                old = spark.read.parquet(self.path).filter(F.col(BUCKET).isin(touched))
                hits = old.select(*[qcol(k) for k in self.keys], BUCKET).join(batch, [*self.keys, BUCKET], "left_semi")
                changed = sorted(r[0] for r in hits.select(BUCKET).distinct().collect())
            if changed:
                both = old.unionByName(batch).filter(F.col(BUCKET).isin(changed))
                self._install(merge(both.drop(BUCKET)).withColumn(BUCKET, self.bucket_of()), changed)
            if len(touched) > len(changed):
                batch.filter(~F.col(BUCKET).isin(changed)).write.mode("append").partitionBy(BUCKET).parquet(self.path)
        return touched

    @property
    def _waiting(self) -> str:
        parent, name = fs.parent_and_name(self.path)
        return f"{parent}/.{name}.buckets"

    def finish_replacement(self, spark: SparkSession) -> bool:
        """Repeat a replacement of buckets that a stopped job left unfinished; says whether there was one."""
        if not fs.exists(self._waiting):
            return False
        self._overwrite(spark)
        fs.move(self._waiting, staging_path(self.path, "replaced"))  # only the run that made it may remove it
        return True

    def _install(self, merged: DataFrame, touched: list[int]) -> None:
        """Write the merged buckets aside, then replace the table's with them."""
        spark = merged.sparkSession
        stage = staging_path(self.path, "upsert")
        try:
            merged.write.partitionBy(BUCKET).parquet(stage)
            emptied = [b for b in touched if not fs.exists(f"{stage}/{BUCKET}={b}")]
            if emptied:  # the table's buckets lose all their rows
                spark.createDataFrame([(b,) for b in emptied], f"{BUCKET} int").write.parquet(f"{stage}/_emptied")
        except BaseException:
            fs.delete_tree(stage)
            raise
        fs.move(stage, self._waiting)  # from here on the replacement will happen
        self._overwrite(spark)
        fs.delete_tree(self._waiting)

    def _overwrite(self, spark: SparkSession) -> None:
        if fs.folder_names(self._waiting, BUCKET + "="):
            rows = spark.read.parquet(self._waiting)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path)
        if fs.exists(f"{self._waiting}/_emptied"):
            for (bucket,) in spark.read.parquet(f"{self._waiting}/_emptied").collect():  # at most one per bucket
                part = f"{self.path}/{BUCKET}={bucket}"
                if fs.exists(part):
                    spark.createDataFrame([], spark.read.parquet(part).schema).write.mode("overwrite").parquet(part)


def latest_per_key(keys: list[str], order: list[F.Column]) -> Callable[[DataFrame], DataFrame]:
    """A merge keeping, per key, the row that is greatest by ``order``."""
    def merge(df: DataFrame) -> DataFrame:
        best = F.max_by(F.struct(*[qcol(c) for c in df.columns]), F.struct(*order))
        return df.groupBy(*[qcol(k) for k in keys]).agg(best.alias("__row")).select("__row.*")

    return merge
