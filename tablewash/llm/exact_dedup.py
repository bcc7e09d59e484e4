"""Exact de-duplication by merging sorted runs of text digests up a tree.

Every scan partition makes a run: one entry per different text with the
identifier to keep and the number of rows seen.  Runs then meet in rounds of
``fan_in`` neighbours, and entries of equal digests merge, until one run is
left.  A run is spread over tasks by digest, so no task holds a whole run, and
a text that a third of all rows share enters each round at most once per run.

The way back goes through the first runs as well: the verdict on a digest is
sent to the runs that hold it and joined there, so that rows of a very frequent
text stay spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.staging import staged
from tablewash.session import read_table

#: Two texts count as equal when digest, length and a second hash agree.
_SAME = ["digest", "bytes", "second"]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """For every row, the identifier that stays for its text.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row per
    input row.  A null text equals the empty text.  Of equal texts the
    ``keep``-est (``largest`` or ``smallest``) identifier stays; rows without
    an identifier stay only if no equal text has one.  If the same identifier
    and text are repeated, exactly one of the rows is kept.  An empty table
    gives an empty result.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    # Nulls order first, so they need a flag that makes them lose either way.
    has_id = F.col("id").isNotNull() if keep == "largest" else F.col("id").isNull()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("bytes"),
            F.xxhash64(text).alias("second"),
        ),
        "digests",
    ).withColumn("run", F.shiftright("row", 33))  # the scan partition

    last = rows.agg(F.max("run")).first()[0] or 0
    runs = rows.groupBy("run", *_SAME).agg(
        best(F.struct(has_id.alias("has_id"), "id", "row")).alias("best"), F.count(F.lit(1)).alias("n"))
    merged = runs
    while last > 0:
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).alias("run"), *_SAME).agg(
            best("best").alias("best"), F.sum("n").alias("n"))
        last //= fan_in

    verdicts = merged.filter("n > 1").select(
        *_SAME, F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), "n")
    by_run = runs.select("run", *_SAME).join(verdicts, _SAME)
    grouped = F.col("n").isNotNull()
    return rows.join(by_run, ["run", *_SAME], "left").select(
        F.col("id").alias(id_col),
        F.when(grouped, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (~grouped | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table; the largest ``doc_id`` of equal texts stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
