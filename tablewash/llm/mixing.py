"""Mixing sources to target weights by Pareto order sampling.

A source's target, divided by its size, says how many copies of its documents
the mix takes on average.  Longer documents are taken more often than shorter
ones, so every document has its own expected number of copies.  The whole part
is certain.  The fraction is its chance to be taken once more: the document
draws a random number ``u`` and is ranked by its random odds ``u / (1 - u)``
divided by its inclusion odds, and documents enter in that order until the
source's remaining words are used up.

The order is that of a distributed sort, and running sums over its partitions
show where each source's words run out.  Only the next documents in line are
looked at one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewash.llm.staging import staged, uniform, word_count
from tablewash.session import read_table


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Target words of each source.

    ``sizes`` has ``source, weight, words``.  Sources share the sum of all
    words by weight; a target stops at ``most`` times its source's words and the
    excess is shared again by weight.  With sources in ascending order of the
    share at which they are full, that share is the largest of
    (words left after the full ones) / (weights left).
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("words") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    full, spent = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("words", "weight"))
    share = (F.sum("words").over(everything) - most * full) / (F.sum("weight").over(everything) - spent)
    return sizes.withColumn("share", share).withColumn("share", F.max("share").over(everything)).select(
        "source", "words",
        F.least(F.col("share") * F.col("weight"), most * F.col("words")).cast("double").alias("target"))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents in line that fit, until the gap is small; then the one that closes it best."""
    rows = rows.sort_values("place")
    gap, small, taken = float(rows["gap"].iloc[0]), float(rows["small"].iloc[0]), []
    for size in rows["size"]:
        taken.append(small < gap >= size)
        gap -= size * taken[-1]
    rest = (rows.loc[~np.array(taken), "size"] - gap).abs()
    if len(rest) and rest.min() < gap:
        taken[rows.index.get_loc(rest.idxmin())] = True
    return rows.loc[taken, ["row"]]


def _in_line(rows: DataFrame) -> DataFrame:
    """``source, row, size, rest, target`` with each row's ``place`` in its source and the words ``upto`` it, by rank.

    The sort deals the rows evenly to partitions, however many share a source or a rank.
    """
    placed = staged(rows.orderBy("source", "rank", "row").withColumn("at", F.monotonically_increasing_id()), "line").withColumn(
        "part", F.shiftright("at", 33))
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("words", "n")])
    so_far = Window.partitionBy("part", "source").orderBy("at")
    return placed.join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).select(
        "source", "row", "size", "rest", "target", (F.col("n_before") + F.row_number().over(so_far)).alias("place"),
        (F.col("words_before") + F.sum("size").over(so_far.rowsBetween(Window.unboundedPreceding, 0))).alias("upto"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", most: float = 3.0, seed: int = 0, look: int = 2000) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``id_col, source, size, source_size, target, expected, copies,
    taken, row``, one row per input row (``row`` numbers the input rows,
    ``expected`` is the expected number of copies).  Sources in code-point
    order, null last, weigh ``weights``, repeating.  Size is the number of words,
    0 for null.  No document is taken more than ``most`` times, a whole number.
    Where a source's words run out with more than a hundredth of its target
    open, as before a very long document, the next ``look`` documents that fit
    are taken; then one of them closes the gap as well as it can.  The draw depends on identifier and text length only, so
    reruns agree; repeated rows share a draw, and any of them may be taken.  An
    empty table gives an empty result.
    """
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col).cast("string")).alias("size"),
            uniform(F.col(id_col), F.length(text_col), seed=seed).alias("u"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "mix")
    length = F.col("size") / (F.col("size") + 500)  # from 0 for empty texts towards 1 for very long ones
    sums = rows.groupBy("source").agg(F.sum("size").alias("words"), F.sum(length * F.col("size")).alias("lengths"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sums.withColumn("weight", F.element_at(cycle, (nth % len(weights) + 1).cast("int")))
    ratio = F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0)
    plan = staged(
        source_targets(weighted, most).withColumn("ratio", ratio).join(
            sums.select(F.col("source").alias("s"), "lengths"), F.col("source").eqNullSafe(F.col("s"))).select(
            "s", "words", "target", "ratio", F.when(F.col("words") > 0, F.col("lengths") / F.col("words")).otherwise(0.0).alias("middle"),
            # As far as length may matter without taking a document too often.
            F.when(F.col("ratio") > 0, F.least(F.lit(1.0), most / F.col("ratio") - 1)).otherwise(0.0).alias("lean")),
        "targets")

    # Weighted by size, lengths lie around their middle, so the expected words add up to the target.
    expected = F.col("ratio") * (1 + F.col("lean") * (length - F.col("middle")))
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("expected", F.least(expected, F.lit(most)))
    planned = planned.withColumn("whole", F.floor(F.col("expected") + 1e-9)).withColumn("chance", F.col("expected") - F.col("whole"))
    rest = planned.groupBy(F.col("source").alias("s")).agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("rest"))
    rank = F.col("u") / (1 - F.col("u")) * (1 - F.col("chance")) / F.col("chance")
    open_rows = planned.filter("chance > 1e-9 and size > 0").join(rest, F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "row", "size", "rest", "target", rank.alias("rank"))
    line = staged(_in_line(open_rows), "in-line")

    first = line.filter("upto <= rest")
    ends = line.groupBy(F.col("source").alias("s")).agg(
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))), F.lit(0)).alias("last"),
        (F.first("rest") - F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))), F.lit(0))).alias("gap"),
        (F.first("target") / 100).alias("small"))
    near = line.join(ends, F.col("source").eqNullSafe(F.col("s"))).filter(
        (F.col("place") > F.col("last")) & (F.col("place") <= F.col("last") + look))
    more = near.select("source", "row", "size", "place", "gap", "small").groupBy("source").applyInPandas(_fill, "row long")
    extra = first.select("row").unionByName(more).withColumn("extra", F.lit(1))
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    return planned.join(extra, "row", "left").withColumn("copies", copies).select(
        F.col("id").alias(id_col), "source", "size", F.col("words").alias("source_size"), "target", "expected", "copies",
        (F.col("copies") * F.col("size")).alias("taken"), "row")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every row of ``documents``; sources weigh 1, 2, 3, repeating."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("expected", "copies", "row")
