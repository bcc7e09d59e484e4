"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewash.session import cut_lineage


def keep_filters_above(df: DataFrame) -> DataFrame:
    """``df`` unchanged, behind a node that filters cannot be pushed through.

    Spark pushes a filter below the projection that defines its columns by
    copying the projected expressions into the filter, so a filter on a
    parsed value parses every row twice (or more, when the filter uses several
    parsed values).  Passing each row through a one-element ``inline`` keeps
    later filters above the parse, which then runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def numbered(df: DataFrame, *order: str, name: str = "place") -> DataFrame:
    """``df`` with every row's number in the given order, from 1.

    The rows are sorted over all tasks; each task numbers its own rows and adds
    how many come before them, so no task sees them all.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()))
    part, at = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)  # the task, and the row in it from 0
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))  # one row per task
    return placed.withColumn("__part", part).join(before, "__part").select(*df.columns, (F.col("__before") + at + 1).alias(name))
