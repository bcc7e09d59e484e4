"""Versions of records, with the time span in which each was valid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewash.functions.columns import qcol, utc_date


def with_neighbour(rows: DataFrame, key: str, time: str, value: Column, name: str, later: bool = False) -> DataFrame:
    """Add ``value`` of the row before (or after, with ``later``) in the order of ``time`` within ``key``; NULL at the end.

    ``value`` must not be NULL.  Rows are sorted by key and day, and each day's
    last (or first) value is then handed to the next, so a key with very many
    rows isn't sorted in one task.
    """
    dated = rows.withColumn("__day", utc_date(time)).withColumn("__value", value)
    inside = Window.partitionBy(qcol(key), "__day").orderBy(time)
    shift, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    days = dated.groupBy(qcol(key), "__day").agg(edge("__value", time).alias("__edge"))
    across = Window.partitionBy(qcol(key)).orderBy("__day")
    edges = days.select(qcol(key), "__day", shift("__edge").over(across).alias("__edge"))
    near = dated.withColumn("__near", shift("__value").over(inside)).join(edges, [key, "__day"], "left")
    return near.select(*rows.columns, F.coalesce("__near", "__edge").alias(name))


def versions(messages: DataFrame, key: str, time: str, fields: list[str]) -> DataFrame:
    """``key, fields, valid_from, valid_to``: a row for every change of the fields, the last one open-ended.

    ``messages`` hold at most one row per key and time.  Comparison is exact;
    NULL equals NULL only.
    """
    told = with_neighbour(messages, key, time, F.struct(*fields), "before")
    same = reduce(lambda a, b: a & b, [qcol(f).eqNullSafe(F.col("before")[f]) for f in fields])
    starts = told.filter(F.col("before").isNull() | ~same).select(key, *fields, qcol(time).alias("valid_from"))
    return with_neighbour(starts, key, "valid_from", F.col("valid_from"), "valid_to", later=True)
