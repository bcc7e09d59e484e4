"""Staged intermediate tables and word counts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.session import new_folder

#: A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    The written table cuts the lineage: values that are used several times are
    computed once, and a lost executor costs no recomputation of what came before.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def uniform(*columns: str | Column, seed: int = 0) -> Column:
    """A reproducible number in (0, 1) drawn from the row's own values."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
