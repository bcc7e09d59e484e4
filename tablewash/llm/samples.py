"""Which rows a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.staging import uniform


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row, from 0: the CRC-32 of its identifier's decimal text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)).cast("int")


def per_label(rows: DataFrame, label: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each label (all, if fewer), drawn by a hash of the identifier."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()  # one row per label
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[0], most / r["n"])]) if counts else F.create_map()
    return rows.filter(uniform(id_col) < F.element_at(shares, F.col(label))) if counts else rows


def keys_first(sample: DataFrame, id_col: str) -> DataFrame:
    """The same rows, found by their identifiers before texts are joined.

    ``sample`` must be bounded in size: a hash of each identifier goes to every
    task.  A join that gave the sample its labels then shuffles the texts drawn,
    not those of the whole table.  Null identifiers have a hash, too.
    """
    drawn = F.broadcast(sample.select(F.xxhash64(id_col).alias("drawn")).distinct())
    return sample.join(drawn, F.xxhash64(id_col) == F.col("drawn"), "left_semi")
