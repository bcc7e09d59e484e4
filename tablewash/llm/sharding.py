"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Equal texts form a group and go to one shard together.  Groups are dealt into a
fixed number of lots by a hash of their text; a lot is what the packing places.
Lots are taken from the largest down, each into the shard for which the dot
product of the lot's vector (bytes, tokens, rows) with the shard's residual
capacity is highest.  Only the lots' sums, a fixed number of rows, reach the
driver.  A group of copies with too many bytes, tokens or rows for an even
balance is first cut into pieces.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewash.llm.staging import staged, word_count
from tablewash.session import read_table


#: What an imbalance of bytes, tokens and rows counts in the dot product.
IMPORTANCE = (10.0, 1.0, 1.0)


def place_lots(sizes: np.ndarray, shards: int, importance: tuple[float, ...] = IMPORTANCE) -> np.ndarray:
    """Shard of each lot; ``sizes`` has one row per lot and one column per dimension."""
    scaled = sizes / np.maximum(sizes.sum(axis=0), 1) * np.sqrt(importance)
    residual = np.tile(np.sqrt(importance) / shards, (shards, 1))
    placed = np.zeros(len(sizes), dtype=np.int64)
    for lot in np.argsort(-scaled.sum(axis=1), kind="stable"):
        best = int(np.argmax(residual @ scaled[lot]))
        residual[best] -= scaled[lot]
        placed[lot] = best
    return placed


def pack_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                   lots: int = 16384, pieces: int = 8) -> DataFrame:
    """Shard and slot of every row.

    Returns ``id_col, size, text_crc32, n_tokens, shard, slot``, one row per
    input row.  ``size`` is the text's UTF-8 bytes plus 1 (1 for null), tokens
    are words.  Slots count from 0 without gaps in each shard.  A group of
    equal texts stays together unless its bytes, tokens or rows exceed
    ``1 / pieces`` of a shard's; then it is cut into pieces by a hash of the
    identifier.  Repeated rows and null
    identifiers are placed like any other row; an empty table gives an empty
    result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            word_count(text).alias("tokens"),
            F.crc32(text).alias("crc"),
            F.xxhash64(text).alias("group"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    # Null without rows; without tokens, they count for nothing.
    totals = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    share = F.greatest(*[part / F.lit(float(max(total or 0, 1))) for part, total in zip((F.sum("size"), F.sum("tokens"), F.count(F.lit(1))), totals)])
    # At most 3 * shards * pieces groups can be this heavy, so the table can be broadcast.
    heavy = rows.groupBy("group").agg(share.alias("share"), F.count(F.lit(1)).alias("n")).filter(
        (F.col("share") * shards * pieces > 1) & (F.col("n") > 1)).select("group", F.ceil(F.col("share") * shards * pieces).alias("cuts"))
    piece = F.when(F.col("cuts").isNotNull(), F.pmod(F.xxhash64("id", "row"), F.col("cuts"))).otherwise(0)
    dealt = staged(
        rows.join(F.broadcast(heavy), "group", "left").withColumn(
            "lot", F.pmod(F.xxhash64("group", piece), F.lit(lots)).cast("int")).drop("group", "cuts"),
        "lots")

    sums = dealt.groupBy("lot").agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).orderBy("lot").collect()
    vectors = np.array([r[1:] for r in sums], dtype=np.float64).reshape(-1, 3)
    placed, before, table = place_lots(vectors, shards), [0] * shards, []
    for r, shard in zip(sums, placed.tolist()):
        table.append((r[0], shard, before[shard]))
        before[shard] += r[3]
    places = docs.sparkSession.createDataFrame(table, "lot int, shard int, before long")
    in_lot = Window.partitionBy("lot").orderBy("id", "row")
    return dealt.withColumn("nth", F.row_number().over(in_lot)).join(F.broadcast(places), "lot").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.col("tokens").alias("n_tokens"),
        "shard", (F.col("before") + F.col("nth") - 1).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes."""
    return pack_documents(read_table(spark, data_dir, "documents")).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
