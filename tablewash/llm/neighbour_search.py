"""Nearest neighbours by largest inner product, exact at every size.

Vectors and queries are dealt into groups, and every group of queries meets
every group of vectors in one task, as a matrix product.  A task passes on only
the best of its vectors for each query.  The result doesn't depend on how
vectors are spread or how long they are; the work grows with the number of
queries times the number of vectors.

Equal vectors are compared once, so a vector that a third of all rows repeat
costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewash.llm.staging import staged
from tablewash.session import read_table

#: Components in a group of vectors or queries: 8 MB in double precision.
_GROUP = 1 << 20


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _largest(score: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest entries of each row; of equal entries the first columns count."""
    if k >= score.shape[1]:
        return np.tile(np.arange(score.shape[1]), (len(score), 1))
    top = np.argpartition(-score, k - 1, axis=1)[:, :k]
    least = np.take_along_axis(score, top, axis=1).min(axis=1, keepdims=True)
    for i in np.flatnonzero((score >= least).sum(axis=1) > k):
        top[i] = np.argsort(-score[i], kind="stable")[:k]
    return top


def _compare(keep: int):
    """The ``keep`` vectors of a group with the largest products, for each query of another group."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            vectors = vectors.sort_by("node")
            nodes, values = vectors["node"].to_numpy(), _matrix(vectors["given"])
            asked, sought = queries["query"].to_numpy(), _matrix(queries["given"])
            for i in range(0, len(asked), 512):
                part = sought[i:i + 512]
                top = _largest(part @ values.T, keep)
                score = np.einsum("ij,ikj->ik", part, values[top])
                found.append(pa.table([np.repeat(asked[i:i + 512], top.shape[1]), nodes[top].ravel(), score.ravel()], ["query", "node", "score"]))
        return pa.concat_tables(found) if found else pa.table(
            [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], ["query", "node", "score"])

    return run


def largest_products(nodes: DataFrame, sought: DataFrame, keep: int, group: int = _GROUP) -> DataFrame:
    """For each row of ``sought`` (``query, given``) the ``keep`` rows of ``nodes`` (``node, given``) of largest product."""
    n, width = nodes.agg(F.count(F.lit(1)), F.max(F.size("given"))).first()
    size = max(1, group // max(1, width or 1))
    blocks, parts = max(16, -(-n // size)), max(1, -(-sought.count() // size))
    left = nodes.select("node", "given", F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = sought.select("query", "given", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int").alias("part"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    met = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        _compare(keep), "query long, node long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return met.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= keep).drop("nth")


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
            top: int = 20) -> DataFrame:
    """The ``top`` vectors of largest inner product for each query.

    ``queries`` are rows of ``vectors``; a query's own row is no result.
    Products are computed in double precision on the given vectors.

    Returns ``query_id, rank, id_col, score``, ranks from 1, ties to the smaller
    identifier.  Rows whose vector is null, zero, or has null or non-finite
    components take no part, nor do rows without an identifier; repeated rows
    count once.  All vectors must have the same length.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(id_col).isNotNull() & finite & F.exists(value, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), value.alias("given")).distinct()
    nodes = staged(usable.groupBy("given").agg(F.min("id").alias("node")), "nodes")
    rows = usable.join(nodes, "given").select("id", "node")
    asked = staged(rows.join(queries.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi"), "asked")
    sought = staged(nodes.join(asked.select("node").distinct(), "node", "left_semi").withColumnRenamed("node", "query"), "queries")
    # One more than asked for, as the query's own row is dropped.
    best = largest_products(nodes, sought, top + 1)

    # Back from nodes to rows: of equal vectors only the smallest identifiers can be among the nearest.
    some = Window.partitionBy("node", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")
    few = Window.partitionBy("node").orderBy("id")
    copies = rows.withColumn("n", F.row_number().over(some)).filter(F.col("n") <= top + 1).withColumn(
        "n", F.row_number().over(few)).filter(F.col("n") <= top + 1).drop("n")
    # Queries with the same vector share their results but for their own rows.
    short = staged(best.join(copies, "node").withColumn(
        "n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).filter(F.col("n") <= top + 1), "short")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return asked.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(short, "query").filter(
        F.col("query_id") != F.col("id")).withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= top).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose ``vec_id`` is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
