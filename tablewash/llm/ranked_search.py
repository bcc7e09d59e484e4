"""Ranks all documents for each of many texts by the words they share.

The index is divided among owners by term, the rarest terms first.  The items
to search for travel through the owners one after the other: a bundle of items
arrives with the scores that documents have so far, the owner adds what its own
terms contribute, and hands the bundle on.  Each step is a cogroup of bundles
and one owner's postings, by blocks of documents, so no group grows with the
corpus and no term or item is hot.

Scores only grow, so after each step a block drops the documents that can't
reach its best ``top`` any more, even with all later terms.  Late owners, which
hold the frequent terms, then only add to the few documents left.  What is
dropped could never have been among the results.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewash.llm.staging import staged
from tablewash.llm.wordarrays import in_slices, split_words
from tablewash.session import new_folder, read_table

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: No term of weight 1 can add as much as this to a score.
_MOST = 1_000_000
_NO_ID = np.iinfo(np.int64).max


def _bags(batches):
    """The hashes of each text's terms, with repeats."""
    for batch in in_slices(batches, "text"):
        words = split_words(batch.column(1), lower=True, gaps=_GAPS)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
            pa.array(words.first.astype(np.int32)), pa.array(words.hashes().view(np.int64)))], ["item", "terms"])


def _count(vocabulary: np.ndarray):
    """Number of terms of each document, and how often those of the vocabulary (sorted hashes) occur in it."""
    def run(batches):
        for batch in in_slices(batches, "text"):
            words = split_words(batch.column(1), lower=True, gaps=_GAPS)
            hashes = words.hashes()
            term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[term] == hashes
            found, often = np.unique(words.row()[known] * len(vocabulary) + term[known], return_counts=True)
            cuts = pa.array(np.searchsorted(found, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(words.counts.astype(np.int64)),
                pa.ListArray.from_arrays(cuts, pa.array((found % len(vocabulary)).astype(np.int32))),
                pa.ListArray.from_arrays(cuts, pa.array(often.astype(np.int32)))], ["doc", "n", "terms", "often"])

    return run


def _deal(owner: np.ndarray, owners: int):
    """One row per document and owner that has terms of it."""
    def run(batches):
        for batch in batches:
            fixed, (terms, often) = batch.select(["row", "doc", "block", "m"]), (batch.column("terms"), batch.column("often"))
            row = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy(zero_copy_only=False))
            terms, often = terms.flatten().to_numpy(), often.flatten().to_numpy()
            for k in range(owners):
                mine = owner[terms] == k
                sizes = np.bincount(row[mine], minlength=batch.num_rows)
                has = np.flatnonzero(sizes)
                cuts = pa.array(np.concatenate([[0], np.cumsum(sizes[has])]).astype(np.int32))
                part = fixed.take(pa.array(has))
                yield pa.RecordBatch.from_arrays([
                    *part.columns, pa.ListArray.from_arrays(cuts, pa.array(terms[mine])),
                    pa.ListArray.from_arrays(cuts, pa.array(often[mine])), pa.array(np.full(len(has), k, dtype=np.int32))],
                    [*part.schema.names, "terms", "often", "owner"])

    return run


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column as (row of each entry, entries)."""
    column = column.combine_chunks()
    return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False)), column.flatten().to_numpy()


def _add(items: list[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray, top: int):
    """Let one owner add to the scores of a block.

    Each of ``items`` has the owner's terms that it contains, their repeats, and the sum of the weights of later terms.
    A bundle that is not ``open`` takes no further documents.
    """
    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        block = (bundles if bundles.num_rows else postings).column("block")[0].as_py()
        of, carried = _lists(bundles.column("rows"))
        rows, docs = postings.column("row").to_numpy(), postings.column("doc").to_numpy()
        everyone, at = np.unique(np.concatenate([rows, carried]), return_inverse=True)
        ids = np.empty(len(everyone), dtype=np.int64)
        ids[at] = np.concatenate([docs, _lists(bundles.column("docs"))[1]])
        place, terms = _lists(postings.column("terms"))
        often = _lists(postings.column("often"))[1].astype(np.int64)
        m = postings.column("m").to_numpy()[place]
        points = weights[terms] * (1_000_000_000 * often // (1000 * often + 12 * m))
        order = np.argsort(terms, kind="stable")
        terms, points, place = terms[order], points[order], at[place[order]]

        came = dict(zip(bundles.column("item").to_pylist(), range(bundles.num_rows)))
        cuts, carried_at = np.searchsorted(of, np.arange(bundles.num_rows + 1)), at[len(rows):]
        scores, is_open = _lists(bundles.column("scores"))[1], bundles.column("open").to_pylist()
        out = []
        for item, (wanted, repeats, later) in enumerate(items):
            total = np.zeros(len(everyone), dtype=np.int64)
            for low, high, times in zip(np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, side="right"), repeats):
                total[place[low:high]] += points[low:high] * times  # a term has one posting per document
            if item in came:
                k = came[item]
                mine = carried_at[cuts[k]:cuts[k + 1]]
                total[mine] += scores[cuts[k]:cuts[k + 1]]
                if not is_open[k]:
                    held = np.zeros(len(everyone), dtype=bool)
                    held[mine] = True
                    total[~held] = 0
            found = np.flatnonzero(total)
            bar = np.partition(total[found], -top)[-top] if len(found) >= top else 0
            found = found[total[found] + later * _MOST >= bar]
            if not later:  # nothing follows: the best of this block are known
                found = found[np.lexsort((ids[found], -total[found]))[:top]]
            if len(found):
                out.append((item, later * _MOST >= bar, everyone[found], ids[found], total[found]))
        cuts = pa.array(np.concatenate([[0], np.cumsum([len(o[2]) for o in out])]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(cuts, pa.array(np.concatenate([np.zeros(0, np.int64), *(o[k] for o in out)]))) for k in (2, 3, 4)]
        return pa.Table.from_arrays([
            pa.array([block] * len(out), pa.int32()), pa.array([o[0] for o in out], pa.int32()),
            pa.array([bool(o[1]) for o in out], pa.bool_()), *lists], ["block", "item", "open", "rows", "docs", "scores"])

    return run


_BUNDLE = "block int, item int, open boolean, rows array<long>, docs array<long>, scores array<long>"


def _search(texts: DataFrame, bags: list, top: int, owners: int, block_rows: int) -> DataFrame:
    """``item, doc, score`` of each block's best documents; ``item`` counts the ``bags`` of term hashes."""
    spark = texts.sparkSession
    vocabulary = np.unique(np.concatenate([np.array(b, dtype=np.int64) for b in bags]).view(np.uint64))
    counted = staged(texts.mapInArrow(_count(vocabulary), "doc long, n long, terms array<int>, often array<int>").withColumn(
        "row", F.monotonically_increasing_id()), "term-counts")
    documents, length, rows = counted.agg(F.count_if(F.col("n") > 0), F.sum("n"), F.count(F.lit(1))).first()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' own terms
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)

    # Every owner gets about as many postings, so the first ones get most of the terms, all of them rare.
    rarest = np.argsort(df, kind="stable")
    owner = np.empty(len(df), dtype=np.int64)
    owner[rarest] = np.minimum(np.cumsum(df[rarest]) * owners // max(1, df.sum()), owners - 1)
    m = 75 + F.expr(f"(25 * n * {documents}L) div {length or 1}L")
    block = F.pmod(F.xxhash64("row"), F.lit(rows // block_rows + 1)).cast("int")
    index = new_folder(spark, "term-index")
    counted.select("row", F.coalesce("doc", F.lit(int(_NO_ID))).alias("doc"), block.alias("block"), m.alias("m"), "terms", "often").mapInArrow(
        _deal(owner, owners), "row long, doc long, block int, m long, terms array<int>, often array<int>, owner int",
    ).write.partitionBy("owner").parquet(index)
    postings = spark.read.schema("row long, doc long, block int, m long, terms array<int>, often array<int>, owner int").parquet(index)

    held = []
    for bag in bags:
        terms, repeats = np.unique(np.array(bag, dtype=np.int64).view(np.uint64), return_counts=True)
        held.append((np.searchsorted(vocabulary, terms), repeats))
    bundles = spark.createDataFrame([], _BUNDLE)
    for k in range(owners):
        mine = [(t[owner[t] == k], r[owner[t] == k], int((weights[t] * r)[owner[t] > k].sum())) for t, r in held]
        step = bundles.groupBy("block").cogroup(postings.filter(F.col("owner") == k).groupBy("block"))
        bundles = staged(step.applyInArrow(_add(mine, weights, top), _BUNDLE), "bundles")
    return bundles.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("d")).select(
        "item", F.col("d.docs").alias("doc"), F.col("d.scores").alias("score"))


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text: str = "text", top: int = 20, owners: int = 4, block_rows: int = 8192, at_once: int = 1 << 20) -> DataFrame:
    """The ``top`` documents with the highest scores for every item.

    Returns ``item_col, rank, id_col, score``; rank counts from 1, and equal
    scores go by ascending identifier, those without one last.  Only documents
    with a score above 0 are listed.  Terms are compared without regard to the
    case of A to Z; a term's weight falls with the number of documents that hold
    it, and repeats count less in long documents.  All arithmetic is in integers,
    so the result doesn't depend on the order of work.

    Null and empty texts match nothing.  Repeated rows of ``docs`` are documents
    of their own; repeated rows of ``items`` count once, and different texts of
    one item are searched for together.  Empty tables give an empty result.
    Items are searched for in groups of about ``at_once`` terms, whose list fits
    every task.  Document identifiers are integers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    wanted = items.select(F.col(item_col).alias("item"), F.col(item_text).cast("string").alias("text")).dropna(subset=["text"]).distinct()
    kind = wanted.schema["item"].dataType.simpleString()
    bags = staged(wanted.mapInArrow(_bags, f"item {kind}, terms array<long>").filter(F.size("terms") > 0), "items")
    size = bags.agg(F.sum(F.size("terms"))).first()[0] or 0
    groups = -(-size // at_once)
    found = []
    for group in range(groups):
        own = bags.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).groupBy("item").agg(
            F.flatten(F.collect_list("terms")).alias("terms")).collect()
        if own:
            names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(own)], f"item int, name {kind}")
            best = _search(texts, [r["terms"] for r in own], top, owners, block_rows)
            order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
            ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            found.append(ranked.join(names, "item").select(
                F.col("name").alias(item_col), "rank", F.nullif("doc", F.lit(int(_NO_ID))).alias(id_col), "score"))
    if not found:
        return spark.createDataFrame([], f"`{item_col}` {kind}, rank int, `{id_col}` long, score long")
    return reduce(DataFrame.unionByName, found)


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most similar to each ``benchmark`` item, out of all ``documents``."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
