"""From raw documents to sampled training pieces, in five stages.

Each stage takes the rows its predecessor kept, as ``(spark, docs, sf_dir)``,
and decides which rows go on.  ``run`` writes the result of every stage to the
shared work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import exact_dedup, mixing, near_dedup, piece_sampling, toxicity
from tablewash.llm.staging import staged
from tablewash.session import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``doc``, with the digest of their text as ``digest``, so that no column name can clash."""
    return docs.select(F.struct("*").alias("doc"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject.

    A verdict depends on the text only, so rejected texts are known by their
    digests and rows needn't travel through the scoring.  Null and empty texts
    stay, and so do repeated rows and rows without an identifier.
    """
    labelled = toxicity.labelled_documents(docs, read_table(spark, sf_dir, "labels"))
    texts = _packed(docs).select("digest", F.col("doc.text").alias("text"))
    rejected = toxicity.score_toxicity(texts, labelled.withColumnRenamed("doc_id", "digest"), id_col="digest").filter("predicted = 1")
    return _packed(docs).join(staged(rejected.select("digest").distinct(), "rejected"), "digest", "left_anti").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest identifier.

    Null counts as empty.  Of repeated rows one stays; a row without an
    identifier stays only if no equal text has one.
    """
    kept = exact_dedup.exact_duplicates(docs.select("doc_id", "text")).filter("kept").select("doc_id", "text_sha256")
    rows = _packed(docs).withColumn("id", F.col("doc.doc_id"))
    same = rows["id"].eqNullSafe(kept["doc_id"]) & (rows["digest"] == kept["text_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest identifier.

    Texts without words and rows without an identifier stay.
    """
    groups = near_dedup.near_duplicates(docs.select("doc_id", "text"))
    dropped = groups.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("not kept")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as the source mix takes.

    Rows that share an identifier are taken equally often.  Texts without words
    are taken as often as all documents of their source at least are.
    """
    mixed = mixing.mix_sources(docs.select("doc_id", "text", "source"))
    copies = mixed.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"))
    taken = rows.join(copies, rows["doc.doc_id"].eqNullSafe(copies["doc_id"]))
    return taken.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sampled pieces of every document; null and empty texts have none."""
    return piece_sampling.encode_texts(docs, piece_sampling.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
