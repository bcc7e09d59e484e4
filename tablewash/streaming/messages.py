"""Streaming jobs over a topic of delimited person messages.

Each message (``value``) is one record ``ID,FirstName,LastName,Address``
parsed leniently: it is kept only when its first field is a 64-bit integer.
Every job is restartable from its checkpoint without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.functions.columns import utc_date
from tablewash.operators import cleansing as C
from tablewash.operators import history as H
from tablewash.operators import records as R
from tablewash.sinks import batches
from tablewash.sinks.keyed import KeyedTable, latest_per_key
from tablewash.streaming.sources import broker_messages

PERSON_FIELDS = [n for n, _ in R.PERSON_LAYOUT]


def _by_number() -> list[Column]:
    """Message ids in numeric order; those that aren't numbers come first."""
    return [F.col("message_id").try_cast("decimal(38,0)"), F.col("message_id")]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with their parsed person fields; dropped messages are gone."""
    return R.parse_lenient(messages, R.PERSON_LAYOUT)


def ingest(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse and append to ``target`` (a Parquet folder with a commit log)."""
    rows = parse_messages(stream).select(*PERSON_FIELDS)
    return _start(rows.writeStream.format("parquet").outputMode("append"), target, checkpoint, trigger)


def quarantine_rejects(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the messages the lenient parse drops, unchanged, to ``target``."""
    rows = R.lenient_rejects(stream).select("message_id", "publish_time", "value")
    return _start(rows.writeStream.format("parquet").outputMode("append"), target, checkpoint, trigger)


def cleanse(
    stream: DataFrame,
    rules: DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    registry=C.DEFAULT_RULES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse, cleanse with the rule table, append accepted rows and quarantine
    rejected parsed rows unchanged.  Rules are read and validated at start."""
    parsed = parse_messages(stream).select(*PERSON_FIELDS)
    chains = C.chains_from_table(rules, parsed.schema, registry)

    def write(batch: DataFrame, batch_id: int) -> None:
        batches.append_batch_sides_once(
            C.cleanse_sides(batch, chains), C.SIDE, {C.ACCEPTED: target, C.QUARANTINED: quarantine}, batch_id
        )

    return _start(parsed.writeStream.foreachBatch(write), None, checkpoint, trigger)


def dedup(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each kept message once per message_id, however late it arrives.

    The target is partitioned by publish date.  Redelivered copies share
    the publish time of the original, so each micro-batch checks only the
    date partitions it touches; no unbounded streaming state is kept.
    """
    parsed = parse_messages(stream).select("message_id", "publish_time", *PERSON_FIELDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("publish_date", utc_date("publish_time"))
        batches.append_unseen(dated, target, ["message_id"], "publish_date")

    return _start(parsed.writeStream.foreachBatch(write), None, checkpoint, trigger)


def upsert_latest(stream: DataFrame, target: str, checkpoint: str, buckets: int = 64, trigger: dict | None = None) -> StreamingQuery:
    """Keep one current record per ID: latest publish_time, ties to the greatest
    numeric message_id.  Late, older messages never replace a newer one."""
    parsed = parse_messages(stream).select(*PERSON_FIELDS, "publish_time", "message_id")
    table = KeyedTable(target, ["ID"], buckets)
    merge = latest_per_key(["ID"], [F.col("publish_time"), *_by_number()])

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, merge)

    return _start(parsed.writeStream.foreachBatch(write), None, checkpoint, trigger)


def record_history(
    records: DataFrame, messages: str, history: str, checkpoint: str, buckets: int = 64, trigger: dict | None = None
) -> StreamingQuery:
    """Keep every version of each person's record, from broker records in any order.

    ``messages`` holds what was said about each ID and when; ``history`` the
    versions with the spans in which they were valid.  A late message may split
    or move spans, so the versions of the touched buckets are cut anew from all
    their messages.  A repeated batch leaves both tables as they are.
    """
    parsed = parse_messages(broker_messages(records)).select(*PERSON_FIELDS, "publish_time", "message_id")
    told, spans = KeyedTable(messages, ["ID"], buckets), KeyedTable(history, ["ID"], buckets)
    # Of messages with the same time, the one with the greatest number counts.
    merge = latest_per_key(["ID", "publish_time"], _by_number())

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = told.upsert(batch, merge)
        if touched:
            known = told.read_buckets(batch.sparkSession, touched)
            spans.replace_buckets(H.versions(known, "ID", "publish_time", PERSON_FIELDS[1:]), touched)

    return _start(parsed.writeStream.foreachBatch(write), None, checkpoint, trigger)


def distinct_ids(stream: DataFrame, target: str, checkpoint: str, lg_config_k: int = 16, trigger: dict | None = None) -> StreamingQuery:
    """Kept deliveries (exact) and distinct IDs (HyperLogLog sketch), per micro-batch.

    Each micro-batch writes one row, its delivery count and a mergeable HLL
    sketch of its IDs, exactly once; :func:`distinct_id_totals` merges them.
    No streaming state is kept, and a redelivered message cannot raise the
    estimate because sketches merge as set unions.
    """
    parsed = parse_messages(stream).select("ID")

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.agg(
            F.count(F.lit(1)).alias("deliveries"), F.hll_sketch_agg("ID", lg_config_k).alias("sketch")
        )
        batches.append_batch_once(partial, target, batch_id)

    return _start(parsed.writeStream.foreachBatch(write), None, checkpoint, trigger)


def distinct_id_totals(partials: DataFrame) -> DataFrame:
    """One row: total deliveries and the estimated number of distinct IDs."""
    return partials.agg(
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("ids"),
    )


def _start(writer, target: str | None, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.start(target) if target is not None else writer.start()
