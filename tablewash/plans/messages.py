"""Jobs over the ``person_messages`` topic, run as streams to completion.

Each job reads the topic table as a stream, processes everything available
(``availableNow``) and returns its target table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.text import WS
from tablewash.operators import records as R
from tablewash.session import new_folder, read_table, table_path
from tablewash.sinks import batches
from tablewash.streaming import messages as M
from tablewash.streaming.sources import table_stream

PERSON_SCHEMA = "ID BIGINT, FirstName STRING, LastName STRING, Address STRING"


def _run(query) -> None:
    query.awaitTermination()


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, table_path(data_dir, "person_messages"))


def person_message_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table appended by the ingest stream over the whole topic."""
    out = new_folder(spark, "person_message_stream_ingest")
    _run(M.ingest(_topic(spark, data_dir), f"{out}/persons", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/persons")


def person_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of messages the lenient parse drops, as streamed."""
    out = new_folder(spark, "person_message_rejects")
    _run(M.quarantine_rejects(_topic(spark, data_dir), f"{out}/rejects", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/rejects")


def message_stream_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted table of the cleansing stream over the whole topic."""
    out = new_folder(spark, "message_stream_cleanse")
    rules = read_table(spark, data_dir, "cleansing_rules")
    _run(M.cleanse(_topic(spark, data_dir), rules, f"{out}/accepted", f"{out}/quarantined", f"{out}/checkpoint"))
    return batches.read_batched(spark, f"{out}/accepted", PERSON_SCHEMA)


def person_message_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated table (one row per message id) after the stream."""
    out = new_folder(spark, "person_message_stream_dedup")
    _run(M.dedup(_topic(spark, data_dir), f"{out}/persons", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/persons").select(
        "message_id", "publish_time", "ID", "FirstName", "LastName", "Address"
    )


def person_message_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record per person id after the upsert stream."""
    out = new_folder(spark, "person_message_upsert")
    _run(M.upsert_latest(_topic(spark, data_dir), f"{out}/persons", f"{out}/checkpoint", buckets=16))
    return spark.read.parquet(f"{out}/persons").select(
        "ID", "FirstName", "LastName", "Address", "publish_time", "message_id"
    )


def message_distinct_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept deliveries and the estimated number of distinct ids over the stream."""
    out = new_folder(spark, "message_distinct_ids_approx")
    _run(M.distinct_ids(_topic(spark, data_dir), f"{out}/partials", f"{out}/checkpoint"))
    partials = batches.read_batched(spark, f"{out}/partials", "deliveries BIGINT, sketch BINARY")
    return M.distinct_id_totals(partials)


def message_reject_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many deliveries the lenient parse drops, per kind of reject."""
    return R.reject_kinds(R.lenient_rejects(read_table(spark, data_dir, "person_messages")))


def person_messages_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the lenient parse (the same rows the stream appends)."""
    return R.parse_lenient(read_table(spark, data_dir, "person_messages"), R.PERSON_LAYOUT).select(
        *M.PERSON_FIELDS
    )


# Expected-result SQL (DuckDB dialect), used by the tests.
_WS = WS

_PARSED_MESSAGES = f"""
SELECT message_id, timezone('UTC', publish_time) AS publish_time, value, p,
       TRY_CAST(regexp_extract(p[1], '^{_WS}*([+-]?[0-9]+){_WS}*$', 1) AS BIGINT) AS ID
FROM (SELECT *, string_split(value, ',') AS p FROM person_messages)
"""

PERSON_MESSAGE_STREAM_INGEST_SQL = f"""
SELECT ID, p[2] AS FirstName, p[3] AS LastName, p[4] AS Address
FROM ({_PARSED_MESSAGES}) WHERE ID IS NOT NULL
"""

PERSON_MESSAGE_REJECTS_SQL = f"""
SELECT message_id, publish_time, value FROM ({_PARSED_MESSAGES}) WHERE ID IS NULL
"""

MESSAGE_REJECT_KINDS_SQL = f"""
SELECT CASE WHEN value = '' THEN 'empty'
            WHEN lower(regexp_replace(p[1], '^{_WS}+|{_WS}+$', '', 'g')) = 'id' THEN 'header'
            WHEN regexp_full_match(p[1], '{_WS}*[+-]?[0-9]+{_WS}*') THEN 'overflow'
            ELSE 'not_integer' END AS kind,
       count(*) AS deliveries
FROM ({_PARSED_MESSAGES}) WHERE ID IS NULL GROUP BY 1
"""

PERSON_MESSAGE_STREAM_DEDUP_SQL = f"""
SELECT DISTINCT message_id, publish_time, ID, p[2] AS FirstName, p[3] AS LastName, p[4] AS Address
FROM ({_PARSED_MESSAGES}) WHERE ID IS NOT NULL
"""

PERSON_MESSAGE_UPSERT_SQL = f"""
WITH m AS (
  SELECT DISTINCT message_id, publish_time, ID, p[2] AS FirstName, p[3] AS LastName, p[4] AS Address
  FROM ({_PARSED_MESSAGES}) WHERE ID IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY publish_time DESC,
                                   TRY_CAST(message_id AS DECIMAL(38,0)) DESC, message_id DESC) AS rn FROM m)
SELECT ID, FirstName, LastName, Address, publish_time, message_id FROM r WHERE rn = 1
"""


def _message_cleanse_sql() -> str:
    from tablewash.plans.people import cleansed_sql

    parsed = f"(SELECT ID, p[2] AS FirstName, p[3] AS LastName, p[4] AS Address FROM ({_PARSED_MESSAGES}) WHERE ID IS NOT NULL)"
    return f"SELECT ID, fn AS FirstName, ln AS LastName, addr AS Address FROM ({cleansed_sql(parsed)}) WHERE NOT rejected"


MESSAGE_STREAM_CLEANSE_SQL = _message_cleanse_sql()
