"""Reports over the loaded and decoded data: prices by week, storage by day, landing delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.text import trim_ws
from tablewash.operators import catalog as K
from tablewash.operators import changes as CH
from tablewash.operators import notifications as N
from tablewash.operators import records as R
from tablewash.plans.drive import _LOADABLE
from tablewash.plans.lines import AVOCADO_GOOD_LINES_SQL, SALES_SCHEMA
from tablewash.plans.notifications import _DECODED
from tablewash.plans.people import _trim_sql
from tablewash.session import read_table
from tablewash.sinks.schema import parse_schema


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def weekly_prices(sales: DataFrame) -> DataFrame:
    """Volume and volume-weighted price per region, type and week, with the price a week earlier.

    Rows without a real date (``YYYY-MM-DD`` or ``YYYY/MM/DD``), a finite price
    or a finite positive volume don't count.  ``previous_price`` is NULL where
    the week before has no row.
    """
    date = F.when(F.col("Date").rlike(r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"), F.translate("Date", "/", "-")).try_cast("date")
    infinite = F.lit(float("inf"))
    counted = sales.select(
        trim_ws("region").alias("region"), trim_ws("type").alias("type"), date.alias("week"), "AveragePrice", "TotalVolume",
    ).filter(F.col("week").isNotNull() & (F.abs("AveragePrice") < infinite) & (F.col("TotalVolume") > 0) & (F.col("TotalVolume") < infinite))
    weeks = counted.groupBy("region", "type", "week").agg(
        F.sum("TotalVolume").alias("volume"),
        (F.sum(F.col("AveragePrice") * F.col("TotalVolume")) / F.sum("TotalVolume")).alias("price"))
    week_before = Window.partitionBy("region", "type").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    return weeks.withColumn("previous_price", F.max("price").over(week_before))


def avocado_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly prices from the well-formed lines of the avocado files."""
    parsed = R.parse_strict(read_table(spark, data_dir, "avocado_lines"), R.SALES_LAYOUT)
    return weekly_prices(parsed.filter("ok").select(*parse_schema(SALES_SCHEMA).fieldNames()))


def storage_by_day(annotated: DataFrame) -> DataFrame:
    """Live objects and bytes per bucket at the end of each UTC day.

    A generation lives from its first finalize event to its first delete or
    archive event, with the greatest size that a finalize event gives.  Every
    bucket has a row for each day from its first creation to its last event.
    Redelivered notifications change nothing.
    """
    made = F.col("event_type") == "OBJECT_FINALIZE"
    gone = F.col("event_type").isin("OBJECT_DELETE", "OBJECT_ARCHIVE")
    events = annotated.filter("valid").select(
        "bucket_id", "object_id", "generation", "event_type", F.col("size").try_cast("bigint").alias("size"),
        utc_day(F.col("event_time_text").try_cast("timestamp")).alias("day")).filter("day is not null")
    lives = events.groupBy("bucket_id", "object_id", "generation").agg(
        F.min(F.when(made, F.col("day"))).alias("created"), F.min(F.when(gone, F.col("day"))).alias("removed"),
        F.coalesce(F.max(F.when(made, F.col("size"))), F.lit(0)).alias("size")).filter("created is not null")
    # What is removed on or before the day of its creation cancels out on that day.
    steps = lives.select("bucket_id", F.explode(F.array(
        F.struct(F.col("created").alias("day"), F.lit(1).alias("objects"), F.col("size").alias("bytes")),
        F.struct(F.greatest("created", "removed").alias("day"), F.when(F.col("removed").isNotNull(), -1).otherwise(0).alias("objects"),
                 F.when(F.col("removed").isNotNull(), -F.col("size")).otherwise(0).alias("bytes")))).alias("step"))
    daily = steps.groupBy("bucket_id", "step.day").agg(F.sum("step.objects").alias("objects"), F.sum("step.bytes").alias("bytes"))
    in_order = Window.partitionBy("bucket_id").orderBy("day")
    totals = daily.select(
        "bucket_id", "day", F.sum("objects").over(in_order).alias("objects"), F.sum("bytes").over(in_order).alias("bytes"),
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), "day").alias("until"))
    return totals.select("bucket_id", F.explode(F.sequence("day", "until")).alias("day"), "objects", "bytes")


def bucket_storage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage by day from the whole notification topic."""
    return storage_by_day(N.annotate(read_table(spark, data_dir, "object_notifications")))


def landing_delays(changes: DataFrame, catalog: DataFrame, blobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per landed file: its latest change, when a run landed it, and the seconds between.

    A run lands what changed up to its start, at its end.  Runs may overlap, so
    the earliest end among all later runs counts.  Files whose latest change no
    successful run has read have NULL there.
    """
    latest = CH.latest_per_file(changes).filter(~F.col("removed")).select(F.col("fileId").alias("id"), F.col("last_time").alias("changed_at"))
    files = latest.join(K.allowed_types(catalog), "id", "left_semi").join(blobs, "id", "left_semi").withColumn("day", utc_day("changed_at"))
    landed = runs.filter((F.col("status") == "success") & F.col("end_time").isNotNull()).select(
        utc_day("start_time").alias("day"), F.struct("start_time", "end_time").alias("run"))
    # A file looks at the runs of its own day one by one, and at the best end of all days after it.
    days = landed.unionByName(files.select("day", F.lit(None).alias("run")).distinct()).groupBy("day").agg(
        F.collect_list("run").alias("runs"), F.min("run.end_time").alias("first_end"))
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("day", "runs", F.min("first_end").over(later).alias("later_end"))
    same_day = F.array_min(F.transform(F.filter("runs", lambda r: r["start_time"] >= F.col("changed_at")), lambda r: r["end_time"]))
    found = files.join(days, "day", "left").select("id", "changed_at", F.least(same_day, "later_end").alias("landed_at"))
    return found.withColumn("delay_seconds", (F.unix_micros("landed_at") - F.unix_micros("changed_at")) / 1e6)


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing delays of the shared drive's loadable files."""
    return landing_delays(*(read_table(spark, data_dir, t) for t in ("file_changes", "drive_files", "file_blobs", "landing_runs")))


# Expected-result SQL (DuckDB dialect), used by the tests.
AVOCADO_WEEKLY_PRICES_SQL = f"""
WITH s AS (
  SELECT {_trim_sql('region')} AS region, {_trim_sql('type')} AS type, AveragePrice AS p, TotalVolume AS v,
         CASE WHEN regexp_full_match("Date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
              THEN TRY_CAST(replace("Date", '/', '-') AS DATE) END AS week
  FROM ({AVOCADO_GOOD_LINES_SQL})),
w AS (SELECT region, type, week, sum(v) AS volume, sum(p * v) / sum(v) AS price
      FROM s WHERE week IS NOT NULL AND isfinite(p) AND isfinite(v) AND v > 0 GROUP BY ALL)
SELECT w.region, w.type, w.week, w.volume, w.price, b.price AS previous_price
FROM w LEFT JOIN w b ON b.region = w.region AND b.type = w.type AND b.week = w.week - 7
"""

BUCKET_STORAGE_DAILY_SQL = f"""
WITH e AS (
  SELECT *, timezone('UTC', TRY_CAST(event_time_text AS TIMESTAMPTZ)) AS happened FROM ({_DECODED}) WHERE valid),
g AS (
  SELECT bucket_id, object_id, generation, min(happened) FILTER (WHERE event_type = 'OBJECT_FINALIZE') AS created,
         min(happened) FILTER (WHERE event_type IN ('OBJECT_DELETE', 'OBJECT_ARCHIVE')) AS removed,
         coalesce(max(TRY_CAST(size AS BIGINT)) FILTER (WHERE event_type = 'OBJECT_FINALIZE'), 0) AS size
  FROM e WHERE happened IS NOT NULL GROUP BY ALL HAVING created IS NOT NULL),
d AS (
  SELECT bucket_id, unnest(generate_series(min(created)::DATE, greatest(max(created), max(removed))::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM g GROUP BY bucket_id)
SELECT d.bucket_id, d.day, count(g.size) AS objects, coalesce(sum(g.size), 0)::BIGINT AS bytes
FROM d LEFT JOIN g ON g.bucket_id = d.bucket_id AND g.created < d.day + 1 AND (g.removed IS NULL OR g.removed >= d.day + 1)
GROUP BY ALL
"""

LANDING_FRESHNESS_SQL = f"""
WITH l AS (
  SELECT fileId AS id, arg_max(removed, seq) AS removed, arg_max(time, seq) AS changed
  FROM file_changes WHERE fileId IS NOT NULL GROUP BY fileId),
f AS (
  SELECT id, changed, (SELECT min(end_time) FROM landing_runs r
                       WHERE r.status = 'success' AND r.start_time >= l.changed) AS landed
  FROM l WHERE NOT removed AND id IN (SELECT id FROM file_blobs)
    AND id IN (SELECT id FROM drive_files WHERE mimeType IN {_LOADABLE}))
SELECT id, timezone('UTC', changed) AS changed_at, timezone('UTC', landed) AS landed_at,
       (epoch_us(landed) - epoch_us(changed)) / 1e6 AS delay_seconds
FROM f
"""
