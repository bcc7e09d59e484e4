"""Jobs over the shared-drive listing, its stored bytes and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators import catalog as K
from tablewash.operators import changes as CH
from tablewash.operators import sheets as S
from tablewash.session import new_folder, read_table
from tablewash.sinks import fs
from tablewash.sinks.keyed import KeyedTable, latest_per_key
from tablewash.sinks.tables import StagedTable, write_truncate


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_files")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_changes")


def catalog_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "Copy of ") -> DataFrame:
    """Distinct catalog entries whose name begins with ``prefix`` (case-sensitive)."""
    return K.by_prefix(_catalog(spark, data_dir), prefix)


def catalog_allowed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog entries of the five loadable MIME types."""
    return K.allowed_types(_catalog(spark, data_dir))


def catalog_folders(spark: SparkSession, data_dir: str, mime_type: str = K.FOLDER_TYPE) -> DataFrame:
    """Distinct catalog entries of one MIME type (folders by default), without the type."""
    return K.of_type(_catalog(spark, data_dir), mime_type)


def catalog_first_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest catalog ids with their names."""
    return K.first_n(_catalog(spark, data_dir), n)


def catalog_lookup_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and type of every file id the change feed mentions (NULL when unlisted)."""
    return K.lookup(CH.changed_ids(_changes(spark, data_dir)), _catalog(spark, data_dir))


def id_manifest_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-joined loadable ids per first-parent folder, or one 'ignore' row."""
    return K.id_manifests(_catalog(spark, data_dir))


def drive_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries with missing, dangling, non-folder or several parents."""
    return K.orphans(_catalog(spark, data_dir))


def duplicate_names_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several files in one folder."""
    return K.duplicate_names(_catalog(spark, data_dir))


def catalog_full_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's folder path, depth and the id where climbing stopped."""
    return K.full_paths(_catalog(spark, data_dir))


def folder_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct files, files below and subfolders below every folder."""
    return K.tree_counts(_catalog(spark, data_dir))


def change_feed_latest_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest change and the change count of every file id."""
    return CH.latest_per_file(_changes(spark, data_dir))


def incremental_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First poll of the change feed from cursor 0; the polled rows in feed order."""
    out = new_folder(spark, "incremental_file_changes")
    cursor = CH.CursorStore(spark, f"{out}/cursor")
    CH.poll(_changes(spark, data_dir), cursor, f"{out}/polls/poll=1")
    return CH.read_polled(spark, f"{out}/polls/poll=1")


def drive_files_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bytes of every loadable listed file once, keyed by id.

    Also writes the selected ids in manifests of bounded length, and those
    without stored bytes, next to the landing table.
    """
    out = new_folder(spark, "drive_files_landing")
    catalog, blobs = _catalog(spark, data_dir), read_table(spark, data_dir, "file_blobs")
    write_truncate(K.manifest_parts(catalog), f"{out}/manifest")
    write_truncate(K.missing_bytes(catalog, blobs), f"{out}/missing_bytes")
    write_truncate(K.landing_rows(catalog, blobs), f"{out}/landing")
    return spark.read.parquet(f"{out}/landing")


def landing_manifest_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of all loadable files in manifests of 100, for many landing tasks."""
    return K.manifest_parts(_catalog(spark, data_dir))


def file_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder: loadable files listed, landed (bytes stored) and missing their bytes."""
    return K.landing_report(_catalog(spark, data_dir), read_table(spark, data_dir, "file_blobs"))


def land_changes(
    changes: DataFrame, catalog: DataFrame, blobs: DataFrame, cursor: CH.CursorStore, landing: KeyedTable
) -> tuple[int, int]:
    """Land the loadable files changed since the cursor, skipping files whose
    latest change removed them; upsert by id; then advance the cursor.

    The last change to handle is settled first, so changes that arrive
    meanwhile wait for the next call.  Which files to land is decided from the
    feed and the listing alone; their bytes are joined last.
    """
    start = cursor.load()
    new = changes.filter(F.col("seq") > start).agg(F.max("seq")).first()[0]
    if new is None:
        return start, start
    after = changes.filter((F.col("seq") > start) & (F.col("seq") <= new))
    latest = CH.latest_per_file(after).filter(~F.col("removed")).select(F.col("fileId").alias("id"), F.col("last_seq").alias("seq"))
    wanted = K.allowed_types(catalog).join(latest, "id")
    rows = wanted.join(blobs.select("id", "content"), "id").select(
        "id", K.staged_name().alias("staged_name"), "mimeType", "content", "seq")
    landing.upsert(rows, latest_per_key(["id"], [F.col("seq")]))
    cursor.save(new)
    return start, new


def land_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the loadable files changed since the cursor (from 0); the landing table."""
    out = new_folder(spark, "land_changed_files")
    cursor = CH.CursorStore(spark, f"{out}/cursor")
    landing = KeyedTable(f"{out}/landing", ["id"], buckets=16)
    land_changes(_changes(spark, data_dir), _catalog(spark, data_dir), read_table(spark, data_dir, "file_blobs"), cursor, landing)
    if not fs.exists(landing.path):
        return spark.createDataFrame([], "id STRING, staged_name STRING, mimeType STRING, content BINARY, seq BIGINT")
    return landing.read(spark).select("id", "staged_name", "mimeType", "content", "seq")


def follow_price_sheets(catalog: DataFrame, changes: DataFrame, blobs: DataFrame, out: str) -> int:
    """Make the price table follow the drive's CSV files; returns the number of files that changed since the last run.

    ``<out>/files`` remembers with which change each file was loaded, or why it
    was refused; ``prices`` and ``quarantine`` hold the good and bad records by
    file.  A file whose latest change is another one is read again and its rows
    are replaced; the rows of a removed or unlisted file go.  ``files`` is
    written last, so a stopped run is simply repeated.
    """
    spark = catalog.sparkSession
    prices, quarantine, files = (KeyedTable(f"{out}/{name}", ["file_id"], 16) for name in ("prices", "quarantine", "files"))
    latest = CH.latest_per_file(changes).select(F.col("fileId").alias("id"), "last_seq", "removed")
    listed = catalog.filter(F.col("mimeType") == "text/csv").select("id").distinct().join(blobs.select("id"), "id", "left_semi")
    wanted = listed.join(latest, "id", "left").filter(~F.coalesce("removed", F.lit(False))).select(
        F.col("id").alias("file_id"), F.coalesce("last_seq", F.lit(0)).alias("seq"))
    files.finish_replacement(spark)
    loaded = files.read(spark, "file_id string, seq bigint, error string").select("file_id", F.col("seq").alias("loaded"))
    different = wanted.join(loaded, "file_id", "full").filter(~F.col("seq").eqNullSafe(F.col("loaded"))).drop("loaded")
    with StagedTable(different, out + "/files") as changed:
        count = changed.count()
        if not count:
            return 0
        contents = changed.filter("seq is not null").join(blobs, F.col("file_id") == F.col("id")).select(F.col("file_id").alias("file_name"), "content")
        with StagedTable(S.open_sheets(contents, S.PRICE_LAYOUT), out + "/files") as opened:
            with StagedTable(S.sheet_records(opened, S.PRICE_LAYOUT).withColumnRenamed("file_name", "file_id"), out + "/files") as records:
                prices.replace_keys(changed, records.filter("ok").drop("ok", "record"))
                quarantine.replace_keys(changed, records.filter("not ok").select("file_id", "record"))
            errors = opened.select(F.col("file_name").alias("file_id"), "error")
            files.replace_keys(changed, changed.filter("seq is not null").join(errors, "file_id", "left"))
    return count


def refused_price_sheets(spark: SparkSession, out: str) -> DataFrame:
    """``file_id, seq, error`` of the files that :func:`follow_price_sheets` refused."""
    return KeyedTable(f"{out}/files", ["file_id"]).read(spark, "file_id string, seq bigint, error string").filter("error is not null")


def drive_price_sheets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price records inside the drive's CSV files, one row per good record."""
    out = new_folder(spark, "drive_price_sheets_load")
    follow_price_sheets(_catalog(spark, data_dir), _changes(spark, data_dir), read_table(spark, data_dir, "file_blobs"), out)
    prices = KeyedTable(f"{out}/prices", ["file_id"]).read(spark, "file_id string, region string, week bigint, price double")
    return prices.select("file_id", "region", "week", "price")


# Expected-result SQL (DuckDB dialect), used by the tests.
_LOADABLE = "('text/csv', 'text/plain', 'application/vnd.ms-excel', 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet', 'application/vnd.ms-excel.sheet.binary.macroenabled.12')"
_ENTRIES = "(SELECT DISTINCT id, name, mimeType, parents FROM drive_files)"

LANDING_MANIFEST_PARTS_SQL = f"""
WITH ids AS (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 + 1 AS part
             FROM (SELECT DISTINCT id FROM drive_files WHERE mimeType IN {_LOADABLE}))
SELECT part, string_agg(id, ',' ORDER BY id) AS ids, count(*) AS files FROM ids GROUP BY part
UNION ALL SELECT 1, 'ignore', 0 WHERE NOT EXISTS (SELECT 1 FROM ids)
"""
CATALOG_BY_PREFIX_SQL = f"SELECT id, name, mimeType FROM {_ENTRIES} WHERE starts_with(name, 'Copy of ')"
CATALOG_ALLOWED_TYPES_SQL = f"SELECT id, name, mimeType FROM {_ENTRIES} WHERE mimeType IN {_LOADABLE}"
CATALOG_FOLDERS_SQL = f"SELECT id, name, parents FROM {_ENTRIES} WHERE mimeType = 'application/vnd.google-apps.folder'"
CATALOG_FIRST_N_SQL = f"SELECT id, name FROM {_ENTRIES} ORDER BY id LIMIT 10"
CATALOG_LOOKUP_CHANGED_SQL = f"""
SELECT c.fileId, e.name, e.mimeType
FROM (SELECT DISTINCT fileId FROM file_changes WHERE fileId IS NOT NULL) c LEFT JOIN {_ENTRIES} e ON e.id = c.fileId
"""
ID_MANIFEST_BY_FOLDER_SQL = f"""
WITH m AS (
  SELECT CASE WHEN len(parents) > 0 THEN parents[1] END AS folder_id,
         string_agg(id, ',' ORDER BY id) AS ids, count(*) AS files
  FROM {_ENTRIES} WHERE mimeType IN {_LOADABLE} GROUP BY 1)
SELECT * FROM m UNION ALL SELECT NULL, 'ignore', 0 WHERE NOT EXISTS (SELECT 1 FROM m)
"""
DUPLICATE_NAMES_PER_FOLDER_SQL = f"""
SELECT CASE WHEN len(parents) > 0 THEN parents[1] END AS folder_id, name, count(*) AS files
FROM {_ENTRIES} WHERE mimeType <> 'application/vnd.google-apps.folder' GROUP BY 1, 2 HAVING count(*) > 1
"""
DRIVE_ORPHANS_SQL = f"""
WITH e AS {_ENTRIES},
l AS (SELECT DISTINCT id AS child, unnest(parents) AS parent FROM e),
root AS (
  SELECT parent FROM l WHERE parent NOT IN (SELECT id FROM e)
  GROUP BY parent ORDER BY count(*) DESC, parent LIMIT 1),
chk AS (
  SELECT l.child,
         bool_or(p.id IS NULL AND l.parent NOT IN (SELECT parent FROM root)) AS unlisted,
         bool_or(p.id IS NOT NULL AND p.mimeType <> 'application/vnd.google-apps.folder') AS not_folder
  FROM l LEFT JOIN e p ON p.id = l.parent GROUP BY l.child),
pr AS (
  SELECT e.id, e.name,
    CASE WHEN e.parents IS NULL OR len(e.parents) = 0 THEN 'no_parent'
         WHEN coalesce(chk.unlisted, false) THEN 'unlisted_parent'
         WHEN coalesce(chk.not_folder, false) THEN 'parent_not_folder'
         WHEN len(e.parents) > 1 THEN 'several_parents' END AS problem
  FROM e LEFT JOIN chk ON chk.child = e.id)
SELECT * FROM pr WHERE problem IS NOT NULL
"""
CATALOG_FULL_PATHS_SQL = f"""
WITH RECURSIVE e AS (SELECT id, name, CASE WHEN len(parents) > 0 THEN parents[1] END AS parent FROM {_ENTRIES}),
climb(start, cur, ids, names, done, top_id, cyc) AS (
  SELECT id, id, [id], [name], false, NULL::VARCHAR, false FROM e
  UNION ALL
  SELECT c.start, p.id, list_append(c.ids, p.id), list_append(c.names, p.name), false, NULL, list_contains(c.ids, p.id)
  FROM climb c JOIN e ce ON ce.id = c.cur JOIN e p ON p.id = ce.parent
  WHERE NOT c.cyc),
ends AS (
  SELECT start, arg_max(cur, len(ids)) AS last, max(len(ids)) AS n, bool_or(cyc) AS cyc,
         arg_max(ids, len(ids)) AS ids, arg_max(names, len(names)) AS names
  FROM climb GROUP BY start)
SELECT ends.start AS id,
       CASE WHEN ends.cyc THEN NULL ELSE array_to_string(list_reverse(ends.names), '/') END AS path,
       CASE WHEN ends.cyc THEN NULL ELSE ends.n END AS depth,
       CASE WHEN ends.cyc THEN ends.ids[ends.n] ELSE le.parent END AS top_id
FROM ends JOIN e le ON le.id = ends.last
"""
CHANGE_FEED_LATEST_PER_FILE_SQL = """
SELECT fileId, max(seq) AS last_seq, arg_max(removed, seq) AS removed, timezone('UTC', arg_max(time, seq)) AS last_time,
       count(*) AS changes
FROM file_changes WHERE fileId IS NOT NULL GROUP BY fileId
"""
INCREMENTAL_FILE_CHANGES_SQL = "SELECT seq, fileId FROM file_changes WHERE seq > 0 AND fileId IS NOT NULL"
DRIVE_FILES_LANDING_SQL = f"""
SELECT e.id, 'processed_file_' || e.name AS staged_name, e.mimeType, b.content
FROM {_ENTRIES} e JOIN file_blobs b ON b.id = e.id WHERE e.mimeType IN {_LOADABLE}
"""
FILE_LANDING_REPORT_SQL = f"""
SELECT CASE WHEN len(e.parents) > 0 THEN e.parents[1] END AS folder_id, count(*) AS listed,
       count(b.id) AS landed, count(*) - count(b.id) AS missing_bytes
FROM {_ENTRIES} e LEFT JOIN file_blobs b ON b.id = e.id WHERE e.mimeType IN {_LOADABLE} GROUP BY 1
"""

LAND_CHANGED_FILES_SQL = f"""
WITH l AS (
  SELECT fileId AS id, max(seq) AS seq, arg_max(removed, seq) AS removed
  FROM file_changes WHERE seq > 0 AND fileId IS NOT NULL GROUP BY fileId)
SELECT e.id, 'processed_file_' || e.name AS staged_name, e.mimeType, b.content, l.seq
FROM {_ENTRIES} e JOIN file_blobs b ON b.id = e.id JOIN l ON l.id = e.id
WHERE e.mimeType IN {_LOADABLE} AND NOT l.removed
"""
FOLDER_TREE_COUNTS_SQL = f"""
WITH RECURSIVE e AS (SELECT id, mimeType, CASE WHEN len(parents) > 0 THEN parents[1] END AS parent FROM {_ENTRIES}),
climb(start, cur, ids, cyc) AS (
  SELECT id, id, [id], false FROM e
  UNION ALL
  SELECT c.start, p.id, list_append(c.ids, p.id), list_contains(c.ids, p.id)
  FROM climb c JOIN e ce ON ce.id = c.cur JOIN e p ON p.id = ce.parent
  WHERE NOT c.cyc),
links AS (SELECT DISTINCT c.start, c.cur AS folder_id FROM climb c WHERE NOT c.cyc AND c.cur <> c.start),
below AS (
  SELECT l.folder_id, count(*) FILTER (WHERE s.mimeType <> 'application/vnd.google-apps.folder') AS files,
         count(*) FILTER (WHERE s.mimeType = 'application/vnd.google-apps.folder') AS subfolders
  FROM links l JOIN e s ON s.id = l.start GROUP BY 1),
direct AS (SELECT parent AS folder_id, count(*) AS direct_files FROM e
           WHERE mimeType <> 'application/vnd.google-apps.folder' GROUP BY 1)
SELECT f.id AS folder_id, coalesce(d.direct_files, 0) AS direct_files, coalesce(b.files, 0) AS files,
       coalesce(b.subfolders, 0) AS subfolders
FROM e f LEFT JOIN direct d ON d.folder_id = f.id LEFT JOIN below b ON b.folder_id = f.id
WHERE f.mimeType = 'application/vnd.google-apps.folder'
"""
