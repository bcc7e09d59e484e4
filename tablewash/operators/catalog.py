"""Operators over a file catalog: ``id, name, mimeType, parents``.

A catalog listing may repeat rows; rows sharing an id are identical copies,
so every operator first takes distinct ids.  Folder structure is given by
parent links; the first parent is the one used for paths and manifests.
Folder paths are resolved with pointer jumping: each round doubles the
climbed distance, so a tree of depth d needs about log2(d) self-joins instead
of d, and lineage is cut after every round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.common import numbered

FOLDER_TYPE = "application/vnd.google-apps.folder"

# The five loadable types: csv, plain text and three spreadsheet formats.
LOADABLE_TYPES = [
    "text/csv",
    "text/plain",
    "application/vnd.ms-excel",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "application/vnd.ms-excel.sheet.binary.macroenabled.12",
]

STAGED_PREFIX = "processed_file"


def distinct_entries(catalog: DataFrame) -> DataFrame:
    """One row per id (listing copies are identical)."""
    return catalog.dropDuplicates(["id"])


def first_parent(parents: Column | str = "parents") -> Column:
    """parents[0], or NULL when parents is NULL or empty."""
    p = F.col(parents) if isinstance(parents, str) else parents
    return F.get(p, 0)


def by_prefix(catalog: DataFrame, prefix: str) -> DataFrame:
    """Entries whose name begins with ``prefix`` exactly (case-sensitive)."""
    return distinct_entries(catalog.filter(F.col("name").startswith(prefix)).select("id", "name", "mimeType"))


def allowed_types(catalog: DataFrame, types: list[str] = LOADABLE_TYPES) -> DataFrame:
    """Entries of the loadable types, by exact MIME type."""
    return distinct_entries(catalog.filter(F.col("mimeType").isin(types)).select("id", "name", "mimeType"))


def of_type(catalog: DataFrame, mime_type: str = FOLDER_TYPE) -> DataFrame:
    """Entries of one type (folders by default), without the type column."""
    return distinct_entries(catalog.filter(F.col("mimeType") == mime_type).select("id", "name", "parents"))


def lookup(ids: DataFrame, catalog: DataFrame, id_column: str = "fileId") -> DataFrame:
    """Name and type for each id; NULLs when the id is not listed."""
    entries = distinct_entries(catalog.select("id", "name", "mimeType"))
    return ids.join(entries.withColumnRenamed("id", id_column), id_column, "left").select(id_column, "name", "mimeType")


def first_n(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The n smallest ids in binary order, with their names (of copies, the smallest name)."""
    return catalog.groupBy("id").agg(F.min("name").alias("name")).orderBy("id").limit(n)


def id_manifests(catalog: DataFrame, types: list[str] = LOADABLE_TYPES, empty_marker: str = "ignore") -> DataFrame:
    """Comma-joined ids of loadable files per first-parent folder.

    When nothing qualifies the result is one row ``(NULL, empty_marker, 0)``.
    """
    spark = catalog.sparkSession
    with_folder = distinct_entries(
        catalog.filter(F.col("mimeType").isin(types)).select("id", first_parent().alias("folder_id"))
    )
    manifests = with_folder.groupBy("folder_id").agg(
        F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids"),
        F.count(F.lit(1)).alias("files"),
    )
    marker = spark.createDataFrame([(1, None, empty_marker, 0)], "k INT, folder_id STRING, ids STRING, files BIGINT")
    nothing = marker.join(manifests.select(F.lit(1).alias("k")).limit(1), "k", "left_anti").drop("k")
    return manifests.unionByName(nothing)


def duplicate_names(catalog: DataFrame) -> DataFrame:
    """(first-parent folder, name) pairs held by more than one non-folder id."""
    files = distinct_entries(
        catalog.filter(F.col("mimeType") != FOLDER_TYPE).select("id", "name", first_parent().alias("folder_id"))
    )
    return (
        files.groupBy("folder_id", "name")
        .agg(F.count(F.lit(1)).alias("files"))
        .filter(F.col("files") > 1)
    )


def drive_root(catalog: DataFrame) -> str | None:
    """The unlisted parent id named by the most entries (ties: smallest id)."""
    entries = distinct_entries(catalog.select("id", "parents"))
    links = entries.select("id", F.explode("parents").alias("parent")).distinct()
    unlisted = links.join(entries.select(F.col("id").alias("parent")), "parent", "left_anti")
    top = unlisted.groupBy("parent").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "parent").limit(1).collect()
    return top[0]["parent"] if top else None


def orphans(catalog: DataFrame) -> DataFrame:
    """Entries whose parent links are missing, dangling or ambiguous, with the first problem."""
    root = drive_root(catalog)
    entries = distinct_entries(catalog.select("id", "name", "mimeType", "parents"))
    links = entries.select(F.col("id").alias("child"), F.explode("parents").alias("parent"))
    if root is not None:
        links = links.filter(F.col("parent") != root)
    parents = entries.select(F.col("id").alias("parent"), F.col("mimeType").alias("parent_type"))
    checked = links.join(parents, "parent", "left").groupBy("child").agg(
        F.bool_or(F.col("parent_type").isNull()).alias("unlisted"),
        F.bool_or(F.col("parent_type").isNotNull() & (F.col("parent_type") != FOLDER_TYPE)).alias("not_folder"),
    )
    joined = entries.join(checked.withColumnRenamed("child", "id"), "id", "left")
    n_parents = F.coalesce(F.size("parents"), F.lit(0))
    problem = (
        F.when((F.col("parents").isNull()) | (n_parents == 0), F.lit("no_parent"))
        .when(F.coalesce(F.col("unlisted"), F.lit(False)), F.lit("unlisted_parent"))
        .when(F.coalesce(F.col("not_folder"), F.lit(False)), F.lit("parent_not_folder"))
        .when(n_parents > 1, F.lit("several_parents"))
    )
    return joined.select("id", "name", problem.alias("problem")).filter(F.col("problem").isNotNull())


def ancestry(catalog: DataFrame, checkpoint_rounds: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per entry: the ids and names climbed from the entry up through listed first parents.

    Columns: ``id``, ``ids`` and ``names`` (climb order, the entry first),
    ``top_id`` (the unlisted parent where climbing stopped, NULL at a NULL
    parent, or the first revisited id on a cycle) and ``cycle``.
    Pointer jumping: each round joins every unfinished chain with the chain
    of its current end, doubling the climbed distance.  Only entries that hold
    others climb; all others take over the chain of their parent in one join.
    Columns named in ``carry`` are passed through from each entry.
    """
    entries = distinct_entries(catalog.select("id", "name", first_parent().alias("parent"), *carry))
    holding = entries.select(F.col("parent").alias("id")).distinct()
    holders = _climb(entries.join(holding, "id", "left_semi"), checkpoint_rounds, carry)
    above = holders.select(
        F.col("id").alias("parent"), F.col("ids").alias("p_ids"), F.col("names").alias("p_names"),
        F.col("top_id").alias("p_top"), F.col("cycle").alias("p_cycle"),
    )
    others = entries.join(holding, "id", "left_anti").join(above, "parent", "left")
    nothing = F.array().cast("array<string>")
    return holders.unionByName(others.select(
        "id",
        *carry,
        F.concat(F.array("id"), F.coalesce("p_ids", nothing)).alias("ids"),
        F.concat(F.array("name"), F.coalesce("p_names", nothing)).alias("names"),
        F.when(F.col("p_ids").isNull(), F.col("parent")).otherwise(F.col("p_top")).alias("top_id"),
        F.coalesce("p_cycle", F.lit(False)).alias("cycle"),
    ))


def _climb(entries: DataFrame, checkpoint_rounds: bool, carry: tuple[str, ...]) -> DataFrame:
    """The chains of ``entries`` (``id, name, parent``), found by pointer jumping."""
    listed = entries.select(F.col("id").alias("parent"), F.lit(True).alias("parent_listed"))
    start = entries.join(listed, "parent", "left").select(
        "id",
        *carry,
        F.array("id").alias("ids"),
        F.array("name").alias("names"),
        F.when(F.col("parent_listed"), F.col("parent")).alias("next"),
        F.when(F.col("parent_listed").isNull(), F.col("parent")).alias("top_id"),
        F.col("parent_listed").isNull().alias("done"),
        F.lit(False).alias("cycle"),
    )
    # Finished chains are checkpointed once and only looked up afterwards;
    # each round rewrites just the chains that are still climbing.
    finished: list[DataFrame] = []
    active = start
    while True:
        if checkpoint_rounds:
            active = active.checkpoint(eager=True)
        finished.append(active.filter("done"))
        active = active.filter(~F.col("done"))
        if active.isEmpty():
            break
        lookup = reduce(DataFrame.unionByName, finished + [active])
        ends = lookup.select(
            F.col("id").alias("next"),
            F.col("ids").alias("e_ids"),
            F.col("names").alias("e_names"),
            F.col("next").alias("e_next"),
            F.col("top_id").alias("e_top"),
            F.col("done").alias("e_done"),
        )
        joined = active.join(ends, "next", "left")
        ids = F.concat("ids", "e_ids")
        has_repeat = F.size(F.array_distinct(ids)) < F.size(ids)
        stepped = joined.select(
            "id",
            *carry,
            ids.alias("ids"),
            F.concat("names", "e_names").alias("names"),
            F.col("e_next").alias("next"),
            F.col("e_top").alias("top_id"),
            F.col("e_done").alias("done"),
            has_repeat.alias("cycle"),
        )
        active = stepped.select(
            "id",
            *carry,
            "ids",
            "names",
            "next",
            F.when(F.col("cycle"), _first_repeat(F.col("ids"))).otherwise(F.col("top_id")).alias("top_id"),
            (F.col("done") | F.col("cycle")).alias("done"),
            "cycle",
        )
    result = reduce(DataFrame.unionByName, finished)
    return result.select("id", *carry, "ids", "names", "top_id", "cycle")


def _first_repeat(ids: Column) -> Column:
    """The first element of ``ids`` that already occurred earlier in it."""
    positions = F.filter(
        F.sequence(F.lit(1), F.size(ids)), lambda i: F.array_position(ids, F.element_at(ids, i)) < i
    )
    return F.element_at(ids, F.element_at(positions, 1).cast("int"))


def full_paths(catalog: DataFrame) -> DataFrame:
    """Per entry: its folder path from the topmost listed ancestor, depth and top id."""
    a = ancestry(catalog)
    return a.select(
        "id",
        F.when(~F.col("cycle"), F.array_join(F.reverse("names"), "/")).alias("path"),
        F.when(~F.col("cycle"), F.size("names")).cast("bigint").alias("depth"),
        "top_id",
    )


def tree_counts(catalog: DataFrame) -> DataFrame:
    """Per folder: direct files, files below at any depth, and subfolders below.

    A chain that revisits an id is cut at the revisit.  Ancestor links are
    exploded (one row per entry and ancestor) and counted with partial
    aggregation, so a folder holding most of the tree is not a hot task.
    """
    entries = distinct_entries(catalog.select("id", "mimeType", first_parent().alias("parent")))
    a = ancestry(catalog, carry=("mimeType",))
    # Distinct ancestors in climb order, the entry itself excluded.
    chain = F.slice(F.array_distinct("ids"), 2, 1_000_000_000)
    links = a.select("mimeType", F.explode(chain).alias("folder_id"))
    below = links.groupBy("folder_id").agg(
        F.count_if(F.col("mimeType") != FOLDER_TYPE).alias("files"),
        F.count_if(F.col("mimeType") == FOLDER_TYPE).alias("subfolders"),
    )
    direct = (
        entries.filter(F.col("mimeType") != FOLDER_TYPE)
        .groupBy(F.col("parent").alias("folder_id"))
        .agg(F.count(F.lit(1)).alias("direct_files"))
    )
    folders = entries.filter(F.col("mimeType") == FOLDER_TYPE).select(F.col("id").alias("folder_id"))
    return (
        folders.join(direct, "folder_id", "left")
        .join(below, "folder_id", "left")
        .select(
            "folder_id",
            F.coalesce("direct_files", F.lit(0)).cast("bigint").alias("direct_files"),
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("subfolders", F.lit(0)).cast("bigint").alias("subfolders"),
        )
    )


def manifest_parts(catalog: DataFrame, size: int = 100, types: list[str] = LOADABLE_TYPES) -> DataFrame:
    """The ids of all loadable files, cut in ascending order into manifests of ``size``: ``part, ids, files``.

    Only the last part may be shorter.  If nothing qualifies, part 1 says ``ignore``.
    """
    ids = catalog.filter(F.col("mimeType").isin(types)).select("id").distinct()
    placed = numbered(ids, "id").withColumn("part", F.ceil(F.col("place") / size))
    parts = placed.groupBy("part").agg(
        F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"), F.count(F.lit(1)).alias("files"))
    nothing = placed.agg(F.count(F.lit(1)).alias("files")).filter("files = 0").select(
        F.lit(1).cast("bigint").alias("part"), F.lit("ignore").alias("ids"), "files")
    return parts.unionByName(nothing)


def staged_name(name: Column | str = "name", prefix: str = STAGED_PREFIX) -> Column:
    """The landing name of a file: ``<prefix>_<name>``."""
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(prefix + "_"), n)


def landing_rows(catalog: DataFrame, blobs: DataFrame, types: list[str] = LOADABLE_TYPES) -> DataFrame:
    """Loadable files that have stored bytes: id, staged_name, mimeType, content."""
    selected = allowed_types(catalog, types)
    return selected.join(blobs.select("id", "content"), "id").select(
        "id", staged_name().alias("staged_name"), "mimeType", "content"
    )


def missing_bytes(catalog: DataFrame, blobs: DataFrame, types: list[str] = LOADABLE_TYPES) -> DataFrame:
    """Loadable files without stored bytes."""
    return allowed_types(catalog, types).join(blobs.select("id"), "id", "left_anti")


def landing_report(catalog: DataFrame, blobs: DataFrame, types: list[str] = LOADABLE_TYPES) -> DataFrame:
    """Per first-parent folder: loadable files listed, those with stored bytes
    (landed) and those without."""
    selected = distinct_entries(
        catalog.filter(F.col("mimeType").isin(types)).select("id", first_parent().alias("folder_id"))
    )
    stored = blobs.select("id", F.lit(True).alias("__stored"))
    return (
        selected.join(stored, "id", "left")
        .groupBy("folder_id")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count_if(F.col("__stored").isNotNull()).alias("landed"),
            F.count_if(F.col("__stored").isNull()).alias("missing_bytes"),
        )
    )
