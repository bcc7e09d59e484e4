"""List a folder tree on a file system as catalog rows.

The result has the catalog shape ``id, name, mimeType, parents`` used by the
catalog operators: ``id`` is the path relative to the root, ``name`` the last
path segment, ``mimeType`` comes from the extension, and ``parents`` holds
the id of the containing folder (``root_id`` for top-level entries).

Folders are listed level by level in tasks, each reading the entries of its own
folders, so every file and folder appears: also empty ones, and names that start
with '_' or '.'.  File contents are never read.
"""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.catalog import FOLDER_TYPE
from tablewash.session import new_folder
from tablewash.sinks import fs

# File extension (lower case) and the MIME type given to it.
EXTENSION_TYPES = {
    "csv": "text/csv",
    "txt": "text/plain",
    "xls": "application/vnd.ms-excel",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "xlsb": "application/vnd.ms-excel.sheet.binary.macroenabled.12",
    "pdf": "application/pdf",
    "json": "application/json",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "gz": "application/gzip",
}
DEFAULT_TYPE = "application/octet-stream"


_ENTRY = "id string, folder boolean"


def _entries(uri: str):
    """The entries of folders, which are given relative to ``uri``."""
    def run(batches):
        store, top = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = store.get_file_info(pafs.FileSelector(f"{top.rstrip('/')}/{folder}"))
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{folder}/{x.base_name}".lstrip("/") for x in found], pa.string()),
                    pa.array([x.type == pafs.FileType.Directory for x in found], pa.bool_())], ["id", "folder"])

    return run


def _walk(spark: SparkSession, root: str) -> DataFrame:
    """Every entry below ``root`` as ``id, folder``."""
    uri = fs.uri(root)
    try:
        pafs.FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        # A store that only Spark's own file system opens can't be listed from Python tasks.
        return spark.createDataFrame(fs.walk(root), _ENTRY)
    target, folders = new_folder(spark, "listing"), spark.createDataFrame([("",)], "id string")
    level = 0
    while True:
        part = f"{target}/level={level}"
        folders.repartition("id").mapInArrow(_entries(uri), _ENTRY).write.parquet(part)
        folders = spark.read.schema(_ENTRY).parquet(part).filter("folder").select("id")
        if folders.isEmpty():
            return spark.read.schema(_ENTRY + ", level int").parquet(target).drop("level")
        level += 1


def list_tree(spark: SparkSession, root: str, root_id: str = "root") -> DataFrame:
    """Catalog rows for every file and folder below ``root``."""
    parts = F.split("id", "/")
    name = F.element_at(parts, -1)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]+)$", 1))
    mapping = F.create_map(*[F.lit(x) for kv in EXTENSION_TYPES.items() for x in kv])
    parent = F.when(F.size(parts) > 1, F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")).otherwise(F.lit(root_id))
    return _walk(spark, root).select(
        "id",
        name.alias("name"),
        F.when(F.col("folder"), F.lit(FOLDER_TYPE)).otherwise(
            F.coalesce(F.try_element_at(mapping, ext), F.lit(DEFAULT_TYPE))).alias("mimeType"),
        F.array(parent).alias("parents"),
    )
