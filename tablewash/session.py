"""Session helpers: shared work folders and table paths.

Jobs that write tables, checkpoints or staging data put them under one shared
folder.  On a cluster that folder is the one named by ``spark.checkpoint.dir``
(it must be on a file system every executor can reach).  Only when the setting
is absent, as in local tests, does the library pick a folder of its own and
register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging areas and job outputs."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session exposes no SparkContext; the
        # setting must then come from the session configuration.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tablewash-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the work root, unique per call."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder (reliable checkpoint).

    Used where a result carries a non-deterministic column (such as a random
    UUID) that must not change if a lost partition is recomputed.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
