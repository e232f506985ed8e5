"""Where jobs keep their intermediate and output data."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _local_master(spark: SparkSession) -> bool:
    """Whether driver and tasks are one process; ``local-cluster[...]`` has executors of its own."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder and return it.

    The folder comes from the session: either the SparkContext already has one
    or ``spark.checkpoint.dir`` names it. On a cluster it must be shared
    storage every executor can reach, so only a local-mode session gets a
    folder of its own when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _local_master(spark):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session may keep its checkpoints in a folder of its own.
        configured = tempfile.mkdtemp(prefix="haulkpi-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's checkpoint folder.

    Meant for a small derived result (one row per month, per customer or per
    truck-month) that several branches of one plan read, such as a report and
    the company figure it is compared with: every branch then reads the stored
    rows instead of rerunning the scans and shuffles of the fact tables behind
    them. The lineage is cut as well, so a lost executor does not send the
    work back to the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(root: str, name: str) -> str:
    """A new, unique folder name under ``root`` for one run's output."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: ``spark.haulkpi.output.dir`` if the session sets
    it, else the session's warehouse folder.

    On a cluster the folder must be shared by all machines; a path on a mounted disk is as good as
    one in an object store. Spark's default warehouse, a folder where the driver was started, is not
    taken for shared: a cluster then uses the checkpoint folder, a local session a new folder of its own.
    """
    named = spark.conf.get("spark.haulkpi.output.dir", None)
    if named:
        return named.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not warehouse.endswith(f"{os.getcwd()}/spark-warehouse"):
        return warehouse
    return tempfile.mkdtemp(prefix="haulkpi-output-") if _local_master(spark) else ensure_checkpoint_dir(spark)
