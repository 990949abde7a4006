"""Session helpers: where jobs write their tables, and bounded collects."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this library's tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``, which a cluster
    points at storage every executor sees.  A local session without one uses
    a folder inside its SQL warehouse, registered as the checkpoint folder;
    on a cluster that could be one machine's disk, so the setting is required.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = posixpath.join(warehouse.rstrip("/"), "counterdesk-work")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base


def new_table_path(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used folder for one output table of one run."""
    return posixpath.join(shared_dir(spark), kind, f"{kind}-{uuid.uuid4().hex}")


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a dimension table that is small by definition.

    Used only for dictionaries such as the category keywords or the fitted
    vocabulary, whose size is fixed or capped; anything larger is refused
    instead of being pulled through the driver.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to collect it")
    return rows


def materialize(df: DataFrame, kind: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan, so
    expensive steps (such as Python scoring) run once; the read-back cuts the
    lineage, and the copy survives executor loss because it lives in shared
    storage.  A reliable ``checkpoint()`` would compute the plan twice.
    """
    path = new_table_path(df.sparkSession, kind)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
