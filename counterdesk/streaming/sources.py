"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from counterdesk.sources.tables import SCHEMAS

INTAKE_SCHEMA = SCHEMAS["turns"] + ", batch_id BIGINT"


def existing_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such folder yet.

    Any other error is raised: taking it for a missing table would make a
    stream start over and drop what it has stored.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_glob(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for ``<name>.parquet`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one shop table as a stream of files, with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(data_dir, name))


def stream_folder(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder that files land in as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def store_new_turns(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Append a micro-batch's first deliveries to the intake table and return them.

    Repeated deliveries are identical rows, so they arrived at the same time, and
    only stored files that reach into the batch's span of arrival times are read.
    A message is kept however late it arrives.  A repeated batch replaces its own
    folder.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(["message_id"])
    stored = existing_table(spark, table, INTAKE_SCHEMA)
    if stored is not None:
        first, last = batch.agg(F.min("received_ts"), F.max("received_ts")).first()
        same_time = F.col("received_ts").isNull() | F.col("received_ts").between(F.lit(first), F.lit(last))
        earlier = stored.where((F.col("batch_id") < batch_id) & same_time)
        new = new.join(earlier.select("message_id"), "message_id", "left_anti")
    path = posixpath.join(table, f"batch_id={batch_id}")
    new.write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMAS["turns"]).parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
