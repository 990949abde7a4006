"""Raw CSV exports without line numbers, read as records numbered in file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterdesk.session import materialize

# Columns read from a file at most; a wanted column beyond them counts as missing.
MAX_FIELDS = 64


def read_numbered_csv(
    spark: SparkSession, path: str, columns: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """(row_pos, *columns) as text: one row per record, numbered from 0 through all files in name order.

    Every file starts with its own header line, and its columns are found by
    name, in any order.  ``optional`` columns are NULL where a file lacks them;
    any other missing column is an error.  Quoted fields may hold commas, line
    breaks and doubled quotes.  Empty fields are NULL.

    A file with quoted line breaks is read by one task, in order, so a record's
    number is its place in the file plus the records of the files before it.
    Large exports should therefore come in several files.
    """
    names = [f"f{i}" for i in range(MAX_FIELDS)]
    lines = (
        spark.read.schema(", ".join(f"{n} STRING" for n in names))
        .options(header="false", quote='"', escape='"', multiLine="true", encoding="UTF-8")
        .csv(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("at"),
            F.array(*names).alias("fields"),
        )
    )
    lines = materialize(lines, "csv_records")
    in_name_order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(F.col("file").alias("_file")).agg(
        F.min("at").alias("header_at"), F.count(F.lit(1)).alias("n_lines")
    )
    # Headers are looked up by place: an aggregate over all fields would sort every record.
    files = lines.join(F.broadcast(starts), (F.col("file") == F.col("_file")) & (F.col("at") == F.col("header_at"))).select(
        "file", "header_at", F.transform("fields", lambda name: F.ltrim(name, F.lit("\ufeff"))).alias("header"),
        F.coalesce(F.sum(F.col("n_lines") - 1).over(in_name_order), F.lit(0)).alias("before"),
    )
    files = materialize(files, "csv_files")
    required = F.array(*[F.lit(c) for c in columns if c not in optional])
    missing = files.select(F.explode(F.array_except(required, "header")).alias("name")).distinct().collect()
    if missing:
        raise ValueError(f"CSV header without {', '.join(sorted(r.name for r in missing))}")

    def field(name: str) -> F.Column:
        place = F.array_position("header", F.lit(name)).cast("int") - 1
        return F.nullif(F.get("fields", place), F.lit("")).alias(name)

    return (
        lines.join(F.broadcast(files), "file")
        .where(F.col("at") > F.col("header_at"))
        .select((F.col("at") - F.col("header_at") - 1 + F.col("before")).alias("row_pos"), *map(field, columns))
    )
