"""Joins that stay balanced when a few keys hold a large share of the rows.

One account sends a tenth of all chat messages and one phrase may be typed by
every customer.  A plain shuffle join puts all rows of such a key into one
task.  :func:`spread_join` cuts the rows of busy keys into pieces and gives
each piece its own copy of the key's partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is busy when it holds more than one row in SHARES.
SHARES = 1_000


def busy_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(_hash, _pieces) of the busy keys: fewer than SHARES rows, whatever the size of the table.

    A piece holds about one row in SHARES.  Keys are told apart by their hash;
    two keys with one hash are merely cut into the same number of pieces.
    """
    hashes = rows.select(F.xxhash64(*keys).alias("_hash"))
    total = hashes.agg(F.count(F.lit(1))).scalar()
    shares = F.col("_n") * SHARES / total
    return hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(shares > 1).select(
        "_hash", F.ceil(shares).alias("_pieces")
    )


def spread_join(left: DataFrame, right: DataFrame, on: dict[str, str], row_id: str, how: str = "inner",
                counted: DataFrame | None = None, counted_on: list[str] | None = None,
                even: bool = False) -> DataFrame:
    """Join ``left`` with ``right`` on equal columns, cutting busy keys of ``left`` into pieces.

    ``on`` maps left columns to right columns of the same type; their names
    must differ.  ``row_id`` names a left column that tells rows apart, so a
    repeated task deals them alike.  ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``: the result is that of the plain join,
    missing keys included, which match nothing.

    Busy keys are counted in ``left``.  Where that is costly to compute twice,
    ``counted`` is an earlier table with about the same rows, and
    ``counted_on`` the left join columns that it has.

    ``even`` keeps all shuffle partitions apart.  It is for joins that make far
    more rows than they read, where merging small partitions would leave the
    work to a few tasks.
    """
    keys = counted_on or list(on)
    busy = F.broadcast(busy_keys(left if counted is None else counted, keys))
    pieces = F.coalesce("_pieces", F.lit(1))
    cut = (
        left.withColumn("_hash", F.xxhash64(*keys)).join(busy, "_hash", "left")
        .withColumn("_piece", F.pmod(F.xxhash64(F.lit("piece"), row_id), pieces)).drop("_hash", "_pieces")
    )
    copies = (
        right.withColumn("_hash", F.xxhash64(*[on[k] for k in keys])).join(busy, "_hash", "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1))).drop("_hash", "_pieces")
    )
    if even:
        tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        cut = cut.repartition(tasks, "_piece", *on)
        copies = copies.repartition(tasks, "_copy", *on.values())
    same = F.col("_piece") == F.col("_copy")
    for left_key, right_key in on.items():
        same = same & (F.col(left_key) == F.col(right_key))
    return cut.join(copies, same, how).drop("_piece", "_copy")
