"""Dense surrogate keys without a single-partition window.

``row_number()`` over the whole table sorts every row in one task. Instead rows
are spread over ``buckets`` hash buckets of the natural key; each bucket is
numbered locally, and bucket offsets come from a tiny per-bucket count. The
assignment depends only on the key values, the bucket count and ``start``, so
reruns and recomputed partitions after an executor loss give identical keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labwise.session import stored

# Fixed, so that keys don't depend on a session's settings.
KEY_BUCKETS = 1024


def _bucket(cols: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def assign_dense_keys(df: DataFrame, order_cols: list[str], key_col: str, start: int = 0,
                      buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add ``key_col`` = start + 1 .. start + n, one per row, with no gaps or repeats.

    ``order_cols`` must identify a row.
    """
    with_bucket = df.withColumn("_kb", _bucket(order_cols, buckets))
    w = Window.partitionBy("_kb").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    local = with_bucket.withColumn("_kr", F.row_number().over(w))
    counts = with_bucket.groupBy("_kb").agg(F.count(F.lit(1)).alias("_kn"))
    # The counts frame has at most `buckets` rows, so this small window runs in one task.
    offsets = counts.withColumn(
        "_ko", F.coalesce(F.sum("_kn").over(Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_kb", "_ko")
    keyed = local.join(F.broadcast(offsets), "_kb")
    return keyed.withColumn(key_col, (F.lit(int(start)) + F.col("_ko") + F.col("_kr")).cast("long")).drop("_kb", "_kr", "_ko")


def number_in_place(df: DataFrame, key_col: str) -> DataFrame:
    """Add ``key_col`` = 1 .. n by partition and place there, without moving a row.

    ``df`` is read twice, so it must come from persisted rows or files.
    """
    place = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row in it
    placed = df.withColumn("_place", place).withColumn("_part", F.shiftright("_place", 33))
    # One row per partition, so this window is small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    row = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), "_part").withColumn(key_col, row + F.col("_before") + 1).drop(
        "_place", "_part", "_before")


def number_in_order(df: DataFrame, order: list, key_col: str, purpose: str = "numbered") -> DataFrame:
    """Add ``key_col`` = 1 .. n in the order of the columns ``order``, which must identify a row.

    The rows are dealt into ranges and written, so that every task numbers one range and
    a range keeps its rows when a task is repeated; the counts of the ranges before it are added.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(tasks, *order).withColumn("_range", F.spark_partition_id()), purpose)
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_n")).collect()
    starts, total = [], 0
    for r in sorted(counts):
        starts.append((r["_range"], total))
        total += r["_n"]
    before = df.sparkSession.createDataFrame(starts, "_range int, _before long")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn(key_col, within).join(F.broadcast(before), "_range").withColumn(
        key_col, (F.col(key_col) + F.col("_before")).cast("int")).drop("_range", "_before")


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(scalar.withColumn("_one", F.lit(1))), "_one").drop("_one")


def continue_keys(existing: DataFrame, existing_key: str, new_rows: DataFrame, order_cols: list[str],
                  key_col: str) -> DataFrame:
    """Keys for ``new_rows`` continuing after the largest key in ``existing`` (0 when empty)."""
    start = existing.agg(F.coalesce(F.max(existing_key), F.lit(0)).cast("long").alias("_kstart"))
    keyed = assign_dense_keys(new_rows, order_cols, key_col)
    return with_scalar(keyed, start).withColumn(key_col, F.col(key_col) + F.col("_kstart")).drop("_kstart")
