"""The closest row before or after each row of an ordered table, however large its groups are.

A window per key sorts the whole history of a key in one task, and a join of all rows of
a key with all its versions makes their product. Here the table is dealt into ranges of its
order instead. Every task looks through one range, and what lies beyond its edge comes from a
summary with one row per range. A key with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labwise.session import stored


def in_ranges(df: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """``df`` written in ranges of the columns ``order`` (nulls first), numbered by ``_range``."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(tasks, *order).withColumn("_range", F.spark_partition_id()), purpose)


def closest(ranged: DataFrame, order: list[str], what: Column, name: str, after: bool = False) -> DataFrame:
    """Add ``name``: ``what`` of the closest row before this one (or ``after`` it) where it isn't null.

    ``ranged`` comes from :func:`in_ranges` with the same ``order``. Rows of other keys count
    as well, so ``what`` carries the key and the caller compares it. Rows that tie in ``order``
    stand in any order.
    """
    way = [F.desc_nulls_last(c) if after else F.asc_nulls_first(c) for c in order]
    until_here = Window.partitionBy("_range").orderBy(*way).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranged.withColumn("_what", what)
    pick = F.min_by if after else F.max_by
    edges = rows.groupBy("_range").agg(pick(F.col("_what"), F.when(F.col("_what").isNotNull(), F.struct(*order))).alias("_edge"))
    # One row per range, so this window is small.
    ranges = Window.orderBy(F.desc("_range") if after else F.asc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = edges.select("_range", F.last("_edge", ignorenulls=True).over(ranges).alias("_beyond"))
    found = rows.withColumn("_here", F.last("_what", ignorenulls=True).over(until_here)).join(F.broadcast(beyond), "_range")
    return found.withColumn(name, F.coalesce("_here", "_beyond")).drop("_what", "_here", "_beyond")
