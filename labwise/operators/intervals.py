"""Interval joins bounded by time buckets.

A plain equi-join on (user, entity) followed by a time filter would pair every
view with every override of the same key — quadratic for a hot key. Here both
sides also join on an hour-sized bucket: each interval start is repeated into
the buckets its window touches, so candidate pairs stay within one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join_latest(points: DataFrame, starts: DataFrame, keys: list[str], point_ts: str, start_ts: str,
                         width_seconds: int, start_id: str) -> DataFrame:
    """For each point, the latest start with start <= point <= start + width on equal keys.

    Ties on the start time go to the largest ``start_id``. Points without a
    matching start keep NULL start columns. The bucket width equals the window
    width, so a start spans at most two buckets.
    """
    width = int(width_seconds)
    pbucket = F.floor(F.unix_timestamp(point_ts) / width).cast("long")
    sb = F.floor(F.unix_timestamp(start_ts) / width).cast("long")
    start_cols = [c for c in starts.columns if c not in keys]
    s = starts.select(*keys, *start_cols, F.explode(F.array(sb, sb + 1)).alias("_b"))
    p = points.withColumn("_b", pbucket)
    pairs = p.join(s, keys + ["_b"], "inner").filter(
        (F.col(start_ts) <= F.col(point_ts))
        & (F.col(point_ts) <= F.col(start_ts) + F.expr(f"INTERVAL {width} SECONDS"))
    )
    point_id_cols = [c for c in points.columns]
    best = pairs.groupBy(*point_id_cols).agg(
        F.max_by(F.struct(*start_cols), F.struct(F.col(start_ts), F.col(start_id))).alias("_best"))
    return points.join(best, point_id_cols, "left").select(*point_id_cols, "_best.*")
