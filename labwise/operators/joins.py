"""Join helpers: size-checked broadcast and null-key splitting for skewed left joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalog-sized tables (tests, payers, ranges, maps) hold a few thousand rows at most.
DEFAULT_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows; counting stops beyond that."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, bound: DataFrame | None = None,
                      max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    ``bound`` is a source table with at least as many rows as ``df`` (``df`` is
    derived from it by filters, projections and many-to-one joins); counting that
    plain scan is cheaper than running ``df``'s plan twice. The count is a
    ``limit(max_rows + 1)`` count, which stops early on large inputs. Beyond the
    bound the frame is returned as is and Catalyst/AQE plan a shuffle join, so a
    catalog that grows never exhausts executor memory.
    """
    return F.broadcast(df) if is_small(df if bound is None else bound, max_rows) else df


def left_join_split_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``key``, with NULL-key rows kept out of the shuffle.

    A NULL key never matches, yet a sort-merge join would hash every NULL-key row
    to the same reducer; when a third of the rows lack the key that reducer is the
    whole job. Those rows take the join's right columns as NULL and are unioned back.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.filter(F.col(key).isNotNull()).join(right, on=key, how="left")
    unmatched = left.filter(F.col(key).isNull())
    for c in right_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return matched.unionByName(unmatched.select(*matched.columns))
