"""Finding the rows of groups: where few groups hold most rows, and where few rows are wanted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups with more than one row in this many are looked up by broadcast; there can be no more of them than this.
HEAVY_SHARE = 1000


def attach_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join ``rows`` with ``groups`` on ``keys``; ``groups`` has one row per key.

    ``size`` names the column of ``groups`` with the number of rows that share the key.
    A group above a thousandth of all grouped rows is found in a broadcast table, which
    the threshold holds to a thousand rows; its rows are spread over the shuffle of the
    remaining ones, so no key gathers more than a thousandth of the rows in a task.
    Rows without a group, or with a null key, get nulls.
    """
    values = [c for c in groups.columns if c not in keys]
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    heavy = F.col(size) * HEAVY_SHARE > F.lit(total)
    top = groups.filter(heavy).select(*keys, F.struct(*values).alias("_top"))
    # Always 0, but not a literal: Spark would leave a constant slot out of the shuffle, and the hot keys would meet again.
    slot = (F.col(size) < 0).cast("int").alias("_slot")
    rest = groups.filter(~heavy).select(*keys, slot, F.struct(*values).alias("_rest"))
    # Groups dealt by their key alone could stay so, and would draw all rows of a hot key to one task.
    rest = rest.repartition(*keys, "_slot")
    spread = F.when(F.col("_top").isNull(), 0).otherwise(F.monotonically_increasing_id() % 4096 + 1).cast("int")
    found = rows.join(F.broadcast(top), keys, "left").withColumn("_slot", spread).join(rest, [*keys, "_slot"], "left")
    group = F.coalesce("_top", "_rest")
    return found.select(*[F.col(c) for c in rows.columns], *[group[c].alias(c) for c in values])


#: A sieve has so many bits, 16 MB, whatever the number of keys.
SIEVE_BITS = 27
#: The same for one of few keys: 1 MB.
SMALL_SIEVE_BITS = 23


def sieve(keys: DataFrame, column: str) -> np.ndarray:
    """A bit table of the keys in ``column`` (longs), small enough to send to every task.

    It only spares work: the more keys there are, the more others it lets through, so what
    passes still has to be joined.
    """
    return _tables(keys.select(_bit(column, SIEVE_BITS, 0).alias("set")))[0]


def sieves(keys: DataFrame, column: str, few: Column) -> tuple[np.ndarray, np.ndarray]:
    """The :func:`sieve` of all keys and a small one of those for which ``few`` holds, from one pass."""
    small = F.when(few, _bit(column, SMALL_SIEVE_BITS, 1 << (SIEVE_BITS - 6)))
    both = F.filter(F.array(_bit(column, SIEVE_BITS, 0), small), lambda x: x.isNotNull())
    return _tables(keys.select(F.explode(both).alias("set")))


def _bit(column: str, bits: int, offset: int) -> Column:
    """The word and the bit in it that stand for a key in a table that begins at word ``offset``."""
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    return F.struct((F.shiftright(slot, 6) + offset).cast("int").alias("word"), bit.alias("bit"))


def _tables(keys: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = keys.groupBy("set.word").agg(F.bit_or("set.bit").alias("bits")).toArrow()
    large = 1 << (SIEVE_BITS - 6)
    table = np.zeros(large + (1 << (SMALL_SIEVE_BITS - 6)), np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table[:large].view(np.uint64), table[large:].view(np.uint64)


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` may be in the sieve ``table``; those that are in it always pass."""
    slot = keys.astype(np.int64, copy=False).view(np.uint64) & np.uint64(64 * len(table) - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
