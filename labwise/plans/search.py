"""Lookups at reception for many queries at once, by an index from what can be typed to the best finds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shorter queries find nothing.
SHORTEST = 2


def practitioners_of(requisitions: DataFrame) -> DataFrame:
    """Each known practitioner as on their latest requisition."""
    columns = {"licence_number": "licence_number", "billing_number": "billing_number", "practitioner_first_name": "first_name",
               "practitioner_last_name": "last_name", "practitioner_active": "is_active"}
    known = requisitions.filter("practitioner_last_name is not null").groupBy("practitioner_id").agg(
        F.max_by(F.struct(*[F.col(old).alias(new) for old, new in columns.items()]), F.struct("submitted_at", "requisition_id")).alias("p"))
    return known.select("practitioner_id", "p.*")


def typed(text: Column) -> Column:
    return F.lower(F.trim(text))


def search_practitioners(queries: DataFrame, practitioners: DataFrame, top: int = 20) -> DataFrame:
    """The first ``top`` active practitioners for each query (``query_id``, ``q``), by name.

    A query is the beginning of a first or last name, or a whole licence or billing number, in any case.
    Every such text is a key of an index that holds the best finds only. Spark cuts each key down to
    ``top`` rows before the shuffle, so a beginning that many names share is as cheap as a rare one.
    """
    def beginnings(name: str) -> Column:
        text = typed(F.coalesce(name, F.lit("")))
        return F.when(F.length(text) >= SHORTEST, F.transform(F.sequence(F.lit(SHORTEST), F.length(text)), lambda n: F.left(text, n)))

    nothing = F.array().cast("array<string>")
    keys = F.concat(
        *[F.coalesce(beginnings(n), nothing) for n in ("last_name", "first_name")], F.array(*map(typed, (F.col("licence_number"), F.col("billing_number")))))
    index = practitioners.filter("is_active").select(
        F.explode(F.array_distinct(keys)).alias("key"), "practitioner_id", "first_name", "last_name", "licence_number", "billing_number")
    order = Window.partitionBy("key").orderBy(typed(F.col("last_name")), typed(F.col("first_name")), "practitioner_id")
    index = index.filter(F.length("key") >= SHORTEST).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return queries.select("query_id", typed(F.col("q")).alias("key")).join(index, "key").drop("key")
