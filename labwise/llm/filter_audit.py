"""How a corpus's quality filters interact: what each one removes, alone and in any order.

Documents arrive as a stream of files. Each gets a mask of the filters it fails. One of
them, the duplicate filter, depends on all documents: of equal texts only the one with the
smallest id passes. So the stream keeps the smallest id seen of each text, and counts a
document as a duplicate unless it holds that place. When a smaller id arrives, the mask
that was counted for the earlier holder is taken back and counted anew. All results
follow from the counters of masks, which are small.

Each micro-batch writes to folders of its own number, so one that is repeated after a
failure replaces what it had written.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.session import new_work_dir

FILTERS = "ABCDE"
SHORT, WORDY, CAPITALS, SYMBOLS, COPY = (1 << k for k in range(5))

#: Fewest words; least share of distinct words and largest share of capital letters, in percent.
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 200, 50, 3
MARKS = b"#$%&*|"

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes that don't begin a code point

#: Micro-batches that the files are dealt to. Each reads the smallest ids known so far once.
BATCHES = 4
#: Stands in for a null id, which is larger than all others.
NO_ID = 2**63 - 1

CELLS = "array<struct<part string, good boolean, toxic boolean, n long>>"
SEEN = f"text_key binary, mask int, doc_id long, cells {CELLS}"
COUNTS = "part string, mask int, good boolean, toxic boolean, n long"


def failures(text: bytes | None) -> int:
    """The filters that a text fails by itself, as a mask."""
    text = text or b""
    words = text.split()
    chars = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _UPPER))
    return (
        SHORT * (len(words) < MIN_WORDS)
        | WORDY * (100 * len(set(words)) < MIN_DISTINCT * len(words))
        | CAPITALS * (100 * capitals > MAX_CAPITALS * chars)
        | SYMBOLS * (len(text.translate(None, MARKS)) < len(text))
    )


def _arrived(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row for each text and id of a micro-batch: its mask, and how often it occurs in which part."""

    @F.pandas_udf("int")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([failures(t) for t in texts], dtype="int32")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.unhex(F.sha2(text, 256)).alias("text_key"), mask(text.cast("binary")).alias("mask"),
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
    )
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = rows.join(known, "doc_id", "left").select(*rows.columns, *flags)
    alike = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    return alike.groupBy("text_key", "mask", "doc_id").agg(F.collect_list(F.struct("part", "good", "toxic", "n")).alias("cells"))


def _first(rows: DataFrame, *order: str) -> DataFrame:
    """The row with the smallest id of each text; of several, the first by ``order``."""
    first = F.min(F.struct("doc_id", *order, "cells")).alias("first")
    return rows.groupBy("text_key", "mask").agg(first).select("text_key", "mask", "first.doc_id", "first.cells")


def _counted(rows: DataFrame, cells: str, mask: str, sign: int) -> DataFrame:
    """The cells of each row under a mask, added to the counters or taken back from them."""
    found = rows.select(F.expr(mask).alias("mask"), F.inline(cells))
    return found.select("part", "mask", "good", "toxic", (F.col("n") * sign).alias("n"))


def mask_counts(docs: DataFrame, labels: DataFrame, work_dir: str) -> DataFrame:
    """Run the stream ``docs`` to its end; returns how many documents of each part fail which filters.

    The smallest ids are kept in ``work_dir``, and the progress of the stream too: with the same
    folder, a stopped run goes on where it ended, and files that came later are added to the counts.
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, table: str, batch: int) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{work_dir}/{table}/batch={batch}")
        return spark.read.schema(rows.schema).parquet(f"{work_dir}/{table}/batch={batch}")

    def count(batch: DataFrame, number: int) -> None:
        arrived = written(_arrived(batch, labels), "arrived", number)
        earlier = spark.read.schema(f"{SEEN}, batch int").parquet(f"{work_dir}/smallest").filter(F.col("batch") < number)
        held = _first(earlier.withColumn("age", -F.col("batch")), "age")
        held = held.select("text_key", F.col("doc_id").alias("held_id"), F.col("cells").alias("held"))
        new = _first(arrived).join(held, "text_key", "left").filter("held_id is null or doc_id <= held_id")
        # Rows that repeat the smallest id hold the place together.
        both = F.when(F.col("doc_id") == F.col("held_id"), F.concat("held", "cells")).otherwise(F.col("cells"))
        new = new.select("text_key", "mask", "doc_id", both.alias("cells"), F.col("cells").alias("joined"), "held_id", "held")
        new = written(new, "smallest", number)
        ousted = new.filter("doc_id < held_id")
        changes = [
            _counted(arrived, "cells", f"mask | {COPY}", 1),
            _counted(new, "joined", f"mask | {COPY}", -1), _counted(new, "joined", "mask", 1),
            _counted(ousted, "held", "mask", -1), _counted(ousted, "held", f"mask | {COPY}", 1),
        ]
        written(_summed(reduce(DataFrame.unionByName, changes)), "changes", number)

    for table, schema in (("smallest", SEEN), ("changes", COUNTS)):
        written(spark.createDataFrame([], schema), table, -1)
    query = docs.writeStream.foreachBatch(count).option("checkpointLocation", f"{work_dir}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return _summed(spark.read.schema(COUNTS).parquet(f"{work_dir}/changes")).filter("n != 0")


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def filter_effects(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from the counters of :func:`mask_counts`.

    A row for each ``part``, ``filter_order`` and ``step``, and its numbers of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing it, but removed earlier), ``unique_fails`` (failing this
    filter only), ``good_lost`` and ``toxic_lost`` (removed here with that label), and ``shapley``
    (removed by this filter, summed over all orders).
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    fails = F.concat(*[F.when(F.col("mask").bitwiseAND(1 << k) != 0, f).otherwise("") for k, f in enumerate(FILTERS)])
    masks = counts.groupBy("part", fails.alias("fails")).agg(
        F.sum("n").alias("n"), F.sum(F.col("good").cast("int") * F.col("n")).alias("good"),
        F.sum(F.col("toxic").cast("int") * F.col("n")).alias("toxic"),
    )
    steps = masks.select("*", F.explode(F.array(*map(F.lit, orders))).alias("filter_order"))
    steps = steps.select("*", F.posexplode(F.split("filter_order", "")).alias("at", "filter"))
    own = F.col("fails").contains(F.col("filter"))
    earlier = F.expr("translate(left(filter_order, at), fails, '') != left(filter_order, at)")

    def total(condition: Column, of: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of) if isinstance(of, str) else of).otherwise(0)).cast("long")

    share = F.expr(f"n * {len(orders)} div greatest(length(fails), 1)")
    return steps.groupBy("part", "filter_order", (F.col("at") + 1).alias("step")).agg(
        total(~own & ~earlier).alias("kept"), total(own & ~earlier).alias("removed"), total(own & earlier).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"), total(own & ~earlier, "good").alias("good_lost"),
        total(own & ~earlier, "toxic").alias("toxic_lost"), total(own, share).alias("shapley"),
    )


def audited_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The effects of the five filters on all documents, by language.

    Null texts count as empty and null languages as an empty one. Documents without a label are neither
    good nor toxic. Rows that repeat an id are counted each, and don't make each other duplicates;
    an empty table gives an empty result.
    """
    path = f"{sf_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    files = max(1, -(-len(docs.inputFiles()) // BATCHES))
    # As a pattern, the path may also name a single file; streams otherwise read folders only.
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", files).parquet(f"{sf_dir}/{{documents}}.parquet")
    counts = mask_counts(stream, spark.read.parquet(f"{sf_dir}/labels.parquet"), new_work_dir(spark, "filter-audit"))
    return filter_effects(counts)
