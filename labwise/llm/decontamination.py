"""Finding benchmark passages in training documents.

A passage can only resemble a benchmark item if they share a word shingle. Where one is
shared, the window of the item's size that lines up with it is cut out of the document
and gets a SimHash fingerprint. Fingerprints are compared through several indexes, one
for each block of bits: with more blocks than the greatest distance allowed, two
fingerprints within that distance agree in at least one block, so none is missed. The
weighted shingles of each window and item found this way decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.llm.lookup import attach_groups
from labwise.operators.joins import bounded_broadcast
from labwise.session import stored

WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of texts that share 0.8 of their shingles differ in 10 of 64 bits, by a
#: standard deviation of 3; this allows for four.
RADIUS = 21


#: White space, symbols and punctuation: of ASCII and Latin-1, general and East Asian. Letters are in lower case here.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F\u3000-\u303F]+"


def words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def anchor(w: Column, at: Column) -> Column:
    """The hash of the shingle of ``w`` from the 0-based ``at``."""
    return F.xxhash64(*[F.get(w, at + k) for k in range(WORDS)])


def shingle(w: Column, at: Column) -> Column:
    """The same hash with the shingle's weight, its number of letters, in the last byte."""
    letters = F.length(F.concat_ws("", F.slice(w, at + 1, WORDS)))
    return F.shiftleft(F.shiftright(anchor(w, at), 8), 8).bitwiseOR(F.least(letters, F.lit(255)).cast("long"))


def shingles(w: Column) -> Column:
    """All distinct shingles of an array of at least ``WORDS`` words."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(w) - WORDS), lambda at: shingle(w, at)))


def weight(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x.bitwiseAND(F.lit(255)))


def fingerprint(values: Column) -> Column:
    """SimHash: each of 64 bits is the weighted majority of that bit among the shingles."""

    def majority(bit: Column) -> Column:
        votes = F.aggregate(
            values, F.lit(0).cast("long"),
            # Mixed once more, since the last byte of a shingle holds its weight.
            lambda total, x: total + x.bitwiseAND(F.lit(255)) * (F.getbit(F.xxhash64(x), bit) * 2 - 1),
        )
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0))

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), majority)
    return F.aggregate(bits, F.lit(0).cast("long"), lambda all_bits, x: all_bits.bitwiseOR(x))


def blocks(print_: Column, radius: int) -> Column:
    """The fingerprint's bits cut into ``radius`` + 1 numbered blocks."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[
        F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) * 64 + k
        for k, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ])


def benchmark_passages(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS
) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that resemble one of ``items`` (``item_id``, ``text``).

    Case, punctuation and white space don't count. A passage matches when the shingles
    it shares with an item weigh at least ``similarity`` of all shingles of both. Texts of
    fewer than five words, null and empty ones have no shingles and match nothing; other
    columns are ignored, and empty tables give an empty result. Returns one row per
    document, item and place: ``doc_id``, ``item_id``, ``start_word`` (from 0), ``n_words``, ``similarity``.
    """
    known = items.select("item_id", words(items["text"]).alias("w")).filter(F.size("w") >= WORDS)
    known = known.select("item_id", F.size("w").alias("n_words"), "w", shingles(F.col("w")).alias("item"))
    known = stored(known.withColumn("item_print", fingerprint(F.col("item"))), "items")
    places = F.transform(F.sequence(F.lit(0), F.size("w") - WORDS), lambda at: anchor(F.col("w"), at))
    anchors = known.select("n_words", F.posexplode(places).alias("at", "anchor")).distinct()

    spread = docs.select("doc_id", words(docs["text"]).alias("w")).select("doc_id", "w", F.posexplode("w").alias("pos", "_"))
    spread = spread.withColumn("anchor", F.when(F.col("pos") <= F.size("w") - WORDS, anchor(F.col("w"), F.col("pos"))))
    hits = spread.join(bounded_broadcast(anchors), "anchor")
    start = F.greatest(F.col("pos") - F.col("at"), F.lit(0))
    window = F.concat_ws(" ", F.slice("w", start + 1, F.col("n_words")))
    windows = stored(
        hits.select("doc_id", start.alias("start_word"), "n_words", window.alias("window")).distinct(), "windows"
    )

    # Equal windows of many documents are judged once.
    texts = windows.groupBy("window", "n_words").agg(F.count("*").alias("n"))
    w = F.split("window", " ")
    drawn = texts.filter(F.size(w) >= WORDS).withColumn("own", shingles(w))
    drawn = stored(drawn.withColumn("own_print", fingerprint(F.col("own"))), "fingerprints")
    drawn = drawn.withColumn("block", F.explode(blocks(F.col("own_print"), radius)))
    printed = known.select("item_id", "n_words", "item", "item_print")
    printed = printed.withColumn("block", F.explode(blocks(F.col("item_print"), radius)))
    near = drawn.join(printed, ["n_words", "block"]).filter(
        F.bit_count(F.col("own_print").bitwiseXOR(F.col("item_print"))) <= radius
    ).dropDuplicates(["window", "n_words", "item_id"])
    shared = weight(F.array_intersect("own", "item")) / weight(F.array_union("own", "item"))
    found = near.withColumn("similarity", shared).filter(F.col("similarity") >= similarity)
    found = found.groupBy("window", "n_words").agg(
        F.max("n").alias("n"), F.collect_list(F.struct("item_id", "similarity")).alias("items")
    )
    matched = attach_groups(windows, found, ["window", "n_words"], "n")
    return matched.select("doc_id", "start_word", "n_words", F.inline("items")).select(
        "doc_id", "item_id", "start_word", "n_words", "similarity"
    )


def leaked_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_passages(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
