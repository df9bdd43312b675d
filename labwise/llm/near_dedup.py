"""Near-duplicate documents by one-permutation MinHash.

A document is its set of distinct word shingles. One hash of every shingle fills all
bins of a sketch at once: the leading bits choose the bin, which keeps its smallest
value. An empty bin borrows from a filled one along its own random order, so bins stay
comparable (optimal densification). Bands of bins then deal documents into buckets.

Documents of a bucket are first compared with one of them only, a star, which joins a
large group of copies at the cost of one comparison a document. Where a bucket still
spans several groups, its remaining pairs across groups are judged inside the tasks,
block by block: first by bounds on what they can share, which no link exceeds, then by
their shingles. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.llm.lookup import attach_groups, passes, sieve
from labwise.llm.shingles import mix, shingle_set
from labwise.operators.graph import linked_components
from labwise.session import small_batches, stored

BINS = 128
#: At a similarity of 0.8 all 32 bands of 4 bins differ for one pair in 20 million.
BAND_BINS = 4
#: Members of a bucket that are compared with each other by one task.
BLOCK = 512
#: Parts that the comparisons with one document are dealt over.
SPREAD = 64

SKETCH = "doc_id long, n_shingles long, set_key binary, buckets array<long>"

_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
#: For each bin, the order in which it looks for a filled one: itself, then the others at random.
_LENDERS = np.argsort(np.random.default_rng(1).random((BINS, BINS)) - 2 * np.eye(BINS), axis=1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle hash of each bin; ``shingles`` are sorted and not empty."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.append(at[1:], len(shingles)) > at
    if not filled.all():
        at = at[_LENDERS[np.arange(BINS), np.argmax(filled[_LENDERS], axis=1)]]
    return shingles[at]


def bucket_keys(bins: np.ndarray) -> np.ndarray:
    """One key for each band of bins."""
    bands = bins.reshape(-1, BAND_BINS)
    key = np.arange(len(bands), dtype=np.uint64)
    for k in range(BAND_BINS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return key.view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """The sketch of each document; those without words have empty ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, words)
                if len(shingles):
                    key = blake2b(shingles.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, len(shingles), key, bucket_keys(sketch(shingles))))
                else:
                    rows.append((doc_id, 0, b"", np.empty(0, np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "buckets"])

    return docs.select("doc_id", "text").mapInPandas(run, SKETCH)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share at least ``percent`` of their union."""
    return enough(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)


def enough(common: int, a: int, b: int, percent: int) -> bool:
    """Whether ``common`` shingles are at least ``percent`` of the union of sets of ``a`` and ``b``."""
    return 100 * common >= percent * (a + b - common)


def candidates(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the documents in ``wanted`` and, at worst, of others, without a shuffle."""
    table = docs.sparkSession.sparkContext.broadcast(sieve(wanted, "doc_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[passes(table.value, batch["doc_id"].to_numpy())]

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, text string")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are at least ``percent`` similar.

    Each part of the comparisons with ``a`` gets its text once and then streams the others.
    """
    pairs = stored(pairs, "pairs").withColumn("part", F.expr(f"pmod(xxhash64(b), {SPREAD})"))
    wanted = pairs.select("a", "part", F.col("b").alias("doc_id")).unionByName(
        pairs.select("a", "part", F.col("a").alias("doc_id")).distinct()
    )
    texts = wanted.join(candidates(docs, wanted), "doc_id")
    dealt = texts.repartition("a", "part").sortWithinPartitions("a", "part", F.col("doc_id") != F.col("a"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, first = None, None
        for batch in batches:
            links = []
            for a, b, text in zip(batch["a"], batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, words)
                if a == b:
                    current, first = a, shingles
                    continue
                assert current == a, "a document's own text comes before those compared with it"
                if similar(first, shingles, percent):
                    links.append((a, b))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.select("a", "doc_id", "text").mapInPandas(compare, "a long, b long")


def star_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket (``bucket``, ``doc_id``) with the smallest one."""
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    found = attach_groups(members, shared, ["bucket"], "n")
    return found.filter("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()


def remaining_links(
    members: DataFrame, groups: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int
) -> DataFrame:
    """Links within a bucket between documents of different ``groups``.

    Each member comes with its full shingle set, so that only links leave the task. A
    large bucket is cut into blocks; each pair of blocks is a group of its own.
    """
    placed = members.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    spanned = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("doc_id").alias("star"),
        F.count("*").alias("n"),
    ).filter("low < high and n > 2").select("bucket", "star", "n")
    open_members = stored(attach_groups(placed, spanned, ["bucket"], "n").filter("n is not null"), "open-buckets")
    wanted = candidates(docs, open_members).join(open_members.select("doc_id").distinct(), "doc_id")

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    sets = wanted.mapInPandas(full, "doc_id long, shingles binary").join(sketches, "doc_id")
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = open_members.join(sets, "doc_id").withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "bucket", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own",
        "doc_id", "component", "star", "buckets", "shingles",
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, group, own = (rows[c].to_numpy().copy() for c in ("doc_id", "component", "own"))
        bucket, star = rows["bucket"].iloc[0], rows["star"].iloc[0]
        buckets = np.stack(rows["buckets"].to_numpy())
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        size = np.array([len(x) for x in sets])
        # Sets share at most as many shingles as one has in slots that the other fills.
        slots, filled = [x.astype(np.uint16) for x in sets], np.zeros(1 << 16, bool)
        low, high = own == rows["left"].iloc[0], own == rows["right"].iloc[0]
        links = []
        for i in np.flatnonzero(low & (ids != star)):
            near = np.flatnonzero(high & (group != group[i]) & ((ids > ids[i]) | (low != high)) & (ids != star))
            near = near[100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i])]
            # A pair that shares several buckets is compared in the first of them.
            near = near[buckets[i][(buckets[near] == buckets[i]).argmax(axis=1)] == bucket]
            filled[slots[i]] = True
            for k in near:
                if group[k] == group[i] or not enough(np.count_nonzero(filled[slots[k]]), size[i], size[k], percent):
                    continue
                if similar(sets[i], sets[k], percent):
                    links.append((ids[i], ids[k]))
                    group[group == group[k]] = group[i]
            filled[slots[i]] = False
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("bucket", "left", "right").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the group of near duplicates that it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs
    of anything but ASCII white space, with A-Z in lower case. Documents are linked
    when their sets of ``words``-word shingles share at least ``percent`` of their union;
    a shorter text has its word sequence as its only shingle, and null, empty or blank
    texts are linked with nothing. An empty table gives an empty result.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest linked id) and ``kept``.
    """
    small_batches(docs.sparkSession)
    drawn = stored(sketches(docs, words), "sketches")
    worded = drawn.filter("n_shingles > 0")
    # Equal sets are one class, which its smallest document stands for.
    classes = worded.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    repeated = attach_groups(worded.select("doc_id", "set_key"), classes.filter("n > 1"), ["set_key"], "n")
    repeated = stored(repeated.filter("first <> doc_id").select("doc_id", "first"), "copies")
    firsts = worded.join(repeated.select("doc_id"), "doc_id", "left_anti")
    members = firsts.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(attach_groups(members, shared, ["bucket"], "n").filter("n > 1").select("bucket", "doc_id"), "buckets")

    links = stored(confirmed(star_pairs(members), docs, words, percent), "links")
    groups = linked_components(links)
    sketched = firsts.select("doc_id", "buckets")
    more = stored(remaining_links(members, groups, sketched, docs, words, percent), "links")
    if not more.isEmpty():
        groups = linked_components(links.unionByName(more))

    copies = repeated.groupBy(F.col("first").alias("id")).agg(F.count("*").alias("n"))
    groups = groups.join(copies, "id", "left").select(F.col("id").alias("first"), "component", F.coalesce("n", F.lit(1)).alias("n"))
    found = drawn.select("doc_id", "n_shingles").join(repeated, "doc_id", "left")
    found = attach_groups(found.withColumn("first", F.coalesce("first", "doc_id")), groups, ["first"], "n")
    component = F.coalesce("component", "first")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near duplicates on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)
