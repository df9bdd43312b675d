"""Exact duplicate texts through an extendible-hash index kept in shared files.

The index maps the 64-bit hash of a normalised text to the groups of equal texts
behind it. Its directory is addressed by the leading bits of the hash; an overfull
bucket is split by one more bit, which doubles the directory where it is not deep
enough. A bucket therefore covers one contiguous range of hashes and is written by
the single task that owns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labwise.llm.lookup import attach_groups
from labwise.session import new_work_dir

#: Bits of the deepest directory: 65,536 cells, so that it can always be broadcast.
MAX_DEPTH = 16
#: Entries of a bucket before it splits; only buckets of full depth may grow beyond.
BUCKET_ENTRIES = 4096


def normalised(text) -> F.Column:
    """Text with each run of ASCII white space as one space; null counts as empty."""
    # Single spaces are left alone, which spares most of the replacements.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The directory for ``entries`` (column ``h``): ``cell``, ``depth`` and ``bucket``.

    Splitting each overfull bucket until all fit leaves every cell in the widest
    prefix range that holds at most ``bucket_entries``. That range is found for all
    cells at once from the counts of every prefix length. ``bucket`` is its first cell.
    """
    cells = entries.groupBy(_cell().alias("cell")).count()
    prefixes = cells.select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    prefixes = prefixes.withColumn("bucket", F.expr(f"cell - cell % shiftleft(1L, {MAX_DEPTH} - depth)"))
    fill = prefixes.groupBy("depth", "bucket").agg(F.sum("count").alias("fill"), F.collect_list("cell").alias("cells"))
    fits = fill.filter((F.col("fill") <= bucket_entries) | (F.col("depth") == MAX_DEPTH))
    found = fits.select(F.explode("cells").alias("cell"), F.struct("depth", "bucket").alias("at"))
    return found.groupBy("cell").agg(F.min("at").alias("at")).select("cell", "at.depth", "at.bucket")


def _cell() -> F.Column:
    return F.shiftrightunsigned("h", 64 - MAX_DEPTH)


def build_index(texts: DataFrame, path: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``texts`` (``doc_id``, ``h``, ``norm``) to ``path`` and return it.

    Copies are combined before they are shuffled, by comparing their bytes. Texts that
    differ but share a hash stay apart: they form a chain, ``link`` counting from 0.
    One row per distinct text: ``bucket``, ``h``, ``link``, ``text_sha256``, ``keep_id``, ``group_size``.
    """
    equal = texts.groupBy("h", "norm").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = equal.select("h", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    entries.write.parquet(f"{path}/entries")
    entries = texts.sparkSession.read.parquet(f"{path}/entries")
    directory = bucket_directory(entries, bucket_entries)
    owned = entries.withColumn("cell", _cell()).join(F.broadcast(directory), "cell").repartition("bucket")
    chain = Window.partitionBy("bucket", "h").orderBy("keep_id")
    index = owned.withColumn("link", F.row_number().over(chain) - 1)
    index.select("bucket", "h", "link", "text_sha256", "keep_id", "group_size").write.parquet(f"{path}/index")
    return texts.sparkSession.read.parquet(f"{path}/index")


def exact_duplicates(
    docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES, hashed=F.xxhash64
) -> DataFrame:
    """One row per document with the document that stays for its text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal
    when they are identical after :func:`normalised`; of equal texts the smallest
    ``doc_id`` stays. Null and empty texts are equal to each other. An empty table
    gives an empty result. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    texts = docs.select("doc_id", normalised(docs["text"]).alias("norm")).withColumn("h", hashed("norm"))
    index = build_index(texts, new_work_dir(docs.sparkSession, "text-index"), bucket_entries)
    repeated = index.filter("group_size > 1").select("h", "text_sha256", "keep_id", "group_size")
    keys = texts.select("doc_id", "h", F.sha2("norm", 256).alias("text_sha256"))
    found = attach_groups(keys, repeated, ["h", "text_sha256"], "group_size")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256",
    )


def duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
