"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept, reread from Parquet, so a run
that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labwise.llm.decontamination import benchmark_passages
from labwise.llm.exact_dedup import exact_duplicates
from labwise.llm.near_dedup import near_duplicates
from labwise.llm.packing import pack_documents, vocabulary_file
from labwise.llm.quality import good_documents
from labwise.session import stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text or page metadata the quality classifier rejects go; repeated rows share their fate."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts the smallest ``doc_id`` stays, with all rows that repeat it; null texts count as empty."""
    return _without(docs, exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the smallest ``doc_id`` stays; texts without words are nobody's duplicates."""
    return _without(docs, near_duplicates(docs).filter("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go; those without text stay."""
    return _without(docs, benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row becomes pieces of training sequences; a null text is packed as an empty one."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
