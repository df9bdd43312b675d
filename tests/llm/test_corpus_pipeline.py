"""All five stages in turn, on real documents plus odd rows made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from labwise.llm.packing import pack_documents, vocabulary_file

LEAK, ODD = 900_001, 900_010


@pytest.fixture(scope="module")
def tables(spark, small, tmp_path_factory):
    """Documents with copies, a near copy, a leaked benchmark item, repeated rows, nulls and an extra column."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = docs.filter("length(text) > 500").orderBy("doc_id").limit(1)
    item = spark.read.parquet(f"{small}/benchmark.parquet").orderBy(F.desc(F.length("text"))).select("text").first()[0]
    copies = first.withColumn("doc_id", F.explode(F.array(*[F.lit(k).cast("long") for k in (ODD, ODD, ODD + 1)]))).withColumn(
        "text", F.when(F.col("doc_id") == ODD + 1, F.concat("text", F.lit(" more"))).otherwise(F.translate("text", " ", "\t")))
    leak = first.withColumn("doc_id", F.lit(LEAK).cast("long")).withColumn("text", F.concat("text", F.lit(f" and {item} and "), F.reverse("text")))
    nothing = docs.limit(1).select(*[F.lit(ODD + 2).cast("long").alias(c) if c == "doc_id" else F.lit(None).cast(docs.schema[c].dataType).alias(c)
                                     for c in docs.columns])
    docs.unionByName(copies).unionByName(leak).unionByName(nothing).withColumn("keep_id", F.lit("clash")).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = [{r.doc_id for r in docs.select("doc_id").collect()}]
    stages = dict(corpus_pipeline.STAGES)
    assert len(stages) == 5
    for name in ("exact dedup", "near dedup", "benchmark decontamination"):
        kept = stages[name](spark, docs, tables)
        assert kept.columns == docs.columns
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
        docs = docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)
    every, distinct, unlike, clean = ids
    assert every > distinct >= unlike > clean
    assert ODD in every - distinct and ODD + 1 in distinct - unlike and LEAK in unlike - clean


def test_pipeline_packs_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    good = corpus_pipeline.drop_low_quality(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    assert {p.doc_id for p in pieces} <= {r.doc_id for r in good.select("doc_id").collect()}
    assert len({p.doc_id for p in pieces}) > 50
    fill = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
    assert max(fill.values()) <= 2048


def test_no_documents(spark, tables):
    nothing = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, tables).count() == 0
    assert pack_documents(nothing, vocabulary_file()).count() == 0
