"""Repeated rows and ids, missing ids, and the digests that the passage removal reports."""

import hashlib

from labwise.llm import near_dedup, repeats

LONG = " ".join(f"word{k}" for k in range(200))
OTHER = " ".join(f"term{k}" for k in range(150))


def cut(text):
    return bytes(text or "", "utf-8")


def removed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()), key=str)


def test_repeated_rows_keep_their_text(spark):
    rows = [(1, LONG), (1, LONG), (1, LONG), (2, LONG + OTHER), (2, LONG + OTHER), (3, OTHER), (4, None), (4, None)]
    kept = {1: LONG, 2: OTHER, 3: "", 4: ""}
    assert removed(spark, rows) == sorted(((k, len(cut(t)), cut(kept[k])) for k, t in rows), key=str)


def test_texts_under_one_id_are_told_apart(spark):
    """The second text of document 5 holds the first one further on, so only that place is later."""
    assert removed(spark, [(5, LONG), (5, OTHER + LONG), (5, "short")]) == sorted(
        [(5, len(LONG), cut(LONG)), (5, len(OTHER + LONG), cut(OTHER)), (5, 5, b"short")], key=str)


def test_documents_without_an_id_come_last(spark):
    assert removed(spark, [(None, LONG), (9, LONG), (None, "short")]) == sorted(
        [(None, len(LONG), b""), (9, len(LONG), cut(LONG)), (None, 5, b"short")], key=str)


def test_reported_digests(spark, tmp_path):
    rows = [(1, LONG), (2, "a" + LONG + "b" + OTHER + "c"), (3, OTHER), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    kept = {1: LONG, 2: "ab" + OTHER + "c", 3: "", 4: ""}
    assert {tuple(r) for r in repeats.texts_without_repeats(spark, str(tmp_path)).collect()} == {
        (k, len(t or ""), len(t or "") - len(kept[k]), int(t is not None and kept[k] != t), hashlib.sha256(cut(kept[k])).hexdigest()) for k, t in rows}


def test_texts_reach_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    near_dedup.near_duplicates(spark.createDataFrame([(1, LONG)], "doc_id long, text string"))
    batches = spark.range(0, 3000, 1, 1).mapInPandas(lambda found: (b.agg(["count"]) for b in found), "id long")
    assert [r.id for r in batches.collect()] == [1000, 1000, 1000]
