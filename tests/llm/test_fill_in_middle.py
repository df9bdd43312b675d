"""Fill-in-the-middle samples against string slicing, and back to the exact text."""

import hashlib
import random


from labwise.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "né", "漢字 ß\n" * 40, "holds <S> itself", "<P", "S>" * 9, "<<P", "x" * 100_000, "é" * 50_001, "a\x00b"]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_slicing_and_restore_exactly(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "clash", "clash") for k in range(240)] + [(7, TEXTS[7], None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form string").repartition(3)
    found = fim.fill_in_middle(docs).withColumn("restored", fim.restored_text("output", "form")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = TEXTS[r.doc_id % len(TEXTS)]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.restored == (text or "")


def test_every_cut_restores():
    text = "aé漢<b>S>"
    for a in range(len(text) + 1):
        for b in range(a, len(text) + 1):
            for form in ("psm", "spm"):
                assert fim.restore(fim.rearrange(text, a, b, form), form) == text


def test_rotation_exchanges_blocks():
    draw = random.Random(4)
    for _ in range(200):
        data = bytes(draw.randrange(256) for _ in range(draw.randrange(30)))
        a, b, c = sorted(draw.randrange(len(data) + 1) for _ in range(3))
        buffer = bytearray(data)
        fim.rotate(buffer, a, b, c)
        assert bytes(buffer) == data[:a] + data[b:c] + data[a:b] + data[c:]


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert fim.fill_in_middle(docs).first().n == 9
    assert fim.fill_in_middle(docs.filter("false")).count() == 0


def test_document_digests(spark, tmp_path):
    rows = [(k, TEXTS[k % len(TEXTS)]) for k in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in fim.fill_in_middle_documents(spark, str(tmp_path)).collect():
        text = TEXTS[r.doc_id % len(TEXTS)]
        assert r.output_sha256 == hashlib.sha256(expected(r.doc_id, text)[4].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
