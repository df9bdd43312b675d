"""The filter audit against a plain count over every order of the filters."""

from itertools import permutations

from labwise.llm import filter_audit as fa

LONG = " ".join(f"w{k}" for k in range(250))
TEXTS = [LONG, LONG + " é", LONG.upper(), LONG + " #", "w " * 300, "W# " * 300, "short", "SHORT $", "", None, " \t\n"]


def made_up_rows():
    """Every text several times, ids out of order, a repeated id, a null id, and labels for some."""
    rows = [((k * 37) % 211, TEXTS[k % len(TEXTS)], (None, "", "en", "fr")[k % 4]) for k in range(90)]
    rows += [(0, LONG, "en"), (0, LONG, "fr"), (None, LONG, "de"), (None, "only here " * 150, "de")]
    labels = [(k, k % 2, (k // 2) % 2) for k in range(0, 211, 3)] + [(1, None, None)]
    return rows, labels


def brute_force(rows, labels):
    known = {k: (q == 1, t == 1) for k, q, t in labels}
    docs = []
    for doc_id, text, lang in rows:
        text = text or ""
        words, order = text.split(), [r[0] for r in rows if (r[1] or "") == text]
        smaller = any(k is not None and (doc_id is None or k < doc_id) for k in order)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text), "E": smaller,
        }
        docs.append((lang or "", {f for f in fails if fails[f]}, *known.get(doc_id, (False, False))))
    found, totals = {}, {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                every = [d for d in docs if d[0] == part and f in d[1]]
                left = [d for d in left if f not in d[1]]
                totals[part, f] = totals.get((part, f), 0) + len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), len(every) - len(gone), sum(d[1] == {f} for d in every), sum(d[2] for d in gone), sum(d[3] for d in gone)
                ]
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def audited(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def write(spark, rows, path, files):
    docs = [(*r, "clash", "clash") for r in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, mask string, part string").repartition(files).write.mode("append").parquet(path)


def test_effects_equal_a_plain_count(spark, tmp_path):
    rows, labels = made_up_rows()
    write(spark, rows, f"{tmp_path}/documents.parquet", 5)
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert audited(fa.audited_filters(spark, str(tmp_path))) == brute_force(rows, labels)


def test_later_files_are_added_to_the_counts(spark, tmp_path):
    rows, labels = made_up_rows()
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    path = f"{tmp_path}/documents.parquet"
    for part in (rows[50:], rows[:50]):  # the second part holds smaller ids of the same texts
        write(spark, part, path, 1)
        stream = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
        counts = fa.mask_counts(stream, known, f"{tmp_path}/work")
    assert audited(fa.filter_effects(counts)) == brute_force(rows, labels)


def test_empty_table(spark, tmp_path):
    write(spark, [], f"{tmp_path}/documents.parquet", 1)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert fa.audited_filters(spark, str(tmp_path)).count() == 0
