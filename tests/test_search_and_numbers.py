"""Lookups against a plain search, and numbers in a global order. All names here are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from labwise.operators.keys import number_in_order
from labwise.plans.orders import patient_search_of
from labwise.plans.search import search_practitioners
from labwise.sources.tables import Tables
from made_up import rows, write_tables

KNOWN = "practitioner_id long, licence_number string, billing_number string, first_name string, last_name string, is_active boolean"


def test_practitioners_equal_a_plain_search(spark):
    draw = random.Random(2)
    names = ["".join(draw.choices("abÉ", k=draw.randrange(1, 6))).title() for _ in range(300)]
    known = [(k, f"L{k % 250}", f"{k}" if k % 3 else None, draw.choice([*names, None]), draw.choice(names) + " " * (k % 2), k % 7 > 0) for k in range(300)]
    asked = [" ab", "A", "", None, "L12", "l12 ", "é", "éa", "BB", "17", "abÉ", "zz"]
    found = {}
    for r in search_practitioners(spark.createDataFrame(list(enumerate(asked)), "query_id int, q string"), spark.createDataFrame(known, KNOWN), top=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.practitioner_id))
    for k, q in enumerate(asked):
        q = (q or "").strip().lower()
        hits = sorted(
            (last.strip().lower(), (first is not None, (first or "").strip().lower()), i) for i, licence, billing, first, last, active in known
            if active and len(q) >= 2 and ((first or "").lower().startswith(q) or last.lower().startswith(q) or q in (licence.lower(), billing)))
        assert sorted(found.get(k, [])) == [(n, h[2]) for n, h in enumerate(hits[:5], 1)], q


def test_numbers_follow_the_order_over_many_tasks(spark):
    rows = spark.range(5000).select("id", (F.xxhash64("id") % 50).alias("a"))
    found = number_in_order(rows, [F.desc("a"), F.col("id")], "n").collect()
    assert [r.n for r in sorted(found, key=lambda r: (-r.a, r.id))] == list(range(1, 5001))
    assert number_in_order(rows.filter("false"), ["id"], "n").count() == 0


def test_a_text_asked_often_finds_the_first_of_many_namesakes(spark, tmp_path):
    people = [(i, "Roy" if i < 31 else "Royal", "Ann", f"LF{i}", True, dt.datetime(2026, 5, 4)) for i in range(1, 33)]
    lab = write_tables(spark, tmp_path, patient_versions=("patient_id last_name first_name mrn is_active version_at", *people))
    asked = spark.createDataFrame([(1, "Roy"), (2, " Roy"), (3, "Royal, A"), (4, "lf7")], "query_id long, q string")
    found = patient_search_of(asked, Tables(spark, lab).patient_versions, top=20)
    hits = sorted(rows(found, "query_id", "rank", "patient_id"))
    assert hits == [(q, i, i) for q in (1, 2) for i in range(1, 21)] + [(3, 1, 31), (3, 2, 32), (4, 1, 7)]
