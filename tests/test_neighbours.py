"""Closest rows across ranges, against plain Python on made-up histories."""

import datetime as dt
import random

from pyspark.sql import functions as F

from labwise.operators.neighbours import closest, in_ranges
from labwise.plans.governance import history_intervals
from labwise.plans.labops import patient_at

DAY = dt.datetime(2026, 1, 1)


def histories(seed):
    """Versions of 40 patients, a third of them of patient 7; some patients have none."""
    chance = random.Random(seed)
    rows = {(7 if chance.random() < 0.33 else chance.randrange(40), chance.randrange(300)) for _ in range(600)}
    return sorted((p, DAY + dt.timedelta(hours=h), f"{p}-{h}") for p, h in rows if p % 5)


def test_patient_version_at_a_time(spark):
    versions = histories(1)
    asked = [(i, i % 41 if i % 3 else 7, DAY + dt.timedelta(hours=i % 310 - 5)) for i in range(900)]
    asked += [(900, None, DAY), (901, 7, None)]
    found = patient_at(
        spark.createDataFrame(asked, "requisition_id long, patient_id long, created_at timestamp"),
        spark.createDataFrame(versions + versions[:50] + [(8, None, "undated"), (None, DAY, "nobody")], "patient_id long, version_at timestamp, mrn string"))
    own = {p: [v for v in versions if v[0] == p] for p in range(41)}

    def expected(patient, at):
        mine = own.get(patient, [])
        before = [v for v in mine if at is not None and v[1] <= at]
        return (before[-1] if before else mine[0])[2] if mine else None

    got = {r.requisition_id: r.pv and r.pv.mrn for r in found.collect()}
    assert got == {i: expected(p, at) for i, p, at in asked}
    assert found.count() == len(asked)


def test_history_of_a_hot_key_is_spread(spark):
    versions = histories(2)
    df = spark.createDataFrame(versions, "patient_id long, version_at timestamp, mrn string")
    got = {r.mrn: (r.valid_from, r.valid_to, r.is_current) for r in history_intervals(df, ["patient_id"], "version_at").collect()}
    following = {a[2]: b[1] if b and a[0] == b[0] else None for a, b in zip(versions, [*versions[1:], None])}
    assert got == {m: (at, following[m], following[m] is None) for _, at, m in versions}
    per_range = in_ranges(df, ["patient_id", "version_at"], "test").filter("patient_id = 7").groupBy("_range").count().collect()
    assert len(per_range) > 1 and max(r["count"] for r in per_range) < 0.8 * sum(r["count"] for r in per_range)


def test_nothing_before_the_first_row_and_nulls_are_passed_over(spark):
    df = spark.createDataFrame([(i, i if i in (3, 50) else None) for i in range(100)], "i long, v long")
    ranged = in_ranges(df, ["i"], "test")
    before = {r.i: r.c for r in closest(ranged, ["i"], F.col("v"), "c").collect()}
    after = {r.i: r.c for r in closest(ranged, ["i"], F.col("v"), "c", after=True).collect()}
    assert before == {i: None if i <= 3 else 3 if i <= 50 else 50 for i in range(100)}
    assert after == {i: 3 if i < 3 else 50 if i < 50 else None for i in range(100)}
