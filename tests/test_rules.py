"""Rules whose details are easy to get wrong, each on a few made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labwise.functions.calendar import jalali_to_date
from labwise.operators.graph import linked_components
from labwise.operators.keys import assign_dense_keys
from labwise.plans import governance, measures, reports, warehouse
from labwise.sources.bundles import json_value_ok
from labwise.streaming import access_alerts


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = linked_components(chain.unionByName(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long")))
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 301), (900, 2)}


def test_changed_dimension_rows_keep_their_key(spark):
    target = spark.createDataFrame([(1, "a", "F"), (2, "b", "M")], "patient_key int, patient_hash string, sex string")
    source = spark.createDataFrame([("a", "M"), ("c", "F")], "patient_hash string, sex string")
    found = warehouse._upsert_dim(target, source, ["patient_hash"], "patient_key", "int")
    assert {(r.patient_hash, r.patient_key, r.sex) for r in found.collect()} == {("a", 1, "M"), ("b", 2, "M"), ("c", 3, "F")}
    payers = spark.createDataFrame([(-1, -1, "Unknown", "Unknown"), (1, 7, "Old", "Insured")], "payer_key short, legacy_payer_id long, payer_name string, payer_type string")
    renamed = spark.createDataFrame([(7, "New", "Insured"), (8, "More", "Insured")], "legacy_payer_id long, payer_name string, payer_type string")
    found = warehouse._upsert_payers(payers, renamed)
    assert {(r.legacy_payer_id, r.payer_key, r.payer_name) for r in found.collect()} == {(-1, -1, "Unknown"), (7, 1, "New"), (8, 2, "More")}


def test_keys_do_not_depend_on_the_session(spark):
    rows, before, found = spark.range(100), spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("4", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append({r.id: r.k for r in assign_dense_keys(rows, ["id"], "k").collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and set(found[0].values()) == set(range(1, 101))


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}\n', True), (' [1, 2] ', True), ('{"a":1,"a":2}', True), ("12", True), ('"x"', True),
    ('{"a":1}{"b":2}', False), ("1 2", False), ("1, 2", False), ('"a":1', False), ("", False), ("{", False), ("} {", False),
])
def test_exactly_one_json_value(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(json_value_ok(F.col("t")), governance.details_kind(F.col("t"))).first()
    assert row[0] == valid
    assert row[1] == ("malformed" if not valid else None if text.strip()[0] in "{[" else "scalar")


def test_as_of_counts_in_utc(spark):
    rows = [(1, "old", dt.datetime(2026, 2, 28, 23, tzinfo=dt.timezone.utc)), (1, "new", dt.datetime(2026, 3, 1, 1, tzinfo=dt.timezone.utc))]
    versions = spark.createDataFrame(rows, "id long, name string, version_at timestamp")
    assert governance.as_of(versions, "id", "version_at", dt.datetime(2026, 3, 1)).first().name == "old"


def test_null_is_one_group(spark):
    left = spark.createDataFrame([(None, 1), ("F", 2)], "sex string, n long")
    right = spark.createDataFrame([(None, 3), ("M", 4)], "sex string, m long")
    found = {tuple(r) for r in measures._join_groups(left, right, ["sex"]).collect()}
    assert found == {(None, 1, 3), ("F", 2, None), ("M", None, 4)}


def test_turnaround_percentiles_by_rank(spark):
    days = [1] * 495 + [2] * 400 + [3] * 3 + [9] * 102
    star = spark.createDataFrame([(7, d) for d in days] + [(8, 4), (8, None)], "test_az_id long, turnaround_days int")
    found = {r.legacy_az_id: (r.n, r.p50, r.p90) for r in reports.approx_turnaround_percentiles(star).collect()}
    assert found == {7: (1000, 1, 3), 8: (1, 4, 4)}


def test_leap_days(spark):
    texts = {"1399/12/30": "2021-03-20", "1400/01/01": "2021-03-21", "1402/12/30": "2024-03-20", "1403/01/01": "2024-03-20", "1401/07/31": None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", jalali_to_date("t").cast("string").alias("d"))
    assert {r.t: r.d for r in found.collect()} == texts


def test_stream_alerts_equal_the_batch(spark, small):
    found = access_alerts.restricted_access_alert_stream(spark, small)
    expected = governance.override_window(spark, small).filter("not open")
    assert {r.audit_id for r in found.collect()} == {r.audit_id for r in expected.collect()}
    assert found.count() == expected.count() > 0
