"""Requests for tests against the rules, and their way into the store. All people and tests here are made up."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from labwise.plans import orders, reception
from labwise.plans.warehouse import PublishConflict, Warehouse
from labwise.sources.tables import SCHEMAS, Tables

AT = dt.datetime(2026, 3, 2, 15, tzinfo=dt.timezone.utc)
GOOD = dict(
    submitted_at=AT, patient_id=1, practitioner_id=5, practitioner_active=True, location_id=1, appointment_id=None,
    requisition_date=dt.date(2026, 3, 2), priority="Routine", clinical_notes="x" * 1000, is_pregnant=False, pregnancy_week=None,
    fasting_hours=72, source_clinic=None, source_order=None, label=None, opened=True, test_ids=[10],
)
REQUESTS = (
    "requisition_id long, submitted_at timestamp, patient_id long, practitioner_id long, practitioner_active boolean, location_id long, "
    "appointment_id long, requisition_date date, priority string, clinical_notes string, is_pregnant boolean, pregnancy_week short, "
    "fasting_hours short, source_clinic string, source_order string, label string, opened boolean, test_ids array<long>"
)

#: What is changed in a good request, and the rules that it then breaks.
CASES = [
    ({}, []),
    ({"patient_id": 99}, ["patient unknown or inactive", "no price without a health card"]),
    ({"patient_id": 4}, ["patient unknown or inactive", "no price without a health card"]),
    ({"practitioner_active": None}, ["practitioner unknown or inactive"]),
    ({"practitioner_active": False}, ["practitioner unknown or inactive"]),
    ({"location_id": 2}, ["location unknown or inactive"]),
    ({"requisition_date": dt.date(2026, 3, 3)}, ["date in the future"]),
    ({"requisition_date": dt.date(2025, 3, 2)}, []),
    ({"requisition_date": dt.date(2025, 3, 1)}, ["date more than a year ago"]),
    # Past midnight in UTC it is still the second of March in Toronto.
    ({"submitted_at": AT + dt.timedelta(hours=10), "requisition_date": dt.date(2026, 3, 3)}, ["date in the future"]),
    ({"priority": "STAT"}, ["priority neither Routine nor Stat"]),
    ({"priority": None}, ["priority neither Routine nor Stat"]),
    ({"clinical_notes": "x" * 1001}, ["notes over 1000 characters"]),
    ({"pregnancy_week": 12}, ["pregnancy week without pregnancy"]),
    ({"pregnancy_week": 46, "is_pregnant": True}, ["pregnancy week not from 1 to 45"]),
    ({"pregnancy_week": 45, "is_pregnant": True}, []),
    ({"fasting_hours": 73}, ["fasting hours not from 0 to 72"]),
    ({"patient_id": 2, "is_pregnant": True}, ["pregnancy of a male patient"]),
    ({"test_ids": None}, ["no tests"]),
    ({"label": "R", "opened": False}, ["restricted order not opened"]),
    ({"label": "V"}, []),
    ({"test_ids": [None]}, ["no tests"]),
    ({"appointment_id": 100}, []),
    ({"appointment_id": 999}, ["appointment unknown or of another patient"]),
    ({"appointment_id": 101}, ["appointment unknown or of another patient"]),
    ({"appointment_id": 102}, ["appointment closed"]),
    ({"appointment_id": 103}, ["appointment has a requisition"]),
    ({"test_ids": [10, 77]}, ["test unknown"]),
    ({"test_ids": [11, 12]}, ["test not on offer", "test not on offer"]),
    ({"test_ids": [13]}, ["test for the other sex"]),
    ({"patient_id": 2, "test_ids": [13]}, []),
    ({"test_ids": [10, 14, 10]}, ["test already in an ordered panel"]),
    ({"test_ids": [15]}, []),
    ({"patient_id": 3, "test_ids": [15]}, []),
    ({"patient_id": 3, "test_ids": [10]}, ["no price without a health card"]),
    ({"priority": "x", "test_ids": [77], "fasting_hours": -1}, ["priority neither Routine nor Stat", "fasting hours not from 0 to 72", "test unknown"]),
]


@pytest.fixture(scope="module")
def lab(spark):
    def table(schema, rows):
        return spark.createDataFrame(rows, schema)

    patients = [dict(patient_id=k, sex=sex, health_card_number=card, is_active=active, version_at=AT - dt.timedelta(days=9))
                for k, sex, card, active in ((1, "F", "1", True), (2, "M", "2", True), (3, "F", None, True), (4, "F", "4", False))]
    patients.append(dict(patients[0], is_active=False, version_at=AT + dt.timedelta(days=9)))  # a later version doesn't count
    test = dict(is_active=True, is_orderable=True, is_ohip_insured=True)
    tests = [dict(test, test_id=10), dict(test, test_id=11, is_active=False), dict(test, test_id=12, is_orderable=False), dict(test, test_id=13, applicable_sex="M"),
             dict(test, test_id=14, panel_members=[10, 16]), dict(test, test_id=15, is_ohip_insured=False, uninsured_price=Decimal(20))]

    def filled(name, rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)

    return SimpleNamespace(
        patient_versions=filled("patient_versions", patients), lab_tests=filled("lab_tests", tests),
        locations=table("location_id long, is_active boolean", [(1, True), (2, False)]),
        appointments=table("appointment_id long, patient_id long, status string",
                           [(100, 1, "Booked"), (101, 2, "Booked"), (102, 1, "Completed"), (103, 1, "CheckedIn")]),
        requisitions=table("state string, appointment_id long", [("Accepted", 103), ("Accepted", None), ("Draft", 100)]),
    )


def requests(spark, changes):
    names = REQUESTS.replace(",", "").split()[::2]
    rows = [{**GOOD, **change, "requisition_id": k} for k, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], REQUESTS)


def test_every_rule_is_broken_and_kept(spark, lab):
    rows = reception.in_context(requests(spark, [c for c, _ in CASES]), lab, lab.requisitions.filter("state = 'Accepted'"))
    found = {r.requisition_id: [e.rule for e in r.errors] for r in reception.errors_of(rows, reception.ordered_tests(rows, lab)).collect()}
    assert [found.get(k, []) for k in range(len(CASES))] == [rules for _, rules in CASES]
    assert {r for rules in found.values() for r in rules} == {r.name for r in reception.RULES}


def test_accepted_requests_change_all_tables_together(spark, lab, tmp_path):
    hour = dt.timedelta(hours=1)
    changes = [
        {"appointment_id": 100}, {"appointment_id": 100, "submitted_at": AT - hour, "priority": "x"}, {"appointment_id": 100, "submitted_at": AT - hour / 2},
        {"test_ids": [15, 15, 10]}, {"patient_id": 3, "test_ids": [15]},
    ]
    root, asked = str(tmp_path / "store"), requests(spark, changes)
    found = {r.requisition_id: tuple(r)[3:8] for r in reception.accept_requests(asked, lab, root).collect()}
    refused = (False, None, None, None, None)
    assert found == {0: refused, 1: refused, 2: (True, "OHIP", 1, 1, 0), 3: (True, "OHIP", 2, 1, 20), 4: (True, "Patient", 1, 0, 20)}

    store = Warehouse(spark, root, reception.TABLES)
    made = store.read("requisition").collect()
    assert sorted(r.number for r in made) == [1, 2, 3] and {r.accession_no for r in made} == {"LF26-000001", "LF26-000002", "LF26-000003"}
    assert {(r.requisition_id, r.test_id, r.insured) for r in store.read("item").collect()} == {(2, 10, True), (3, 15, False), (3, 10, True), (4, 15, False)}
    assert {(r.requisition_id, r.subtotal) for r in store.read("invoice").collect()} == {(3, 20), (4, 20)}
    assert [r.appointment_id for r in store.read("appointment_change").collect()] == [100]
    assert {r.requisition_id: r.errors[0].rule for r in store.read("refused").collect()} == {0: reception.TAKEN, 1: "priority neither Routine nor Stat"}

    again = reception.accept_requests(asked, lab, root)
    assert {(r.requisition_id, r.accepted) for r in again.collect()} == {(0, False), (1, False)}
    assert Warehouse(spark, root, reception.TABLES).read("requisition").count() == 3


def test_a_run_starts_again_when_another_one_publishes_first(spark, lab, tmp_path, monkeypatch):
    """Both want the appointment; the one that is slower to publish must not give it away again."""
    root, publish = str(tmp_path / "store"), Warehouse.publish

    def overtaken(store, entries):
        monkeypatch.setattr(Warehouse, "publish", publish)
        reception.accept_requests(requests(spark, [{"appointment_id": 100}]), lab, root)
        return publish(store, entries)

    monkeypatch.setattr(Warehouse, "publish", overtaken)
    late = requests(spark, [{"appointment_id": 100}]).withColumn("requisition_id", F.lit(7).cast("long"))
    assert [r.accepted for r in reception.accept_requests(late, lab, root).collect()] == [False]
    assert [r.requisition_id for r in Warehouse(spark, root, reception.TABLES).read("requisition").collect()] == [0]


def test_of_two_publishers_one_fails_without_loss(spark, tmp_path):
    root = str(tmp_path / "store")
    first, second = (Warehouse(spark, root, reception.TABLES) for _ in range(2))
    assert first.entries() == second.entries() == []
    first.publish([("log", None, "a")])
    with pytest.raises(PublishConflict):
        second.publish([("log", None, "b")])
    assert Warehouse(spark, root, reception.TABLES).entries() == [("log", None, "a")]


def test_orders_become_requisitions_once(spark, small, tmp_path):
    t = Tables(spark, small)
    intake = orders.Intake(t.order_bundles, t.lab_tests, t.patient_versions)
    rows = intake.order_rows().select("clinic", "requisition", "status", "label", (F.col("items") - F.col("items_cancelled")).alias("left")).collect()
    arrivals = [(r.clinic, r.requisition, 1, AT, False) for r in rows] + [("nowhere", "R1", 1, AT, True)]
    arrivals = spark.createDataFrame(arrivals, "clinic string, requisition string, location_id long, arrived_at timestamp, opened boolean")
    root = str(tmp_path / "store")
    found = {(r.clinic, r.requisition): r for r in reception.requisitions_from_orders(t, arrivals, root).collect()}
    waiting = {(r.clinic, r.requisition): r for r in rows if r.status == "Waiting"}
    assert found.keys() == waiting.keys() and len(found) > 20
    accepted = {k for k, r in found.items() if r.accepted}
    assert len(accepted) > len(found) / 2 and all(found[k].tests == waiting[k].left for k in accepted)
    assert all(("restricted order not opened" in r.reasons) == (waiting[k].label is not None) for k, r in found.items() if not r.accepted)
    assert not any(waiting[k].label for k in accepted)

    store = Warehouse(spark, root, reception.TABLES)
    made = store.read("order_change").join(store.read("requisition"), ["requisition_id", "source_clinic", "source_order"]).collect()
    assert {(r.source_clinic, r.source_order) for r in made} == accepted and len(made) == len(accepted)
    again = reception.requisitions_from_orders(t, arrivals, root)
    assert again.filter("accepted").count() == 0 and again.count() == len(found) - len(accepted)
