"""Audits over made-up rows: each rule has a row that breaks it, and one that passes."""

import datetime as dt
from decimal import Decimal as D

import pytest

from labwise.plans import governance as g
from made_up import rows, write_tables

NOON = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    day, born = dt.date(2026, 1, 1), dt.date(1990, 1, 1)
    return write_tables(
        spark, tmp_path_factory.mktemp("store"),
        lab_tests=("test_id code loinc_code result_type unit_code is_ohip_insured uninsured_price", (1, "A", "2345-7", "Numeric", "g/L", True, None),
                   (2, "A", "23457", "Numeric", None, False, None), (3, "B", None, "Other", None, None, None)),
        reference_ranges=("range_id sex age_from_days age_to_days pregnancy_week_from pregnancy_week_to low high effective_from effective_to",
                          (1, "U", 0, 9, None, None, D(1), D(2), day, None), (2, "X", 9, 0, 5, 4, D(2), D(1), day, day), (3, "F", 0, 0, None, 4, None, D(1), day, None)),
        legacy_results=("visit_no az_id child_az_id row row2", (1, 2, 3, 4, 5), (1, 2, 3, 4, 5), (1, 2, 3, 4, 6)),
        legacy_persons=("person_code sex", ("p", 0), ("q", 0)),
        patient_versions=("patient_id version_at mrn health_card_number health_card_version first_name last_name date_of_birth sex preferred_language postal_code email consent_email",
                          (1, NOON, "m1", "9876543217", "AB", "Ada", "Ode", born, "F", "en", "K1A 0B1", "ada@example.org", True),
                          (2, NOON, "m1", "987-654", "abc", " ", "x" * 61, dt.date(1899, 1, 1), "Z", "de", "k1a0b1", None, True),
                          (2, NOON - dt.timedelta(days=9), "old", None, None, "Bo", "Ode", born, "M", "fr", None, "b@x", False)),
        access_log=("audit_id occurred_at user_id action patient_id", (1, NOON, 7, "View", 1), (2, NOON + dt.timedelta(hours=1), 7, "View", 1),
                    (3, NOON, 7, "Print", 1), (4, NOON, None, "View", 2), (5, NOON, 7, "View", None)))


def test_declared_rules(spark, store):
    assert sorted(rows(g.catalog_constraint_audit(spark, store))) == sorted(
        [("lab_tests", 2, r) for r in ("loinc", "numeric_unit", "uninsured_price")] + [("lab_tests", 3, "result_type")]
        + [("reference_ranges", 2, r) for r in ("sex", "age", "low_high", "pregnancy", "effective")])
    assert sorted(rows(g.patient_constraint_audit(spark, store), "patient_id", "rule")) == [
        (2, r) for r in ("date_of_birth", "health_card", "language", "postal_code", "sex")]


def test_natural_keys_that_repeat(spark, store):
    assert sorted(rows(g.uniqueness_audit(spark, store))) == [("lab_tests.code", "A", 2), ("legacy_results.key", "1/2/3/4/5", 2), ("patients.mrn", "m1", 2)]


def test_registration_fields(spark, store):
    found = g.patient_details_violations(spark, store)
    now, before = ({r.field for r in found.filter(c).collect()} for c in ("patient_id = 2 and version_at >= '2026-02-01'", "version_at < '2026-02-01'"))
    assert now == {"firstName", "lastName", "dateOfBirth", "sex", "preferredLanguage", "healthCardNumber", "healthCardVersion", "email"}
    assert before == {"email"} and found.filter("patient_id = 1").isEmpty()


def test_who_saw_which_patient(spark, store):
    found = {(r.patient_id, r.user_id, r.action): (r.events, r.last_at - r.first_at) for r in g.access_report(spark, store).collect()}
    assert found == {(1, 7, "View"): (2, dt.timedelta(hours=1)), (1, 7, "Print"): (1, dt.timedelta(0)), (2, None, "View"): (1, dt.timedelta(0))}


def test_versions_and_addresses(spark, store):
    assert sorted(rows(g.patient_as_of(spark, store, dt.datetime(2026, 1, 30)), "patient_id", "mrn")) == [(2, "old")]
    assert sorted(rows(g.patient_history_intervals(spark, store), "patient_id", "mrn", "is_current")) == [(1, "m1", True), (2, "m1", True), (2, "old", False)]
    assert sorted(rows(g.mask_emails(spark, store), "patient_id", "masked")) == [(1, "a***@example.org"), (2, "b@x")]


def test_log_that_was_tampered_with(spark):
    log = "audit_id long, details string"
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], log)
    new = spark.createDataFrame([(1, "a"), (2, "changed"), (4, "new")], log)
    assert sorted(rows(g.append_only_violations(old, new))) == [(2, "changed"), (3, "missing")]
