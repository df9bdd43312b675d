"""A made-up legacy lab of six visits: every cleaning rule, dimension and report with the values worked out by hand.

Loaded are six results: haemoglobin and glucose of visit 10, glucose and a test without mapping of 11,
an unanswered glucose of 12 and one of 13 that isn't a number.
"""

import datetime as dt
from decimal import Decimal

import pytest

from labwise.plans import legacy_etl, legacy_queries as q, reports, warehouse
from made_up import rows, write_tables

MARCH = [dt.date(2021, 3, d) for d in range(1, 32)]  # MARCH[20] is the 21st, 1 Farvardin 1400
PERSIAN = "آزمایش"


@pytest.fixture(scope="module")
def lab(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("legacy"),
        legacy_tests=("az_id code_raw name_raw unit_raw section", (1, b"GLU", b"Glucose", b"mg/dl", 1), (2, b"CBC", b"Blood count", b"", 1),
                      (3, b"HB", b"Hemoglobin", b"g/dl", 2), (4, None, PERSIAN.encode("cp1256", "replace"), None, None)),
        legacy_payers=("payer_id name_raw", (0, b"x"), (5, b" Fund "), (6, b" ")),
        legacy_persons=("person_code sex", ("p1", 0), ("p2", 1), ("p1", 0)),
        legacy_visits=("visit_no person_code age age_kind date_j answer_date_j payer_id cancel",
                       (10, "p1", 30, 0, "1400/01/01", "1400/01/01", 5, False), (11, "p2", 70, 0, "1400/01/02", "1400/01/05", 0, None),
                       (12, "p1", 5, 1, "1400/01/03", "", 99, False), (13, "p2", 120, 0, "1400/02/01", "1400/01/30", 5, False),
                       (14, "p2", 40, 0, "1400/01/04", "1400/01/04", 5, True), (15, "p1", 30, 0, "1400/13/01", None, 5, False)),
        legacy_results=("visit_no az_id child_az_id row row2 answer out_of_range out_of_critical",
                        (10, 2, 2, 1, 0, ""), (10, 2, 3, 1, 1, " 13.5 ", 0, 0), (10, 2, 3, 1, 1, " 13.5 ", 0, 0), (10, 1, 1, 2, 0, "99"),
                        (10, 77, 77, 3, 0, "x"), (11, 1, 1, 1, 0, "250", 1, 1), (11, 4, 4, 2, 0, "POS", 0, None), (12, 1, 1, 1, 0, "-"),
                        (13, 1, 1, 1, 0, ">500", 1, 0), (14, 1, 1, 1, 0, "90"), (15, 1, 1, 1, 0, "91"), (16, 1, 1, 1, 0, "92")),
        legacy_test_map=("legacy_az_id legacy_code test_id factor map_status", (1, "GLU", 1001, Decimal("0.0555"), "Reviewed"),
                         (3, "HB", 1003, None, "Suggested")),
        lab_tests=("test_id code loinc_code name_en unit_code result_type", (1001, "GLUC", "2345-7", "Glucose, serum", "mmol/L", "Numeric"),
                   (1003, "HGB", "718-7", "Haemoglobin", "g/L", "Numeric")))


@pytest.fixture(scope="module")
def first_load(spark, lab):
    star, frames = reports.first_load_star(spark, lab)
    return star.cache(), frames


def test_rows_are_loaded_skipped_or_rejected(spark, lab):
    got = {r.source_key: (r.outcome, r.rule) for r in q.classify_legacy_results(spark, lab).collect()}
    load = ("Load", None)
    assert got == {
        "10/2/2/1/0": ("Skipped", "Panel header row"), "10/2/3/1/1": load, "10/1/1/2/0": load, "10/77/77/3/0": ("Rejected", "Unknown test"),
        "11/1/1/1/0": load, "11/4/4/2/0": load, "12/1/1/1/0": load, "13/1/1/1/0": load, "14/1/1/1/0": ("Skipped", "Cancelled visit"),
        "15/1/1/1/0": ("Rejected", "Invalid visit date"), "16/1/1/1/0": ("Rejected", "Visit not in extract")}
    assert rows(q.detect_legacy_panels(spark, lab)) == [(2, 1, 1)]


def test_reject_log(spark, lab):
    assert sorted(rows(q.reject_rows(spark, lab, run_id=7))) == [
        (7, "Rejected", "MRJAZ", "10/77/77/3/0", "Unknown test", "x"), (7, "Rejected", "MRJAZ", "15/1/1/1/0", "Invalid visit date", "91"),
        (7, "Rejected", "MRJAZ", "16/1/1/1/0", "Visit not in extract", "92")]
    assert sorted(rows(q.visit_warnings(spark, lab))) == [
        (1, "Warning", "MRJ", "12", "No answer date", "1400/01/03"),
        (1, "Warning", "MRJ", "13", "Answer date before visit", "1400/02/01 -> 1400/01/30"), (1, "Warning", "MRJ", "13", "Implausible age", "120")]
    assert rows(q.non_numeric_warnings(spark, lab)) == [(1, "Warning", "MRJAZ", "13/1/1/1/0", "Non-numeric answer, numeric test", ">500")]


def test_visits(spark, lab):
    people = {r.visit_no: (r.patient_hash, r.legacy_sex) for r in q.patient_pseudonyms(spark, lab, salt="s").collect()}
    assert len(people) == 6 and people[10] == people[12] == people[15] != people[11] == people[13]
    assert people[10] == ("F080667A23193C11", 0)  # of "s|p1"
    dates = {r[0]: tuple(r)[1:] for r in q.visit_dates_gregorian(spark, lab, shift_days=1).collect()}
    assert dates[10] == (MARCH[21], MARCH[21], 30) and dates[12] == (MARCH[23], None, 0) and dates[15] == (None, None, 30)
    assert rows(q.watermark_advance(spark, lab, old_mark=212)) == [(12, 15, 212)]
    assert rows(q.watermark_advance(spark, lab, old_mark=None)) == [(0, 15, 15)]


def test_dimensions(spark, lab):
    tests = {r.legacy_az_id: r for r in q.dim_test_build(spark, lab).collect()}
    assert {k: (r.test_key, r.test_name, r.loinc_code, r.si_unit, r.factor, r.map_status, r.is_panel) for k, r in tests.items()} == {
        1: (1, "Glucose, serum", "2345-7", "mmol/L", Decimal("0.0555"), "Reviewed", False), 2: (2, "Blood count", None, None, None, "Unmapped", True),
        3: (3, "Haemoglobin", "718-7", "g/L", None, "Suggested", False), 4: (4, tests[4].legacy_name, None, None, None, "Unmapped", False)}
    assert tests[4].legacy_name.startswith("آزما")
    assert sorted(rows(q.dim_payer_build(spark, lab))) == [
        (-1, -1, "Unknown payer", "Unknown"), (1, 0, "Self-pay", "Self-pay"), (2, 5, "Fund", "Insured"), (3, 6, "Payer 6", "Insured")]
    assert sorted(r.sex for r in q.dim_patient_build(spark, lab).collect()) == ["F", "M"]
    days = {r.date_key: r for r in q.dim_date_build(spark, lab).collect()}
    assert (min(days), max(days), len(days)) == (20210321, 20210421, 32)
    first = days[20210321]
    assert (first.quarter, first.month_name, first.year_month, first.weekday_no, first.weekday_name, first.is_weekend) == (1, "March", "2021-03", 7, "Sunday", True)
    assert {r.legacy_az_id for r in q.test_map_new_rows(spark, lab).collect()} == {2, 4}


def test_facts(spark, lab):
    facts = {r.source_key: r for r in q.fact_lab_result_build(spark, lab).collect()}
    picked = {k: (r.panel_az_id, r.legacy_payer_id, r.age_band, r.value_text, r.value_si, r.is_abnormal, r.is_critical, r.turnaround_days) for k, r in facts.items()}
    assert picked == {
        "10/2/3/1/1": (2, 5, "18-39", "13.5", None, False, False, 0), "10/1/1/2/0": (None, 5, "18-39", "99", Decimal("5.4945"), False, False, 0),
        "11/1/1/1/0": (None, 0, "65+", "250", Decimal("13.875"), True, True, 3), "11/4/4/2/0": (None, 0, "65+", "POS", None, False, False, 3),
        "12/1/1/1/0": (None, -1, "0-17", None, None, False, False, None), "13/1/1/1/0": (None, 5, "65+", ">500", None, True, False, None)}


THIRD = round(1 / 3, 4)
REPORTS = {
    "overview_cards": [(6, 4, 2, 0.4, 1, 1.5)],
    "results_by_visit_date": [(MARCH[20], 2), (MARCH[21], 2), (MARCH[22], 1), (dt.date(2021, 4, 21), 1)],
    "results_by_age_band": [("0-17", 1), ("18-39", 2), ("65+", 3)],
    "payer_mix": [("Insured", 3, 0.5), ("Self-pay", 2, THIRD), ("Unknown", 1, round(1 / 6, 4))],
    "abnormal_pct_by_sex": [("F", 2, 0, 0.0), ("M", 3, 2, 0.6667)],
    "age_band_page_filter": [(2, 1, 1, 0.0, 0, 0.0)],
    "turnaround_cards": [(1.5, 0.5, 4, 0.8333)],
    "results_by_tat_band": [(1, "Same day", 2), (3, "2-3 days", 2), (9, "No answer date", 2)],
    "avg_turnaround_by_date": [(MARCH[20], 0.0), (MARCH[21], 3.0), (MARCH[22], None), (dt.date(2021, 4, 21), None)],
    "abnormal_cards": [(5, 2, 0.4, 1)],
    "abnormal_by_age_band_sex": [("0-17", "F", 0, 0, None), ("18-39", "F", 2, 0, 0.0), ("65+", "M", 3, 2, 0.6667)],
    "abnormal_by_payer_type": [("Insured", 3, 1, THIRD), ("Self-pay", 2, 1, 0.5), ("Unknown", 0, 0, None)],
    "results_by_map_status": [("Reviewed", 4), ("Suggested", 1), ("Unmapped", 1)],
}


@pytest.mark.parametrize("report", REPORTS)
def test_report(first_load, report):
    assert rows(getattr(reports, report)(first_load[0])) == REPORTS[report]


def test_reports_by_test(first_load):
    star, frames = first_load
    assert rows(reports.turnaround_by_test(star).drop("test_name")) == [(1, 2, 1.5, 0.5), (3, 1, 0.0, 1.0), (4, 1, 3.0, 0.0)]
    assert rows(reports.abnormal_by_test(star).drop("test_name")) == [
        (1, "2345-7", 3, 2, 0.6667, 1), (3, "718-7", 1, 0, 0.0, 0), (4, None, 1, 0, 0.0, 0)]
    assert rows(reports.mapping_coverage(frames.dim_test, frames.facts)) == [("Reviewed", 1, 4, 3), ("Suggested", 1, 1, 1), ("Unmapped", 1, 1, 1)]


def test_own_filter_of_a_measure_replaces_the_slicer(first_load):
    assert sorted(rows(reports.filter_context_demo(first_load[0]))) == [("F", 2, 0.0, 3), ("M", None, None, 3)]


def test_dates_with_subtotals(spark, lab, first_load):
    levels = reports.date_hierarchy_rollup(first_load[0]).collect()
    assert len([r for r in levels if r.level == "day"]) == 365
    assert {(r.level, r.quarter, r.month): r.result_count for r in levels if r.level != "day" and r.result_count} == {
        ("all", None, None): 6, ("year", None, None): 6, ("quarter", 1, None): 5, ("quarter", 2, None): 1, ("month", 1, 3): 5, ("month", 2, 4): 1}
    assert rows(reports.results_by_result_date_report(spark, lab)) == [(MARCH[20], 2), (MARCH[24], 2), (dt.date(2021, 4, 19), 1), (None, 1)]


def test_monthly_share_holds_sums_only(spark, lab):
    found = reports.analytics_monthly_report(spark, lab)
    assert not {"patient_hash", "visit_no", "source_key"} & set(found.columns)
    months = {(r.month, r.legacy_az_id, r.payer_type): tuple(r)[6:] for r in found.collect()}
    assert months == {
        (3, 1, "Insured"): (1, 1, 1, 0, 0, 0, 1), (3, 1, "Self-pay"): (1, 1, 1, 1, 1, 3, 1), (3, 1, "Unknown"): (1, 1, 0, 0, 0, 0, 0),
        (3, 3, "Insured"): (1, 1, 1, 0, 0, 0, 1), (3, 4, "Self-pay"): (1, 1, 1, 0, 0, 3, 1), (4, 1, "Insured"): (1, 1, 1, 1, 0, 0, 0)}


def test_catalog_texts(spark, lab):
    found = {(r.kind, r.id): (r.code, r.name, r.unit) for r in q.decode_legacy_catalog(spark, lab).collect()}
    assert found["test", 2] == ("CBC", "Blood count", "") and found["payer", 5] == (None, " Fund ", None)
    assert set(legacy_etl.STAGED_VISIT_COLUMNS) & {"person_code"} == set()


def test_a_load_keeps_its_results_once(spark, lab, tmp_path, monkeypatch):
    frame, kept = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
    counters = warehouse.run_load(spark, lab, str(tmp_path / "warehouse"), run_id=1).counters
    assert sum("answer" in columns for columns in kept) == 1
    assert (counters["results_extracted"], counters["results_inserted"], counters["results_rejected"]) == (11, 6, 3)
    staged = spark.read.parquet(*warehouse.Warehouse(spark, str(tmp_path / "warehouse")).paths("stg_result"))
    assert staged.columns == legacy_etl.STAGED_RESULT_COLUMNS and staged.count() == 11


def test_a_first_load_does_not_keep_its_facts_too(spark, lab, tmp_path, monkeypatch):
    frame, kept = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
    warehouse.run_load(spark, lab, str(tmp_path / "warehouse"), run_id=1)
    assert not [columns for columns in kept if "value_si" in columns]
    facts = warehouse.Warehouse(spark, str(tmp_path / "warehouse")).read("fact_lab_result").collect()
    assert sorted(f.result_key for f in facts) == [1, 2, 3, 4, 5, 6] and {(f.load_run_id, f.updated_run_id) for f in facts} == {(1, None)}


def test_rejects_and_warnings_come_from_one_pass(spark, lab):
    lf = legacy_etl.load_frames(spark, lab)
    both = legacy_etl.reject_rows(lf.classified, 1).unionByName(legacy_etl.non_numeric_warnings(lf.classified, lf.dim_test, 1))
    issues = legacy_etl.result_issues(lf.classified.cache(), lf.dim_test.cache(), 1)
    assert sorted(rows(issues)) == sorted(rows(both))
    assert issues._jdf.queryExecution().optimizedPlan().toString().count("InMemoryRelation") == 2  # the results and the tests
