"""Three made-up requisitions with the values of every job worked out by hand.

Requisition 1 orders a panel and one of its own members, 2 is urgent and of a patient without a
health plan, 3 is finished and was entered late in the evening, Toronto time.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from labwise.plans import labops as lab
from made_up import rows, write_tables


def at(month, day, hour=0):
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def entry(result_id, test_id, value, status, when, text=None):
    return (result_id, test_id, value and D(value), text, "mmol/L" if value else None, status, when, None)


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    item = "item_id requisition_id requisition_no patient_id test_id priority requisition_status item_status created_at collected_at results"
    first, second, third = (1, "LF26-000001", 1), (2, "LF26-000002", 2), (3, "LF26-000003", 1)
    return write_tables(
        spark, tmp_path_factory.mktemp("clinic"),
        lab_tests=("test_id code name_en department department_sort specimen_type result_type is_ohip_insured uninsured_price ohip_fee turnaround_hours is_active is_orderable panel_members loinc_code",
                   (2000, "LIP", "Lipids", "Chemistry", 1, "Serum", "Panel", True, D(50), D(10), None, True, True, [2002, 2001], "L0"),
                   (2001, "LDL", "LDL", "Chemistry", 1, "Serum", "Numeric", True, D(20), D(5), 24, True, True, None, "L1"),
                   (2002, "HDL", "HDL", "Chemistry", 1, "Serum", "Numeric", True, D(30), D(6), 24, True, False, None, "L2"),
                   (2003, "STR", "Strip", "Bench", 0, "Urine", "Text", False, D(15), None, None, True, True, None, None)),
        reference_ranges=("range_id test_id sex age_from_days age_to_days low high critical_low critical_high display_text effective_from effective_to",
                          (1, 2001, "U", 0, 40000, D(1), D(4), None, D(10), None, dt.date(2020, 1, 1), None),
                          (2, 2001, "F", 0, 40000, D(1), D(6), None, None, None, dt.date(2020, 1, 1), None),
                          (3, 2002, "U", 0, 40000, D(20), None, D(15), None, "20 or more", dt.date(2020, 1, 1), None),
                          (4, 2002, "F", 0, 40000, D(1), None, None, None, None, dt.date(2020, 1, 1), dt.date(2026, 3, 11))),
        patient_versions=("patient_id version_at sex date_of_birth health_card_number",
                          (1, at(1, 1), "F", dt.date(1990, 3, 11), "9876543217"), (1, at(3, 20), "F", dt.date(1990, 3, 11), None),
                          (2, at(4, 1), "M", dt.date(2000, 1, 1), None)),
        requisition_items=(item,
                           (11, *first, 2000, "Routine", "InProgress", "Resulted", at(3, 10), at(3, 10), [
                               entry(1, 2001, "5", "Final", at(3, 10, 12)), entry(2, 2002, "12", "Preliminary", at(3, 10, 13)),
                               entry(2, 2002, "13.25", "Preliminary", at(3, 11))]),
                           (12, *first, 2001, "Routine", "InProgress", "Ordered", at(3, 10), None, []),
                           (21, *second, 2003, "Stat", "InProgress", "Resulted", at(3, 11), at(3, 11), [entry(3, 2003, None, "Preliminary", at(3, 11), "POS")]),
                           (22, *second, 2001, "Stat", "InProgress", "Cancelled", at(3, 11), None, []),
                           (31, *third, 2001, "Routine", "Final", "Resulted", at(3, 1, 2), at(3, 1, 2), [entry(4, 2001, "11", "Final", at(3, 2, 3))]),
                           (32, *third, 2002, "Routine", "Final", "Cancelled", at(3, 1, 2), None, [])))


EXPECTED = {
    "flag_results": [(1, 2, 1, 6, "1 - 6", "N", False), (2, 3, 20, None, "20 or more", "LL", True), (4, 2, 1, 6, "1 - 6", "H", False)],
    "reference_range_match": [(1, 2), (2, 3), (4, 2)],
    "expand_panels": [(11, 1, 2001, 2, "Resulted"), (11, 1, 2002, 1, "Resulted"), (12, 1, 2001, 1, "Ordered"), (21, 2, 2003, 1, "Resulted"),
                      (22, 2, 2001, 1, "Cancelled"), (31, 3, 2001, 1, "Resulted"), (32, 3, 2002, 1, "Cancelled")],
    "item_status_rollup": [(11, 2, 2, "Resulted", True), (12, 0, 1, "Ordered", True), (21, 1, 1, "Resulted", True), (31, 1, 1, "Resulted", True)],
    "missing_analytes": [(1, 1, ["LDL"])],
    "release_reports": [(2, 1, "Final", 1, "Final")],
    "price_items": [(11, 1, True, None, "OHIP"), (12, 1, True, None, "OHIP"), (21, 2, False, 15, "Patient"), (22, 2, False, 20, "Patient"),
                    (31, 3, True, None, "OHIP"), (32, 3, True, None, "OHIP")],
    "invoice_totals": [(2, 2, 35, 0, 35, "Open")],
    "tubes_to_draw": [(1, ["Serum"]), (2, ["Serum", "Urine"]), (3, ["Serum"])],
    "panel_member_conflicts": [(1, 2000, 2001, "LDL is already part of Lipids.")],
    "insured_documents": [("requisition:3:ohip", "Invoice", "OHIP", "LF26-000003", "Lab.OHIP", 5, "EXEMPT", dt.date(2026, 2, 28))],
    "format_ids": [(1, "LF26-000001", "LF0000001", "LAB-INV-000001"), (2, "LF26-000002", "LF0000002", "LAB-INV-000002"),
                   (3, "LF26-000003", "LF0000001", "LAB-INV-000003")],
    "result_trends": [(1, 1, 2001, "mmol/L", 2, 5, 11, -6, 201.0), (2, 1, 2002, "mmol/L", 1, D("13.25"), None, None, None),
                      (4, 1, 2001, "mmol/L", 1, 11, None, None, None)],
    "turnaround_targets": [(2001, 24, 1, 1, 1.0, 0, 0)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job(spark, clinic, job):
    assert sorted(rows(getattr(lab, job)(spark, clinic)), key=lambda r: r[:4]) == EXPECTED[job]


def test_result_detail(spark, clinic):
    found = lab.result_detail(spark, clinic).orderBy("result_id")
    picked = ["result_id", "sex", "age_years", "ordered_test", "test_name", "loinc_code", "value_numeric", "value_text", "status", "sort_order"]
    assert rows(found, *picked) == [
        (1, "F", 35, "Lipids", "LDL", "L1", 5, None, "Final", 2), (2, "F", 35, "Lipids", "HDL", "L2", D("13.25"), None, "Preliminary", 1),
        (3, "M", 26, "Strip", "Strip", None, None, "POS", "Preliminary", 0), (4, "F", 35, "LDL", "LDL", "L1", 11, None, "Final", 0)]


def test_worklist_has_urgent_work_first_and_none_that_is_done(spark, clinic):
    assert rows(lab.worklist(spark, clinic), "rank", "requisition_id", "priority", "items") == [(1, 2, "Stat", 2), (2, 1, "Routine", 2)]
    # On the day of its last result a finished requisition still shows.
    assert rows(lab.worklist(spark, clinic, today=dt.date(2026, 3, 2)), "rank", "requisition_id") == [(1, 2), (2, 3), (3, 1)]


def test_result_sheet(spark, clinic):
    sheets = {r.requisition_id: [(i.test_name, i.status, [tuple(a) for a in i.analytes]) for i in r["items"]] for r in lab.result_sheet(spark, clinic).collect()}
    assert sheets[1] == [("Lipids", "Resulted", [("HDL", "13.25", "mmol/L"), ("LDL", "5", "mmol/L")]), ("LDL", "Ordered", [("LDL", None, None)])]
    assert sheets[2] == [("Strip", "Resulted", [("Strip", "POS", None)]), ("LDL", "Cancelled", [("LDL", None, None)])]


def test_catalog_lists_what_can_be_ordered(spark, clinic):
    assert rows(lab.test_catalog_listing(spark, clinic), "rank", "test_id", "is_panel", "member_names") == [
        (1, 2003, False, []), (2, 2001, False, []), (3, 2000, True, ["HDL", "LDL"])]
