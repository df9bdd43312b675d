"""Booking, accounting documents and result times on made-up rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from labwise.plans import booking, finance, labops
from labwise.sources.tables import SCHEMAS

HOURS = "location_id long, hours array<struct<day_of_week short, open_minute int, close_minute int, slot_minutes short, capacity short>>, closures array<struct<closed_on date, reason string>>"


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def starts(spark, locations, *days):
    found = booking.slot_starts(locations, spark.createDataFrame([(1, d) for d in days], "location_id long, day date"))
    return {(r.at, r.capacity) for r in found.select(F.date_format("start_at", "dd HH:mm").alias("at"), "capacity").collect()}


def test_slots_follow_the_clock(spark):
    # Sunday nights from 1:00 to 3:50, and a second opening that shares 3:00.
    night = spark.createDataFrame([(1, [(0, 60, 230, 60, 2), (0, 180, 240, 60, 3)], [(dt.date(2026, 6, 7), "x"), (dt.date(2026, 6, 7), None)])], HOURS)
    assert starts(spark, night, dt.date(2026, 6, 14)) == {("14 05:00", 2), ("14 06:00", 2), ("14 07:00", 3)}
    assert starts(spark, night, dt.date(2026, 6, 7), dt.date(2026, 6, 8)) == set()
    assert starts(spark, night, dt.date(2026, 3, 8)) == {("08 06:00", 2), ("08 07:00", 3)}
    assert starts(spark, night, dt.date(2025, 11, 2)) == {("02 06:00", 2), ("02 07:00", 2), ("02 08:00", 3)}


def test_requests_are_decided_as_if_one_by_one(spark):
    places = spark.createDataFrame([(k, [(d, 540, 660, 30, k) for d in range(7)], None) for k in (1, 2)], HOURS)
    pick, rows = random.Random(5), []
    for n in range(300):
        start = utc(2026, 6, pick.randint(1, 4), 13, pick.choice([0, 30, 30, 45]))
        rows.append((n, pick.randint(1, 40), pick.randint(1, 3), start, utc(2026, 5, 30) + dt.timedelta(hours=pick.randint(0, 90))))
    requests = spark.createDataFrame(rows, "appointment_id long, patient_id long, location_id long, start_at timestamp, created_at timestamp")
    taken, days, expected = Counter(), set(), {}
    for n, patient, place, start, made in sorted(rows, key=lambda r: (r[4], r[0])):
        slot, day = (place, start), (patient, start.date())
        if start.minute == 45 or place == 3 or start <= made or taken[slot] >= place:
            expected[n] = ("Unavailable", None)
        elif day in days:
            expected[n] = ("SameDay", None)
        else:
            taken[slot] += 1
            days.add(day)
            expected[n] = ("Booked", taken[slot])
    found = {r.appointment_id: (r.outcome, r.place) for r in booking.decide_requests(requests, places).collect()}
    assert found == expected and len({o for o, _ in expected.values()}) == 3


def test_illegal_moves(spark):
    t = [utc(2026, 1, 1, 9, m) for m in range(4)]
    rows = [(1, [(t[0], "Booked"), (t[2], "Completed"), (t[1], "CheckedIn")]), (2, [(t[0], "CheckedIn"), (t[1], "Completed"), (t[1], "Completed")]), (3, []), (4, None)]
    found = booking.illegal_moves(spark.createDataFrame(rows, "appointment_id long, changes array<struct<changed_at timestamp, status string>>"))
    assert {(r.appointment_id, r.position, r.old_status, r.new_status) for r in found.collect()} == {(2, 1, None, "CheckedIn"), (2, 3, "Completed", "Completed")}


def test_invoices_give_documents(spark):
    made, paid = utc(2026, 1, 2, 3), utc(2026, 1, 5, 12)
    money = lambda v: Decimal(v).quantize(Decimal("0.01"))
    rows = [([(1, money(10), money(1), "Refunded", paid, made), (2, money(5), money(0), "Void", paid, made), (3, money(0), money(0), "Open", None, made),
              (4, money(7), None, "Refunded", None, made)],), (None,)]
    found = finance.invoice_documents_of(spark.createDataFrame(
        rows, "invoices array<struct<invoice_id long, subtotal decimal(10,2), tax decimal(10,2), status string, paid_at timestamp, created_at timestamp>>"))
    got = {r.external_id: (r.doc_type, r.amount, r.tax_code, r.doc_date.day, r.reverses) for r in found.collect()}
    assert got == {
        "invoice:1": ("Invoice", 10, "HST13", 1, None), "invoice:1:paid": ("Receipt", 11, None, 5, None),
        "invoice:1:refund": ("Reversal", None, None, 5, "invoice:1:paid"), "invoice:1:void": ("Reversal", None, None, 1, "invoice:1"),
        "invoice:2": ("Invoice", 5, "EXEMPT", 1, None), "invoice:2:void": ("Reversal", None, None, 1, "invoice:2"),
        "invoice:4": ("Invoice", 7, "EXEMPT", 1, None), "invoice:4:refund": ("Reversal", None, None, 1, "invoice:4:paid"),
        "invoice:4:void": ("Reversal", None, None, 1, "invoice:4"),
    }
    left = finance.pending_of(found, spark.createDataFrame([("invoice:1",), ("invoice:1",), ("gone",)], "external_id string"), chunk=3)
    assert Counter(r.chunk for r in left.collect()) == {0: 3, 1: 3, 2: 2}


def test_result_times(spark, tmp_path):
    def item(item_id, status, *results, collected=utc(2026, 1, 1)):
        entries = [(r, 7, Decimal(v) if v else None, None, unit, state, at, None) for r, v, unit, state, at in results]
        return (item_id, 1, "A", 5, 7, "Routine", "Final", status, utc(2026, 1, 1), collected, None, None, entries)

    day = [utc(2026, 1, d) for d in range(1, 9)]
    rows = [
        item(1, "Resulted", (1, "2", "g", "Final", day[1]), (1, "3", "g", "Corrected", day[6])),
        item(2, "Resulted", (2, "5", "g", "Final", day[4]), (3, "9", None, "Final", day[4]), (4, "1", "g", "Cancelled", day[5])),
        item(3, "Resulted", (None, "1", "g", "Final", None)), item(4, "Cancelled"), item(5, "Ordered", collected=None),
    ]
    spark.createDataFrame(rows, SCHEMAS["requisition_items"]).write.parquet(f"{tmp_path}/requisition_items.parquet")
    test = {"test_id": 7, "turnaround_hours": 48}
    tests = spark.createDataFrame([tuple(test.get(c) for c in SCHEMAS["lab_tests"].names)], SCHEMAS["lab_tests"])
    tests.write.parquet(f"{tmp_path}/lab_tests.parquet")
    trend = {r.result_id: (r.position, r.previous_value, r.change, r.hours_since) for r in labops.result_trends(spark, str(tmp_path)).collect()}
    assert trend == {2: (1, None, None, None), 1: (2, 5, -2, 48.0), 3: (1, None, None, None)}
    assert [tuple(r) for r in labops.turnaround_targets(spark, str(tmp_path)).collect()] == [(7, 48, 2, 1, 0.5, 1, 1)]
