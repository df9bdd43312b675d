"""Collection appointments: bookable slots, booking requests, day sheets and status histories.

Opening hours are clock times of the location's zone; appointments are instants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labwise.functions.calendar import local_date, utc_instant
from labwise.operators.joins import bounded_broadcast
from labwise.plans.governance import latest_versions
from labwise.session import configure, stored
from labwise.sources.tables import Tables

ZONE = "America/Toronto"

#: Statuses that may follow each status; a history starts with Booked.
NEXT_STATUSES = {
    "": ["Booked"],
    "Booked": ["CheckedIn", "Completed", "NoShow", "Cancelled"],
    "CheckedIn": ["Completed"],
}


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(configure(spark), base_dir)


def clock_instant(local: Column, tz: str = ZONE) -> Column:
    """The instant at which clocks show ``local``.

    Null in the hour that clocks skip; in the hour that they repeat, the second time counts.
    """
    first = F.to_utc_timestamp(local, tz)
    second = first + F.expr("interval 1 hour")
    return F.when(F.from_utc_timestamp(second, tz) == local, second).when(F.from_utc_timestamp(first, tz) == local, first)


def slot_starts(locations: DataFrame, days: DataFrame, tz: str = ZONE) -> DataFrame:
    """Slots of each ``location_id`` and local ``day``: start_at, end_at and capacity.

    Closed days have none, nor has a stretch too short for a whole slot. Where several
    openings give the same start, the largest capacity counts.
    """
    hours = locations.select("location_id", F.coalesce(F.col("closures.closed_on"), F.array()).alias("closed"), F.inline("hours"))
    opened = days.join(bounded_broadcast(hours), "location_id").filter(
        (F.dayofweek("day") - 1 == F.col("day_of_week")) & ~F.coalesce(F.array_contains("closed", F.col("day")), F.lit(False))
        & (F.col("slot_minutes") > 0) & (F.col("open_minute") + F.col("slot_minutes") <= F.col("close_minute"))
    )
    minutes = F.sequence(F.col("open_minute"), F.col("close_minute") - F.col("slot_minutes"), F.col("slot_minutes").cast("int"))
    starts = opened.withColumn("minute", F.explode(minutes)).withColumn(
        "start_at", clock_instant(F.col("day").cast("timestamp") + F.make_dt_interval(mins=F.col("minute")), tz))
    return starts.filter("start_at is not null").groupBy("location_id", "day", "start_at").agg(
        F.max("capacity").cast("int").alias("capacity"),
        F.max_by(F.col("start_at") + F.make_dt_interval(mins=F.col("slot_minutes").cast("int")), "capacity").alias("end_at"))


def booked_counts(appointments: DataFrame) -> DataFrame:
    """Appointments that aren't cancelled, per location and start."""
    return appointments.filter("status is distinct from 'Cancelled'").groupBy("location_id", "start_at").agg(
        F.count(F.lit(1)).alias("booked"))


def active_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collection centres that take bookings, by name."""
    return _tables(spark, base_dir).locations.filter("is_active and is_collection_centre").select(
        "location_id", F.trim("name").alias("name"), "address_line", "city", "postal_code", "phone").orderBy(F.lower("name"), "location_id")


def booked_per_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many places of each slot are taken."""
    return booked_counts(_tables(spark, base_dir).appointments)


def slots_available(spark: SparkSession, base_dir: str, now: dt.datetime = dt.datetime(2025, 9, 1)) -> DataFrame:
    """Slots with free places after ``now``, up to the last day that has an appointment."""
    t = _tables(spark, base_dir)
    appointments = t.appointments
    last = appointments.agg(local_date(F.max("start_at"), ZONE).alias("last"))
    first = local_date(utc_instant(now), ZONE)
    days = last.filter(F.col("last") >= first).select(F.explode(F.sequence(first, F.col("last"))).alias("day"))
    centres = t.locations.filter("is_active and is_collection_centre")
    days = days.select("day", F.lit(1).alias("one")).join(centres.select("location_id", F.lit(1).alias("one")), "one").drop("one")
    slots = slot_starts(centres, days).filter(F.col("start_at") > utc_instant(now))
    free = F.col("capacity") - F.coalesce("booked", F.lit(0))
    return slots.join(booked_counts(appointments), ["location_id", "start_at"], "left").filter(free > 0).select(
        "location_id", "day", "start_at", "end_at", free.cast("int").alias("remaining"))


def same_day_double_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients with several open bookings on one local day: the first one made, and those made after it."""
    booked = _tables(spark, base_dir).appointments.filter("status = 'Booked'")
    made = F.sort_array(F.collect_list(F.struct("created_at", "appointment_id")))["appointment_id"]
    return booked.groupBy("patient_id", local_date(F.col("start_at"), ZONE).alias("day")).agg(made.alias("made")).filter(
        F.size("made") > 1).select("patient_id", "day", F.col("made")[0].alias("appointment_id"), F.slice("made", 2, F.size("made")).alias("repeated"))


def appointment_day_sheet(spark: SparkSession, base_dir: str, location_id: int | None = None, day: dt.date | None = None) -> DataFrame:
    """Appointments in time order with patient and requisition, for one location and local day or for all."""
    t = _tables(spark, base_dir)
    rows = t.appointments.withColumn("day", local_date(F.col("start_at"), ZONE))
    if location_id is not None:
        rows = rows.filter(F.col("location_id") == location_id)
    if day is not None:
        rows = rows.filter(F.col("day") == F.lit(day))
    patients = latest_versions(t.patient_versions).select("patient_id", "mrn", "first_name", "last_name", "date_of_birth")
    made = t.requisitions.filter("state = 'Accepted' and appointment_id is not null").groupBy("appointment_id").agg(
        F.min("requisition_id").alias("requisition_id"))
    order = Window.partitionBy("location_id", "day").orderBy("start_at", "appointment_id")
    return rows.join(patients, "patient_id", "left").join(made, "appointment_id", "left").select(
        "location_id", "day", F.row_number().over(order).alias("position"), "start_at", "end_at", "appointment_id", "status",
        "patient_id", "mrn", "last_name", "first_name", "date_of_birth", "requisition_id")


def illegal_moves(appointments: DataFrame) -> DataFrame:
    """Status changes that aren't allowed, in order of their time (in the order entered within a second)."""
    entered = F.transform("changes", lambda c, i: F.struct(c["changed_at"].alias("changed_at"), i.alias("entry"), c["status"].alias("status")))
    allowed = F.create_map(*[x for old, new in NEXT_STATUSES.items() for x in (F.lit(old), F.array(*map(F.lit, new)))])
    history = appointments.select("appointment_id", F.array_sort(entered).alias("h"))
    moves = history.select("appointment_id", F.inline(F.transform("h", lambda c, i: F.struct(
        (i + 1).alias("position"), c["changed_at"].alias("changed_at"),
        F.when(i > 0, F.get("h", i - 1)["status"]).alias("old_status"), c["status"].alias("new_status")))))
    known = F.try_element_at(allowed, F.when(F.col("position") == 1, "").otherwise(F.col("old_status")))
    return moves.filter(~F.coalesce(F.array_contains(known, F.col("new_status")), F.lit(False)))


def appointment_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status change of an appointment that breaks the allowed order."""
    return illegal_moves(_tables(spark, base_dir).appointments)


def decide_requests(requests: DataFrame, locations: DataFrame, tz: str = ZONE) -> DataFrame:
    """Give out slot places in the order of the requests; adds outcome and place.

    A request is settled as soon as the ones before it that are still open can't change
    its outcome. Each pass settles at least the earliest open one of every slot and day,
    so all slots advance together and a few passes do. Refused requests take no place.
    """
    requests = requests.withColumn("day", local_date(F.col("start_at"), tz))
    slots = slot_starts(locations, requests.select("location_id", "day").distinct(), tz).select("location_id", "start_at", "capacity")
    possible = F.col("capacity").isNotNull() & (F.col("start_at") > F.col("created_at"))
    rows = stored(requests.join(slots, ["location_id", "start_at"], "left").withColumn(
        "state", F.when(possible, "open").otherwise("refused")), "booking-requests")
    before = lambda *keys: Window.partitionBy(*keys).orderBy("created_at", "appointment_id").rowsBetween(Window.unboundedPreceding, -1)
    slot, person = before("location_id", "start_at"), before("patient_id", "day")
    earlier = lambda state, window: F.coalesce(F.sum((F.col("state") == state).cast("int")).over(window), F.lit(0))
    while not rows.filter("state = 'open'").isEmpty():
        seen = rows.withColumn("taken", earlier("booked", slot)).withColumn("unsure", earlier("open", slot)).withColumn(
            "own", earlier("booked", person)).withColumn("own_unsure", earlier("open", person))
        refused = (F.col("taken") >= F.col("capacity")) | (F.col("own") > 0)
        booked = (F.col("taken") + F.col("unsure") < F.col("capacity")) & (F.col("own_unsure") == 0)
        rows = stored(seen.withColumn("state", F.when(F.col("state") != "open", F.col("state")).when(refused, "refused").when(
            booked, "booked").otherwise("open")).select(*rows.columns), "booking-requests")
    taken = earlier("booked", slot)
    full = ~possible | (F.col("taken") >= F.col("capacity"))
    return rows.withColumn("taken", taken).withColumn(
        "outcome", F.when(F.col("state") == "booked", "Booked").when(full, "Unavailable").otherwise("SameDay")).withColumn(
        "place", F.when(F.col("state") == "booked", F.col("taken") + 1).cast("int")).drop("taken", "state", "capacity", "day")


def online_booking_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide all booking requests; the decided requests, booked and refused, are kept in one table."""
    t = _tables(spark, base_dir)
    requests = t.appointments.select("appointment_id", "patient_id", "location_id", "start_at", "created_at")
    return stored(decide_requests(requests, t.locations), "bookings").select("appointment_id", "outcome", "place")
