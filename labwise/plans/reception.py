"""Reception: requests for tests are checked, priced and made into requisitions, or refused with reasons.

A request is what a person typed in at the desk, or an electronic order whose patient has
arrived. All requests of a run are decided together, with the result that deciding them one
by one in order of submission would give. Everything that an accepted request changes,
in several tables, becomes visible at once.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.functions.calendar import local_date
from labwise.functions.identity import accession_no, hcn_normalize, hcn_valid, invoice_reference
from labwise.operators.joins import bounded_broadcast, left_join_split_nulls
from labwise.operators.keys import continue_keys
from labwise.plans.labops import patient_at
from labwise.plans.orders import CARD, Intake, match_practitioners_of
from labwise.plans.warehouse import PublishConflict, Warehouse, replace_entries
from labwise.session import configure, new_work_dir, stored
from labwise.sources.bundles import identifier_value, of_type
from labwise.sources.tables import Tables


class Rule(NamedTuple):
    """A condition that a request must not meet, in SQL over the columns of its scope."""

    scope: str
    field: str
    name: str
    broken: str


#: In the order in which a person would fix them. A missing value breaks a rule only where the rule says so.
RULES = (
    Rule("header", "patient_id", "patient unknown or inactive", "patient is null"),
    Rule("header", "practitioner_id", "practitioner unknown or inactive", "not coalesce(practitioner_active, false)"),
    Rule("header", "location_id", "location unknown or inactive", "location_active is null"),
    Rule("header", "requisition_date", "date in the future", "requisition_date > today"),
    Rule("header", "requisition_date", "date more than a year ago", "requisition_date < add_months(today, -12)"),
    Rule("header", "priority", "priority neither Routine nor Stat", "coalesce(priority, '') not in ('Routine', 'Stat')"),
    Rule("header", "clinical_notes", "notes over 1000 characters", "length(clinical_notes) > 1000"),
    Rule("header", "pregnancy_week", "pregnancy week without pregnancy", "pregnancy_week is not null and not coalesce(is_pregnant, false)"),
    Rule("header", "pregnancy_week", "pregnancy week not from 1 to 45", "pregnancy_week not between 1 and 45"),
    Rule("header", "fasting_hours", "fasting hours not from 0 to 72", "fasting_hours not between 0 and 72"),
    Rule("header", "is_pregnant", "pregnancy of a male patient", "is_pregnant and patient.sex = 'M'"),
    Rule("header", "tests", "no tests", "size(test_ids) = 0"),
    Rule("header", "label", "restricted order not opened", "label is not null and not coalesce(opened, false)"),
    Rule("appointment", "appointment_id", "appointment unknown or of another patient",
         "appointment_id is not null and not coalesce(appointment.patient_id = patient_id, false)"),
    Rule("appointment", "appointment_id", "appointment closed", "appointment.status not in ('Booked', 'CheckedIn')"),
    Rule("appointment", "appointment_id", "appointment has a requisition", "appointment.taken"),
    Rule("test", "tests", "test unknown", "test is null"),
    Rule("test", "tests", "test not on offer", "not (test.is_active and test.is_orderable)"),
    Rule("test", "tests", "test for the other sex", "test.applicable_sex != patient.sex"),
    Rule("test", "tests", "test already in an ordered panel", "arrays_overlap(test.panels, test_ids)"),
    Rule("test", "tests", "no price without a health card", "test is not null and not has_plan and test.uninsured_price is null"),
)
#: Found only when requests are compared: an earlier one was accepted for the appointment.
TAKEN = "appointment taken by an earlier request"

ERRORS = "array<struct<no int, test_id long, scope string, field string, rule string>>"
REQUEST = (
    "requisition_id", "submitted_at", "patient_id", "practitioner_id", "practitioner_active", "location_id", "appointment_id",
    "requisition_date", "priority", "clinical_notes", "is_pregnant", "pregnancy_week", "fasting_hours", "source_clinic", "source_order", "label",
)

TABLES = {
    "requisition": "requisition_id long, number long, accession_no string, patient_id long, practitioner_id long, location_id long, "
                   "appointment_id long, requisition_date date, priority string, payer_type string, clinical_notes string, "
                   "is_pregnant boolean, pregnancy_week short, fasting_hours short, source_clinic string, source_order string, received_at timestamp",
    "item": "requisition_id long, test_id long, insured boolean, price decimal(10,2), status string",
    "invoice": "number long, reference string, requisition_id long, patient_id long, subtotal decimal(12,2), tax decimal(12,2), status string, created_at timestamp",
    "appointment_change": "appointment_id long, status string, changed_at timestamp",
    "order_change": "source_clinic string, source_order string, status string, requisition_id long, changed_at timestamp",
    "refused": f"requisition_id long, errors {ERRORS}",
    "log": "occurred_at timestamp, action string, entity_type string, entity_id string, patient_id long",
}


def draft_requests(requisitions: DataFrame) -> DataFrame:
    """The drafts typed in at reception, each with its distinct tests."""
    return requisitions.filter("state = 'Draft'").select(*REQUEST, F.lit(True).alias("opened"), F.col("ordered.test_id").alias("test_ids"))


def order_requests(intake: Intake, arrivals: DataFrame) -> DataFrame:
    """Waiting electronic orders whose patient has arrived, with the tests that the clinic hasn't withdrawn.

    ``arrivals`` has ``clinic``, ``requisition``, ``location_id``, ``arrived_at`` and whether a restricted
    order was ``opened``. An order's requisition and a new patient take the negative of the number of its
    bundle as their id, which no typed request or known patient has.
    """
    waiting = intake.order_rows().filter("status = 'Waiting'").select("bundle_id")
    withdrawn = intake.cancelled.select(F.col("order_bundle_id").alias("bundle_id"), "sr_id")
    items = intake.orders.select("bundle_id", F.explode("items").alias("item")).select("bundle_id", "item.*")
    tests = items.join(withdrawn, ["bundle_id", "sr_id"], "left_anti").groupBy("bundle_id").agg(F.collect_list("test_id").alias("test_ids"))
    people = intake.patients.select("bundle_id", F.coalesce("patient_id", -F.col("bundle_id") - 1).alias("patient_id"))
    doctors = match_practitioners_of(intake.orders).select("bundle_id", F.col("practitioner_no").cast("long").alias("practitioner_id"))
    rows = intake.orders.join(arrivals, ["clinic", "requisition"]).join(waiting, "bundle_id", "left_semi")
    for other in (tests, people, doctors):
        rows = rows.join(other, "bundle_id", "left")
    nothing = {"appointment_id": "long", "pregnancy_week": "short", "fasting_hours": "short"}
    return rows.select(
        (-F.col("bundle_id") - 1).alias("requisition_id"), F.col("arrived_at").alias("submitted_at"), "patient_id", "practitioner_id",
        F.lit(True).alias("practitioner_active"), "location_id", *[F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()],
        local_date(F.col("arrived_at")).alias("requisition_date"), "priority", F.col("notes").alias("clinical_notes"), F.lit(False).alias("is_pregnant"),
        F.col("clinic").alias("source_clinic"), F.col("requisition").alias("source_order"), "label", "opened", "test_ids",
    )


def new_patients(intake: Intake) -> DataFrame:
    """First versions of the patients that no record matches, from their orders."""
    person = F.try_element_at(of_type(F.col("entries"), "Patient"), F.lit(1))
    card = hcn_normalize(identifier_value(person, CARD))
    new = intake.orders.join(intake.patients.filter("patient_id is null").select("bundle_id"), "bundle_id", "left_semi")
    return new.select(
        (-F.col("bundle_id") - 1).alias("patient_id"), F.col("received_at").alias("version_at"),
        F.when(person["gender"] == "female", "F").when(person["gender"] == "male", "M").when(person["gender"] == "other", "X").otherwise("U").alias("sex"),
        F.when(hcn_valid(card), card).alias("health_card_number"), F.lit(True).alias("is_active"),
    )


def in_context(requests: DataFrame, t: Tables, taken: DataFrame) -> DataFrame:
    """Requests with what the rules look at: patient, place and appointment. ``taken`` has an ``appointment_id`` for each that is used."""
    tests = F.array_distinct(F.filter(F.coalesce("test_ids", F.array().cast("array<long>")), lambda k: k.isNotNull()))
    rows = requests.withColumn("test_ids", tests).withColumn("today", local_date(F.col("submitted_at")))
    versions = t.patient_versions.select("patient_id", "version_at", "sex", "health_card_number", "is_active")
    patients = patient_at(rows, versions, "submitted_at").select("requisition_id", F.when(F.col("pv.is_active"), F.col("pv")).alias("patient"))
    places = t.locations.filter("is_active").select("location_id", F.lit(True).alias("location_active"))
    used = taken.filter("appointment_id is not null").select("appointment_id", F.lit(True).alias("taken")).distinct()
    booked = t.appointments.select("appointment_id", "patient_id", "status").join(used, "appointment_id", "left")
    booked = booked.select("appointment_id", F.struct("patient_id", "status", F.coalesce("taken", F.lit(False)).alias("taken")).alias("appointment"))
    rows = rows.join(patients, "requisition_id", "left").join(bounded_broadcast(places, t.locations), "location_id", "left")
    return left_join_split_nulls(rows, booked, "appointment_id").withColumn("has_plan", F.expr("patient.health_card_number is not null"))


def ordered_tests(rows: DataFrame, t: Tables) -> DataFrame:
    """A row for each test of each request, with its entry in the catalog and the panels that hold it."""
    panels = t.lab_tests.select(F.col("test_id").alias("panel_id"), F.explode("panel_members").alias("test_id"))
    panels = panels.groupBy("test_id").agg(F.collect_set("panel_id").alias("panels"))
    columns = ("is_active", "is_orderable", "applicable_sex", "uninsured_price", "is_ohip_insured", "panels")
    tests = t.lab_tests.join(panels, "test_id", "left").select("test_id", F.struct(*columns).alias("test"))
    each = rows.select("requisition_id", "patient", "has_plan", "test_ids", F.explode("test_ids").alias("test_id"))
    return each.join(bounded_broadcast(tests, t.lab_tests), "test_id", "left")


def _broken(scopes: tuple[str, ...], test_id: Column) -> Column:
    """The rules of ``scopes`` that a row breaks."""
    found = [
        F.when(F.expr(r.broken), F.struct(
            F.lit(no).alias("no"), test_id.cast("long").alias("test_id"), *[F.lit(v).alias(k) for k, v in zip(("scope", "field", "rule"), r)]))
        for no, r in enumerate(RULES, 1) if r.scope in scopes
    ]
    return F.filter(F.array(*found), lambda e: e.isNotNull())


def errors_of(rows: DataFrame, tests: DataFrame) -> DataFrame:
    """The broken rules of each request that has any, in the order of the rules, then by test."""
    whole = rows.select("requisition_id", F.explode(_broken(("header", "appointment"), F.lit(None))).alias("error"))
    single = tests.select("requisition_id", F.explode(_broken(("test",), F.col("test_id"))).alias("error"))
    return whole.unionByName(single).groupBy("requisition_id").agg(F.sort_array(F.collect_list("error")).alias("errors"))


def decide(requests: DataFrame, t: Tables, taken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide all requests: (a row for each with ``accepted`` and ``errors``, the priced tests of the accepted ones).

    Of several faultless requests for an appointment, the first submitted gets it.
    """
    rows = stored(in_context(requests, t, taken), "requests")
    tests = ordered_tests(rows, t)
    rows = rows.join(errors_of(rows, tests), "requisition_id", "left")
    order = F.struct("submitted_at", "requisition_id")
    first = rows.filter("errors is null and appointment_id is not null").groupBy("appointment_id").agg(F.min(order).alias("first"))
    rows = left_join_split_nulls(rows, first, "appointment_id")
    late = F.array(F.struct(F.lit(len(RULES) + 1).alias("no"), F.lit(None).cast("long").alias("test_id"), F.lit("appointment").alias("scope"),
                            F.lit("appointment_id").alias("field"), F.lit(TAKEN).alias("rule")))
    rows = rows.withColumn("errors", F.when(F.col("errors").isNull() & (F.col("first") != order), late).otherwise(F.col("errors")))
    rows = stored(rows.withColumn("accepted", F.col("errors").isNull()).drop("first"), "decisions")
    insured = F.col("has_plan") & F.coalesce("test.is_ohip_insured", F.lit(False))
    priced = tests.join(rows.filter("accepted").select("requisition_id"), "requisition_id", "left_semi").select(
        "requisition_id", "test_id", insured.alias("insured"), F.when(~insured, F.col("test.uninsured_price")).cast("decimal(10,2)").alias("price"))
    return rows, priced


def accept_requests(requests: DataFrame, t: Tables, root: str, attempts: int = 3) -> DataFrame:
    """Decide ``requests`` and write what follows from them to the store at ``root``; returns the decisions.

    Requests that became requisitions in an earlier run are left out. When another run publishes
    first, this one starts again from the new state, so no appointment is given twice.
    """
    spark = requests.sparkSession
    for attempt in range(attempts):
        store = Warehouse(spark, root, TABLES)
        known = store.read("requisition")
        taken = t.requisitions.filter("state = 'Accepted'").select("appointment_id").unionByName(known.select("appointment_id"))
        rows, priced = decide(requests.join(known.select("requisition_id"), "requisition_id", "left_anti"), t, taken)
        try:
            _publish(store, rows, priced)
            return decisions(rows, priced)
        except PublishConflict:
            if attempt + 1 == attempts:
                raise


def _publish(store: Warehouse, rows: DataFrame, priced: DataFrame) -> None:
    """One change set: new requisitions with items, invoices, closed appointments and a log entry each, and what was refused."""
    folder = f"reception-{uuid.uuid4().hex[:8]}"
    new = rows.filter("accepted").withColumn("payer_type", F.when(F.col("has_plan"), "OHIP").otherwise("Patient"))
    new = continue_keys(store.read("requisition"), "number", new, ["requisition_id"], "number").withColumn("received_at", F.col("submitted_at"))
    new = new.withColumn("accession_no", accession_no(F.year("today"), F.col("number")))
    owed = priced.groupBy("requisition_id").agg(F.sum("price").cast("decimal(12,2)").alias("subtotal")).filter("subtotal > 0")
    owed = continue_keys(store.read("invoice"), "number", owed.join(new.drop("number"), "requisition_id"), ["requisition_id"], "number")
    changes = {
        "requisition": new,
        "item": priced.withColumn("status", F.lit("Ordered")),
        "invoice": owed.select("*", invoice_reference(F.col("number")).alias("reference"), F.lit(0).cast("decimal(12,2)").alias("tax"),
                               F.lit("Open").alias("status"), F.col("received_at").alias("created_at")),
        "appointment_change": new.filter("appointment_id is not null").select(
            "appointment_id", F.lit("Completed").alias("status"), F.col("received_at").alias("changed_at")),
        "order_change": new.filter("source_order is not null").select(
            "source_clinic", "source_order", F.lit("Requisitioned").alias("status"), "requisition_id", F.col("received_at").alias("changed_at")),
        "log": new.select(F.col("received_at").alias("occurred_at"), F.lit("Create").alias("action"), F.lit("Requisition").alias("entity_type"),
                          F.col("requisition_id").cast("string").alias("entity_id"), "patient_id"),
    }
    entries = store.entries() + [(table, None, store.write(df, folder, table)) for table, df in changes.items()]
    store.publish(replace_entries(entries, "refused", [store.write(rows.filter("not accepted"), folder, "refused")]))


def decisions(rows: DataFrame, priced: DataFrame) -> DataFrame:
    """One row per request; payer, numbers of tests and the patient's share are null for refused ones."""
    sums = priced.groupBy("requisition_id").agg(
        F.count("*").cast("int").alias("tests"), F.count_if("insured").cast("int").alias("insured_tests"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(12,2)").alias("patient_pays"))
    payer = F.when(F.col("accepted"), F.when(F.col("has_plan"), "OHIP").otherwise("Patient"))
    return rows.join(sums, "requisition_id", "left").select(
        "requisition_id", "source_clinic", "source_order", "accepted", payer.alias("payer_type"), "tests", "insured_tests", "patient_pays",
        F.col("errors.rule").alias("reasons"))


def requisition_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule that a draft breaks: ``requisition_id``, ``position`` in its list, ``scope``, ``field``, ``rule`` and ``test_id``."""
    t = Tables(configure(spark), base_dir)
    rows = stored(in_context(draft_requests(t.requisitions), t, t.requisitions.filter("state = 'Accepted'")), "requests")
    found = errors_of(rows, ordered_tests(rows, t)).select("requisition_id", F.posexplode("errors").alias("at", "e"))
    return found.select("requisition_id", (F.col("at") + 1).alias("position"), "e.scope", "e.field", "e.rule", "e.test_id")


def requisition_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide every draft, into a new store."""
    t = Tables(configure(spark), base_dir)
    found = accept_requests(draft_requests(t.requisitions), t, new_work_dir(spark, "reception"))
    return found.select("requisition_id", "accepted", "payer_type", "tests", "insured_tests", "patient_pays")


def requisitions_from_orders(t: Tables, arrivals: DataFrame, root: str) -> DataFrame:
    """Make the orders of ``arrivals`` into requisitions; see :func:`order_requests`.

    A row for each order that was still waiting: ``clinic``, ``requisition``, whether it was accepted, who
    pays what, and the ``reasons`` why not. An order that was made into a requisition isn't decided again.
    """
    intake = Intake(t.order_bundles, t.lab_tests, t.patient_versions)
    known = Tables(t.spark, t.base_dir)
    versions = new_patients(intake)
    known.patient_versions = t.patient_versions.select(*versions.columns).unionByName(versions)
    found = accept_requests(order_requests(intake, arrivals), known, root)
    return found.withColumnsRenamed({"source_clinic": "clinic", "source_order": "requisition"}).drop("requisition_id")
