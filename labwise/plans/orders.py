"""Electronic order intake from order bundles: routing, code resolution, dedupe, matching, cancels, merges.

All steps are set-based. Order-dependent rules ("the first bundle wins", "a cancel
applies to orders accepted before it") are expressed as comparisons on the
arrival key (received_at, bundle_id) instead of a sequential loop.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labwise.functions.identity import hcn_normalize
from labwise.functions.calendar import utc_instant
from labwise.operators.graph import connected_components, resolve_chains
from labwise.operators.joins import bounded_broadcast
from labwise.operators.keys import number_in_order
from labwise.plans.governance import latest_versions
from labwise.session import configure, stored
from labwise.sources.bundles import identifier_value, of_type, parse_bundles as parse_raw
from labwise.sources.tables import Tables

LOINC, LOCAL = "urn:code:loinc", "urn:code:lab-test"
CONFIDENTIALITY = "urn:code:confidentiality"
CARD, LICENCE, BILLING = "urn:id:on-health-card", "urn:id:cpso-licence", "urn:id:ohip-billing"
NOT_RESTRICTED = ["U", "L", "M", "N"]

# The per-group pandas functions below travel to Python workers by value, so
# executors need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, base_dir)


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def _arrival(prefix: str = "") -> Column:
    return F.struct(F.col(prefix + "received_at"), F.col(prefix + "bundle_id"))


def clinic_system(clinic: Column, kind: str) -> Column:
    return F.concat(F.lit("urn:clinic:"), clinic, F.lit(":" + kind))


# ---- parse and route ---------------------------------------------------------------------------

def parsed_bundles(raw: DataFrame) -> DataFrame:
    p = parse_raw(raw)
    srs = of_type(F.col("entries"), "ServiceRequest")
    ok = F.col("parse_status") == "ok"
    return p.select(
        "bundle_id", "clinic", "received_at", "parse_status", "entries",
        F.when(ok, F.col("b.identifier.value")).alias("requisition"),
        F.when(ok, F.size(of_type(F.col("entries"), "Patient"))).cast("int").alias("patients"),
        F.when(ok, F.size(of_type(F.col("entries"), "Practitioner"))).cast("int").alias("practitioners"),
        F.when(ok, F.size(srs)).cast("int").alias("requests"),
    )


def route(parsed: DataFrame) -> DataFrame:
    e = F.col("entries")
    revoked = F.filter(e, lambda r: (r["resourceType"] == "ServiceRequest") & (r["status"] == "revoked"))
    single_patient_link = (F.size(e) == 1) & (_first(e)["resourceType"] == "Patient") & _first(e)["link"].isNotNull()
    has_id = F.coalesce(F.trim(F.col("requisition")) != "", F.lit(False))
    rule = (
        F.when(F.col("parse_status") != "ok", "refuse")
        .when(single_patient_link, "merge")
        .when(F.size(revoked) > 0, F.when(F.size(revoked) == F.size(e), "cancel").otherwise("refuse"))
        .when(has_id & (F.col("patients") > 0) & (F.col("practitioners") > 0) & (F.col("requests") > 0), "order")
        .otherwise("refuse")
    )
    return parsed.withColumn("route", rule)


def code_lookup(tests: DataFrame) -> DataFrame:
    """(system, code) -> test_id for active orderable catalog tests."""
    active = tests.filter(F.col("is_active") & F.col("is_orderable"))
    loinc = active.filter(F.col("loinc_code").isNotNull()).select(
        F.lit(LOINC).alias("system"), F.col("loinc_code").alias("code"), "test_id")
    local = active.select(F.lit(LOCAL).alias("system"), F.col("code"), "test_id")
    return loinc.unionByName(local)


def service_requests(routed: DataFrame) -> DataFrame:
    """Service requests of order bundles with their 0-based position and first identifier value."""
    orders = routed.filter(F.col("route") == "order")
    return orders.select(
        "bundle_id", "clinic", "received_at", "requisition",
        F.posexplode(of_type(F.col("entries"), "ServiceRequest")).alias("position", "sr"),
    ).select("*", _first(F.col("sr.identifier"))["value"].alias("sr_id"))


def resolve_codes(srs: DataFrame, tests: DataFrame) -> DataFrame:
    lookup = bounded_broadcast(code_lookup(tests), tests)
    codings = srs.select("bundle_id", "position", F.posexplode(F.coalesce(F.col("sr.code.coding"), F.array()))
                         .alias("cpos", "coding")).select(
        "bundle_id", "position", "cpos", F.col("coding.system").alias("system"), F.col("coding.code").alias("code"))
    hits = codings.join(lookup, ["system", "code"]).groupBy("bundle_id", "position").agg(
        F.min_by("test_id", "cpos").alias("test_id"))
    resolved = srs.select("bundle_id", "position", "sr_id").join(hits, ["bundle_id", "position"], "left")
    refused = resolved.groupBy("bundle_id").agg(F.max(F.col("test_id").isNull()).alias("refused"))
    return resolved.join(refused, "bundle_id").select(
        "bundle_id", F.col("position").cast("int").alias("position"), "sr_id", "test_id", "refused")


def request_label(sr: Column) -> Column:
    codes = F.transform(
        F.filter(F.coalesce(sr["meta"]["security"], F.array()),
                 lambda s: (s["system"] == CONFIDENTIALITY) & F.coalesce(s["code"] != "", F.lit(False))),
        lambda s: s["code"])
    return (
        F.when(F.size(codes) == 0, F.lit(0))
        .when(F.array_contains(codes, "V"), F.lit(2))
        .when(F.forall(codes, lambda c: c.isin(NOT_RESTRICTED)), F.lit(0))
        .otherwise(F.lit(1))
    )


def bundle_labels(routed: DataFrame) -> DataFrame:
    orders = routed.filter(F.col("route") == "order")
    rank = F.aggregate(F.transform(of_type(F.col("entries"), "ServiceRequest"), request_label), F.lit(0),
                       lambda acc, x: F.greatest(acc, x))
    return orders.select("bundle_id", F.when(rank == 2, "V").when(rank == 1, "R").alias("label"))


# ---- accept, assemble, match ---------------------------------------------------------------

def accepted_orders(routed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Acceptable order bundles with the first of each (clinic, requisition) marked accepted."""
    refused = resolved.select("bundle_id", "refused").distinct()
    pat = _first(of_type(F.col("entries"), "Patient"))
    prac = _first(of_type(F.col("entries"), "Practitioner"))
    family = F.trim(_first(pat["name"])["family"])
    given = F.trim(_first(_first(pat["name"])["given"]))
    dob = pat["birthDate"]
    dob_ok = dob.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(dob, "yyyy-MM-dd").isNotNull()
    prac_ok = (identifier_value(prac, LICENCE).isNotNull() | identifier_value(prac, BILLING).isNotNull()) & (
        F.coalesce(F.trim(_first(prac["name"])["family"]), F.lit("")) != "")
    ok = (
        (F.coalesce(family, F.lit("")) != "") & (F.coalesce(given, F.lit("")) != "")
        & F.coalesce(dob_ok, F.lit(False)) & F.coalesce(prac_ok, F.lit(False))
    )
    cand = routed.filter(F.col("route") == "order").join(refused, "bundle_id", "left").filter(
        ~F.coalesce(F.col("refused"), F.lit(False)) & ok)
    first = cand.groupBy("clinic", "requisition").agg(F.min_by("bundle_id", _arrival()).alias("first_bundle_id"))
    return cand.join(first, ["clinic", "requisition"]).withColumn(
        "accepted", F.col("bundle_id") == F.col("first_bundle_id"))


def assemble(accepted: DataFrame, resolved: DataFrame, labels: DataFrame) -> DataFrame:
    acc = accepted.filter(F.col("accepted"))
    srs = of_type(F.col("entries"), "ServiceRequest")
    notes = F.array_distinct(F.filter(
        F.flatten(F.transform(srs, lambda s: F.transform(F.coalesce(s["note"], F.array()), lambda n: n["text"]))),
        lambda x: F.coalesce(F.trim(x) != "", F.lit(False))))
    stat = F.exists(srs, lambda s: s["priority"] == "stat")
    items = resolved.groupBy("bundle_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "test_id", "sr_id"))).alias("_r"))
    first_per_test = F.filter(F.col("_r"), lambda x, i: F.array_position(
        F.transform(F.col("_r"), lambda y: y["test_id"]), x["test_id"]) == i + 1)
    return acc.join(items, "bundle_id", "left").join(labels, "bundle_id", "left").select(
        "bundle_id", "clinic", "requisition", "received_at", "entries",
        F.when(stat, "Stat").otherwise("Routine").alias("priority"),
        F.when(F.size(notes) > 0, F.left(F.array_join(notes, "; "), F.lit(1000))).alias("notes"),
        "label",
        F.transform(first_per_test, lambda x: F.struct(x["test_id"].alias("test_id"), x["sr_id"].alias("sr_id")))
        .alias("items"),
    )


def match_patients_of(orders: DataFrame, versions: DataFrame) -> DataFrame:
    known = latest_versions(versions).filter(F.col("is_active"))
    pat = _first(of_type(F.col("entries"), "Patient"))
    o = orders.select(
        "bundle_id",
        hcn_normalize(identifier_value(pat, CARD)).alias("card"),
        F.lower(F.rtrim(F.trim(_first(pat["name"])["family"]))).alias("k_last"),
        F.lower(F.rtrim(F.trim(_first(_first(pat["name"])["given"])))).alias("k_first"),
        F.try_to_date(pat["birthDate"], "yyyy-MM-dd").alias("k_dob"),
    )
    by_card = known.filter(F.col("health_card_number").isNotNull()).groupBy(
        F.col("health_card_number").alias("card")).agg(F.min("patient_id").alias("card_pid"))
    by_name = known.groupBy(
        F.lower(F.rtrim("last_name")).alias("k_last"), F.lower(F.rtrim("first_name")).alias("k_first"),
        F.col("date_of_birth").alias("k_dob")).agg(F.min("patient_id").alias("name_pid"))
    j = o.join(by_card, "card", "left").join(by_name, ["k_last", "k_first", "k_dob"], "left")
    card_hit = (F.length("card") == 10) & F.col("card_pid").isNotNull()
    return j.select(
        "bundle_id",
        F.when(card_hit, "card").when(F.col("name_pid").isNotNull(), "name").otherwise("new").alias("method"),
        F.when(card_hit, F.col("card_pid")).otherwise(F.col("name_pid")).alias("patient_id"),
    )


def _register_practitioners(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential registration inside one component of practitioners linked by a shared number."""
    pdf = pdf.sort_values(["received_at", "bundle_id"])
    entries: list[tuple[int, object, object]] = []  # (creator bundle, billing, licence)
    out = []
    for row in pdf.itertuples(index=False):
        hit = None
        for creator, billing, licence in entries:
            if (row.billing is not None and billing is not None and row.billing == billing) or (
                    row.licence is not None and licence is not None and row.licence == licence):
                hit = creator
                break
        if hit is None:
            entries.append((row.bundle_id, row.billing, row.licence))
            out.append((row.bundle_id, row.bundle_id, True))
        else:
            out.append((row.bundle_id, hit, False))
    return pd.DataFrame(out, columns=["bundle_id", "creator", "created"])


def match_practitioners_of(orders: DataFrame) -> DataFrame:
    """Practitioner numbers across accepted orders, registering unmatched ones in arrival order.

    Matching can only link practitioners that share a billing or licence number,
    so the sequential rule runs per connected component of that sharing graph
    (Arrow-batched pandas per component); numbering is a global rank of creators.
    """
    prac = _first(of_type(F.col("entries"), "Practitioner"))
    p = orders.select("bundle_id", "received_at", identifier_value(prac, BILLING).alias("billing"),
                      identifier_value(prac, LICENCE).alias("licence"))
    links = p.select("bundle_id", F.concat(F.lit("b:"), "billing").alias("k")).unionByName(
        p.select("bundle_id", F.concat(F.lit("l:"), "licence").alias("k"))).filter(F.col("k").isNotNull())
    comp = connected_components(p.select(F.col("bundle_id").alias("id")), links.withColumnRenamed("bundle_id", "id"))
    grouped = p.join(comp.withColumnRenamed("id", "bundle_id"), "bundle_id")
    registered = grouped.groupBy("component").applyInPandas(
        lambda pdf: _register_practitioners(pdf), "bundle_id long, creator long, created boolean")
    creators = registered.filter("created").join(p.select("bundle_id", "received_at"), "bundle_id")
    numbered = number_in_order(creators.select("received_at", "bundle_id"), ["received_at", "bundle_id"], "practitioner_no")
    numbered = numbered.select(F.col("bundle_id").alias("creator"), "practitioner_no")
    return registered.join(numbered, "creator").select("bundle_id", "practitioner_no", "created")


# ---- cancels and merges ----------------------------------------------------------------------

def cancel_items(routed: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply revoke bundles. Returns (per-bundle outcome, newly cancelled items with the cancelling bundle)."""
    cancels = routed.filter(F.col("route") == "cancel").select(
        "bundle_id", "clinic", "received_at",
        F.explode(F.transform(F.col("entries"), lambda r: identifier_value(r, clinic_system(F.col("clinic"),
                                                                                           "service-request"))))
        .alias("sr_id"))
    items = orders.select(F.col("bundle_id").alias("order_bundle_id"), "clinic",
                          F.col("received_at").alias("order_received_at"), F.explode("items").alias("it")).select(
        "order_bundle_id", "clinic", "order_received_at", F.col("it.sr_id").alias("sr_id"))
    named = cancels.join(items, ["clinic", "sr_id"], "left").filter(
        F.col("order_bundle_id").isNull()
        | (F.struct("order_received_at", "order_bundle_id") < F.struct("received_at", "bundle_id")))
    # A name that matches no earlier order keeps a NULL order id; the sort puts real hits first.
    per_name = cancels.join(named.select("bundle_id", "sr_id", "order_bundle_id"), ["bundle_id", "sr_id"], "left")
    found = per_name.groupBy("bundle_id", "sr_id").agg(F.max("order_bundle_id").alias("order_bundle_id"))
    outcome = found.groupBy("bundle_id").agg(F.min(F.col("order_bundle_id").isNotNull()).alias("_all_found"))
    ok = outcome.filter("_all_found").select("bundle_id")
    applied = found.join(ok, "bundle_id").join(cancels.select("bundle_id", "received_at").distinct(), "bundle_id")
    first_cancel = applied.groupBy("order_bundle_id", "sr_id").agg(
        F.min_by("bundle_id", F.struct("received_at", "bundle_id")).alias("bundle_id"))
    newly = first_cancel.groupBy("bundle_id").agg(F.count(F.lit(1)).cast("int").alias("items_cancelled"))
    result = cancels.select("bundle_id").distinct().join(outcome, "bundle_id", "left").join(
        newly, "bundle_id", "left").select(
        "bundle_id", F.when(F.col("_all_found"), "cancelled").otherwise("not_found").alias("outcome"),
        F.coalesce("items_cancelled", F.lit(0)).cast("int").alias("items_cancelled"))
    return result, first_cancel


def merge_requests(routed: DataFrame) -> DataFrame:
    """Merge bundles with their merged and survivor MRNs under the clinic's MRN system."""
    m = routed.filter(F.col("route") == "merge")
    pat = _first(F.col("entries"))
    system = clinic_system(F.col("clinic"), "mrn")
    link = _first(F.filter(F.coalesce(pat["link"], F.array()), lambda l: l["type"] == "replaced-by"))
    survivor = F.when(link["other"]["identifier"]["system"] == system, F.trim(link["other"]["identifier"]["value"]))
    merged = identifier_value(pat, system)
    refused = merged.isNull() | survivor.isNull() | (merged == survivor)
    return m.select("bundle_id", "clinic", "received_at", merged.alias("merged"), survivor.alias("survivor"),
                    F.coalesce(refused, F.lit(True)).alias("refused"))


def follow_merges(orders: DataFrame, merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move orders from merged MRNs to their survivors as if all merges were applied in order of arrival.

    ``orders`` has ``bundle_id``, ``clinic``, ``received_at``, ``mrn`` and ``patient``; ``merges`` is as from
    :func:`merge_requests`. A merge takes everything that reached its MRN since the merge before it, and
    passes it on to the next merge away from the survivor. So merges form a forest, and what each one moves
    is the sum over the branches below it, found by pointer doubling. Returns the outcome of each merge, and
    the MRN that each order ends on.
    """
    at = F.struct("received_at", "bundle_id").alias("at")
    valid = merges.filter("not refused")
    nobody = F.lit(None).cast("string").alias("patient")
    events = (
        orders.select("clinic", "mrn", at, F.lit("order").alias("kind"), "bundle_id", "patient")
        .unionByName(valid.select("clinic", F.col("survivor").alias("mrn"), at, F.lit("in").alias("kind"), "bundle_id", nobody))
        .unionByName(valid.select("clinic", F.col("merged").alias("mrn"), at, F.lit("out").alias("kind"), "bundle_id", nobody))
    )
    later = Window.partitionBy("clinic", "mrn").orderBy(F.desc("at"))
    leaves = F.last(F.when(F.col("kind") == "out", F.col("bundle_id")), ignorenulls=True).over(later)
    arrivals = stored(events.withColumn("next", leaves).filter("kind != 'out'"), "arrivals")

    direct = arrivals.filter("kind = 'order'").groupBy(F.col("next").alias("merge")).agg(
        F.count("*").alias("n"), F.min("patient").alias("low"), F.max("patient").alias("high"))
    branches = arrivals.filter("kind = 'in'").select(F.col("bundle_id").alias("merge"), "next", F.col("bundle_id").alias("last"))
    branches = stored(branches.join(direct, "merge", "left").fillna(0, ["n"]), "merges")
    while not branches.filter("next is not null").isEmpty():
        below = branches.filter("next is not null").groupBy(F.col("next").alias("merge")).agg(
            F.sum("n").alias("n2"), F.min("low").alias("low2"), F.max("high").alias("high2"))
        onward = branches.select(F.col("merge").alias("next"), F.col("next").alias("next2"), F.col("last").alias("last2"))
        branches = stored(branches.join(below, "merge", "left").join(onward, "next", "left").select(
            "merge", F.col("next2").alias("next"), F.coalesce("last2", "last").alias("last"), (F.col("n") + F.coalesce("n2", F.lit(0))).alias("n"),
            F.least("low", "low2").alias("low"), F.greatest("high", "high2").alias("high")), "merges")

    # Everyone on the survivor's MRN right after the merge: what arrived there since it was last emptied.
    moved = arrivals.join(branches.select(F.col("merge").alias("bundle_id"), F.lit("in").alias("kind"), "n", "low", "high"), ["bundle_id", "kind"], "left")
    there = Window.partitionBy("clinic", "mrn", "next").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    people = (F.min(F.coalesce("patient", "low")).over(there) != F.max(F.coalesce("patient", "high")).over(there)).alias("several")
    moved = moved.select("bundle_id", "kind", "n", people).filter("kind = 'in' and n > 0").drop("kind")
    outcome = F.when(F.col("refused"), "refused").when(F.col("n").isNull(), "no_orders").otherwise("moved")
    outcomes = merges.select("bundle_id", "refused").join(moved, "bundle_id", "left").select(
        "bundle_id", outcome.alias("outcome"), F.coalesce("n", F.lit(0)).cast("int").alias("moved"), F.col("several").alias("possible_duplicate"))

    ends = branches.select(F.col("merge").alias("next"), "last").join(
        valid.select(F.col("bundle_id").alias("last"), F.col("survivor")), "last").drop("last")
    final = arrivals.filter("kind = 'order'").join(ends, "next", "left").select("bundle_id", F.coalesce("survivor", "mrn").alias("mrn"))
    return outcomes, final


def merge_mrns(routed: DataFrame, orders: DataFrame, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply merges. Returns (per merge bundle outcome, final MRN per order bundle)."""
    merges = merge_requests(routed)
    pat = _first(of_type(F.col("entries"), "Patient"))
    order_mrn = orders.select("bundle_id", "clinic", "received_at",
                              identifier_value(pat, clinic_system(F.col("clinic"), "mrn")).alias("mrn"))
    # Only orders whose MRN is part of a merge can move or meet others.
    named = merges.filter("not refused").select("clinic", F.explode(F.array("merged", "survivor")).alias("mrn")).distinct()
    owner = F.coalesce(F.concat(F.lit("p"), F.col("patient_id").cast("string")), F.concat(F.lit("new"), F.col("bundle_id").cast("string")))
    involved = order_mrn.join(named, ["clinic", "mrn"], "left_semi").join(patients, "bundle_id", "left").select(
        "bundle_id", "clinic", "received_at", "mrn", owner.alias("patient"))
    outcomes, moved = follow_merges(involved, merges)
    final = order_mrn.join(moved.withColumnRenamed("mrn", "new_mrn"), "bundle_id", "left").select(
        "bundle_id", F.coalesce("new_mrn", "mrn").alias("mrn"))
    return outcomes, final


def merge_chains(routed: DataFrame) -> DataFrame:
    """Each merged MRN -> its final surviving MRN through chains of merges (NULL on a cycle)."""
    m = merge_requests(routed).filter(~F.col("refused"))
    latest = m.groupBy("clinic", "merged").agg(F.max_by("survivor", _arrival()).alias("survivor"))
    return resolve_chains(latest, ["clinic"], "merged", "survivor").select(
        "clinic", F.col("merged").alias("merged_mrn"), "final_mrn", "hops")


def bundle_links(routed: DataFrame) -> DataFrame:
    """What each bundle shares with others of its clinic: ``key``, and whether it ``decides`` about them.

    Bundles of the same requisition decide which one is accepted, cancels decide about the requests
    they name, and merges about all orders of their two record numbers. Two orders of one patient
    only share a number and leave each other alone.
    """
    clinic, e = F.col("clinic"), F.col("entries")
    mrn = identifier_value(_first(of_type(e, "Patient")), clinic_system(clinic, "mrn"))
    asked = F.transform(of_type(e, "ServiceRequest"), lambda r: _first(r["identifier"])["value"])
    named = F.transform(e, lambda r: identifier_value(r, clinic_system(clinic, "service-request")))

    def keys(kind: str, values: Column, decides: bool) -> Column:
        return F.transform(values, lambda v: F.struct(F.concat(F.lit(kind), v).alias("key"), F.lit(decides).alias("decides")))

    of_order = F.concat(keys("requisition:", F.array("requisition"), True), keys("request:", asked, False), keys("mrn:", F.array(mrn), False))
    orders = routed.filter("route = 'order'").select("bundle_id", "clinic", F.explode(of_order).alias("k"))
    cancels = routed.filter("route = 'cancel'").select("bundle_id", "clinic", F.explode(keys("request:", named, True)).alias("k"))
    merges = merge_requests(routed).filter("not refused").select(
        "bundle_id", "clinic", F.explode(keys("mrn:", F.array("merged", "survivor"), True)).alias("k"))
    return orders.unionByName(cancels).unionByName(merges).select("bundle_id", "clinic", "k.*").filter("key is not null").distinct()


# ---- the intake job ----------------------------------------------------------------------------

class Intake:
    """All frames of one batch intake over a set of bundles."""

    def __init__(self, bundles: DataFrame, tests: DataFrame, versions: DataFrame):
        # Each stage is written to the shared folder: bodies are parsed once, and later stages
        # read only the columns they use.
        self.routed = stored(route(parsed_bundles(bundles)), "routed")
        self.srs = service_requests(self.routed)
        self.resolved = stored(resolve_codes(self.srs, tests), "resolved")
        self.labels = bundle_labels(self.routed)
        self.candidates = stored(accepted_orders(self.routed, self.resolved), "candidates")
        self.orders = stored(assemble(self.candidates, self.resolved, self.labels), "orders")
        self.patients = stored(match_patients_of(self.orders, versions), "patients")
        self.cancel_outcomes, self.cancelled = cancel_items(self.routed, self.orders)
        self.merge_outcomes, self.mrns = merge_mrns(self.routed, self.orders, self.patients)

    def order_rows(self) -> DataFrame:
        cancelled = self.cancelled.groupBy(F.col("order_bundle_id").alias("bundle_id")).agg(
            F.count(F.lit(1)).cast("int").alias("items_cancelled"))
        o = self.orders.join(cancelled, "bundle_id", "left").join(self.mrns, "bundle_id", "left").join(
            self.patients.select("bundle_id", F.col("method").alias("patient_method")), "bundle_id", "left")
        items = F.size("items").cast("int")
        n_cancel = F.coalesce("items_cancelled", F.lit(0)).cast("int")
        return o.select(
            "clinic", "requisition", "bundle_id", "priority", "label",
            F.when((items > 0) & (n_cancel >= items), "Cancelled").otherwise("Waiting").alias("status"),
            "mrn", "patient_method", items.alias("items"), n_cancel.alias("items_cancelled"),
        )

    def refused(self) -> DataFrame:
        """Bundles kept for review with the reason they were not applied."""
        acc = self.candidates.select("bundle_id", "accepted")
        return self.routed.join(acc, "bundle_id", "left").filter(
            (F.col("route") == "refuse") | ((F.col("route") == "order") & F.col("accepted").isNull())).select(
            "bundle_id", "clinic", "received_at",
            F.when(F.col("parse_status") != "ok", F.col("parse_status"))
            .when(F.col("route") == "refuse", "unsupported_shape").otherwise("not_acceptable").alias("reason"))


def _intake(spark: SparkSession, base_dir: str) -> Intake:
    t = _tables(spark, base_dir)
    return Intake(t.order_bundles, t.lab_tests, t.patient_versions)


def parse_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return parsed_bundles(t.order_bundles).select("bundle_id", "clinic", "parse_status", "requisition", "patients",
                                                  "practitioners", "requests")


def route_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return route(parsed_bundles(t.order_bundles)).select("bundle_id", "route")


def resolve_order_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _intake(spark, base_dir).resolved


def confidentiality_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return _intake(spark, base_dir).labels


def dedupe_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _intake(spark, base_dir).candidates.select("bundle_id", "clinic", "requisition", "accepted",
                                                      "first_bundle_id")


def assemble_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _intake(spark, base_dir).orders.select("bundle_id", "clinic", "requisition", "priority", "notes", "label",
                                                  "items")


def match_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return _intake(spark, base_dir).patients


def match_practitioners(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_practitioners_of(_intake(spark, base_dir).orders)


def cancel_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _intake(spark, base_dir).cancel_outcomes


def merge_mrn(spark: SparkSession, base_dir: str) -> DataFrame:
    return _intake(spark, base_dir).merge_outcomes


def mrn_merge_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    # Filters on what was parsed would else parse each body several times.
    return merge_chains(stored(route(parsed_bundles(t.order_bundles)), "routed"))


def order_bundle_batch_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    return _intake(spark, base_dir).order_rows()


def waiting_orders_of(intake: Intake, tests: DataFrame) -> DataFrame:
    rows = intake.order_rows().filter(F.col("status") == "Waiting")
    cancelled = intake.cancelled.select(F.col("order_bundle_id").alias("bundle_id"), "sr_id").withColumn(
        "_c", F.lit(True))
    names = bounded_broadcast(tests.select("test_id", "name_en"), tests)
    live = intake.orders.select("bundle_id", "received_at", F.posexplode("items").alias("p", "it")).select(
        "bundle_id", "received_at", "p", F.col("it.test_id").alias("test_id"), F.col("it.sr_id").alias("sr_id")).join(
        cancelled, ["bundle_id", "sr_id"], "left").filter(F.col("_c").isNull()).join(names, "test_id", "left")
    tests_per = live.groupBy("bundle_id").agg(F.sort_array(F.collect_list(F.struct("p", "name_en"))).alias("_t"))
    recv = intake.orders.select("bundle_id", "received_at")
    j = rows.join(recv, "bundle_id").join(tests_per, "bundle_id", "left")
    order = [F.when(F.col("priority") == "Stat", 0).otherwise(1), F.col("received_at"), F.col("bundle_id")]
    return number_in_order(j, order, "rank").select(
        "rank", "clinic", "requisition", "priority",
        "received_at", "label", F.coalesce(F.col("_t.name_en"), F.array().cast("array<string>")).alias("tests"),
        "bundle_id", "mrn")


def waiting_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return waiting_orders_of(Intake(t.order_bundles, t.lab_tests, t.patient_versions), t.lab_tests).select(
        "rank", "clinic", "requisition", "priority", "received_at", "label", "tests")


def mask_restricted_of(waiting: DataFrame, orders: DataFrame, log: DataFrame, user_id: int, at: dt.datetime,
                       min_reason: int = 10) -> DataFrame:
    from labwise.plans.governance import override_reason

    at_ts = utc_instant(at)
    opened = log.filter(
        (F.col("action") == "RestrictedOverride") & (F.col("user_id") == user_id)
        & F.coalesce(F.length(override_reason(F.col("details"))) >= min_reason, F.lit(False))
        & (F.col("occurred_at") >= at_ts - F.expr("INTERVAL 1 HOUR")) & (F.col("occurred_at") <= at_ts)
    ).select(F.col("entity_id")).distinct().withColumn("_open", F.lit(True))
    pat = _first(of_type(F.col("entries"), "Patient"))
    names = orders.select("bundle_id", F.concat_ws(", ", _first(pat["name"])["family"],
                                                   _first(_first(pat["name"])["given"])).alias("patient_name"))
    j = waiting.join(names, "bundle_id", "left").withColumn(
        "entity_id", F.concat_ws("/", "clinic", "requisition")).join(opened, "entity_id", "left")
    visible = F.col("label").isNull() | F.col("_open").isNotNull()
    return j.select(
        "clinic", "requisition", "priority", "label",
        F.when(visible, F.col("patient_name")).otherwise("Restricted").alias("patient_name"),
        F.when(visible, F.col("mrn")).otherwise("").alias("mrn"),
        F.when(visible, F.col("tests")).otherwise(F.array().cast("array<string>")).alias("tests"),
    )


def mask_restricted(spark: SparkSession, base_dir: str, user_id: int = 1,
                    at: dt.datetime = dt.datetime(2026, 10, 31)) -> DataFrame:
    t = _tables(spark, base_dir)
    intake = Intake(t.order_bundles, t.lab_tests, t.patient_versions)
    waiting = waiting_orders_of(intake, t.lab_tests)
    return mask_restricted_of(waiting, intake.orders, t.access_log, user_id, at)


def _nfc_series(s: pd.Series) -> pd.Series:
    """Unicode composed form (NFC); Spark has no built-in normalizer, so this runs Arrow-batched."""
    import unicodedata

    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def duplicate_patient_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients linked by a shared valid card or the same normalized name and birth date, transitively."""
    from labwise.functions.identity import hcn_valid

    t = _tables(spark, base_dir)
    v = t.patient_versions
    card = hcn_normalize("health_card_number")

    nfc = F.pandas_udf(_nfc_series, "string")

    def norm(c: str) -> Column:
        return F.lower(F.trim(nfc(F.col(c))))

    by_card = v.filter(hcn_valid(card)).select(F.col("patient_id").alias("id"), F.concat(F.lit("c:"), card).alias("k"))
    by_name = v.select(F.col("patient_id").alias("id"), F.concat_ws(
        "|", F.lit("n"), norm("last_name"), norm("first_name"), F.col("date_of_birth").cast("string")).alias("k"))
    links = by_card.unionByName(by_name).distinct()
    comp = connected_components(v.select(F.col("patient_id").alias("id")).distinct(), links)
    sized = comp.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("component")).cast("int"))
    return sized.filter(F.col("size") >= 2).select(F.col("id").alias("patient_id"),
                                                   F.col("component").alias("cluster_id"), "size")


def patient_search_of(queries: DataFrame, versions: DataFrame, top: int = 20, prefix_len: int = 3) -> DataFrame:
    """Reception search for a batch of query strings (columns: query_id, q); top ``top`` per query.

    Card and MRN lookups are equi-joins. Name-prefix lookups join on the first
    ``prefix_len`` lower-case letters of the last name (patients carry every
    prefix up to that length), so candidates share a prefix instead of forming
    all query x patient pairs. Hits come in order of name and id, so of patients with
    the same name only the first ``top`` can be among them, and a text that many ask
    for is looked up once.
    """
    known = latest_versions(versions).filter(F.col("is_active")).select(
        "patient_id", "last_name", "first_name", "mrn", "health_card_number")
    asked = queries.withColumn("qt", F.trim("q")).filter(F.length("qt") >= 2)
    q = asked.select("qt").distinct()
    digits = hcn_normalize(F.col("qt"))
    kind = F.when(digits.rlike("^[0-9]{10}$"), "card").when(F.upper(F.col("qt")).startswith("LF"), "mrn").otherwise(
        "name")
    q = q.withColumn("kind", kind)
    parts = F.split(F.col("qt"), "[, ]", 2)
    q = q.withColumn("q_last", F.lower(F.trim(F.try_element_at(parts, F.lit(1))))).withColumn(
        "q_first", F.lower(F.trim(F.try_element_at(parts, F.lit(2)))))
    q = q.withColumn("q_first", F.when(F.col("q_first") != "", F.col("q_first")))
    card_hits = q.filter(F.col("kind") == "card").join(
        known.withColumn("qt_card", F.col("health_card_number")), F.col("qt_card") == hcn_normalize(F.col("qt")))
    mrn_hits = q.filter(F.col("kind") == "mrn").join(known, known["mrn"] == F.upper(q["qt"]))
    lname = F.lower(F.col("last_name"))
    namesakes = Window.partitionBy("last_name", "first_name").orderBy("patient_id")
    first = known.withColumn("_n", F.row_number().over(namesakes)).filter(F.col("_n") <= top).drop("_n")
    prefixed = first.select("*", F.explode(F.array(*[F.left(lname, F.lit(i)) for i in range(1, prefix_len + 1)]))
                            .alias("pk")).distinct()
    qn = q.filter((F.col("kind") == "name") & (F.col("q_last") != "")).withColumn(
        "pk", F.left("q_last", F.lit(prefix_len)))
    name_hits = qn.join(prefixed, "pk").filter(
        lname.startswith(F.col("q_last"))
        & (F.col("q_first").isNull() | F.lower(F.col("first_name")).startswith(F.coalesce(F.col("q_first"),
                                                                                         F.lit("")))))
    cols = ["qt", "patient_id", "last_name", "first_name"]
    hits = card_hits.select(*cols).unionByName(mrn_hits.select(*cols)).unionByName(name_hits.select(*cols))
    w = Window.partitionBy("qt").orderBy("last_name", "first_name", "patient_id")
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return asked.select("query_id", "qt").join(ranked, "qt").select("query_id", "rank", "patient_id")
