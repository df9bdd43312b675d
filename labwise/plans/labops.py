"""Lab operations over requisition items: results, ranges and flags, release, worklist, pricing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labwise.functions.calendar import local_date, utc_date, utc_instant
from labwise.functions.flags import abnormal_flag, format_3dp, range_text
from labwise.functions.identity import accession_no, invoice_reference, record_no
from labwise.operators.joins import bounded_broadcast
from labwise.operators.neighbours import closest, in_ranges
from labwise.session import configure
from labwise.sources.tables import Tables


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, base_dir)


def catalog(t: Tables) -> DataFrame:
    return bounded_broadcast(t.lab_tests)


# ---- shared building blocks ------------------------------------------------------------------

def result_entries(items: DataFrame) -> DataFrame:
    """Every saved result entry with its item and position in the list."""
    return items.select(
        "item_id", "requisition_id", "patient_id", F.col("test_id").alias("item_test_id"), "created_at",
        "pregnancy_week", F.posexplode("results").alias("pos", "r"),
    ).select("*", "r.*").drop("r")


def latest_entries(items: DataFrame) -> DataFrame:
    """Each result_id's entry with the latest resulted_at (ties: later in the list), by aggregate."""
    e = result_entries(items)
    cols = [c for c in e.columns if c != "result_id"]
    return e.groupBy("result_id").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("resulted_at"), F.col("pos"))).alias("e")
    ).select("result_id", "e.*")


def patient_at(requisitions: DataFrame, versions: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Attach the patient version valid at ``ts_col``: the latest not after it, else the earliest version.

    ``requisitions`` needs ``requisition_id``, ``patient_id`` and ``ts_col``.
    """
    v = versions.filter("patient_id is not null and version_at is not null").dropDuplicates(["patient_id", "version_at"])
    version = F.struct(*[c for c in v.columns if c != "patient_id"])
    events = v.select("patient_id", F.col("version_at").alias("at"), F.lit(None).cast("long").alias("requisition_id"),
                      version.alias("version")).unionByName(
        requisitions.select("patient_id", F.col(ts_col).alias("at"), "requisition_id"), allowMissingColumns=True)
    # A version sorts before the requests of its own instant, as they have an id.
    order = ["patient_id", "at", "requisition_id"]
    known = F.when(F.col("version").isNotNull(), F.struct("patient_id", "version"))
    found = closest(in_ranges(events, order, "patient-versions"), order, known, "before")
    requests = found.filter("requisition_id is not null")
    early = requests.filter("not coalesce(before.patient_id = patient_id, false)")
    first = v.join(early.select("patient_id").distinct(), "patient_id", "left_semi").groupBy("patient_id").agg(
        F.min_by(version, "version_at").alias("first"))
    at = requests.filter("before.patient_id = patient_id").select("requisition_id", F.col("before.version").alias("pv"))
    return at.unionByName(early.join(first, "patient_id", "left").select("requisition_id", F.col("first").alias("pv")))


def requisitions(items: DataFrame) -> DataFrame:
    """One row per requisition (header columns are the same on all its items)."""
    return items.groupBy("requisition_id").agg(
        F.first("requisition_no").alias("requisition_no"), F.first("patient_id").alias("patient_id"),
        F.first("priority").alias("priority"), F.first("requisition_status").alias("requisition_status"),
        F.min("created_at").alias("created_at"), F.count(F.lit(1)).cast("int").alias("items"),
    )


def completed_years(dob, at):
    """Completed years from ``dob`` to ``at``; a 29 February birthday completes on 28 February."""
    at_date = F.to_date(at)
    years = F.year(at_date) - F.year(dob)
    return (years - F.when(F.add_months(dob, years * 12) > at_date, 1).otherwise(0)).cast("int")


def expand_items(items: DataFrame, tests: DataFrame) -> DataFrame:
    """Each item -> its analytes: panel members in print order, else the item's own test."""
    members = tests.select(F.col("test_id"), "panel_members")
    joined = items.join(members, "test_id", "left")
    analytes = F.when(F.size(F.coalesce("panel_members", F.array())) > 0, F.col("panel_members")).otherwise(
        F.array(F.col("test_id")))
    return joined.select("item_id", "requisition_id", "test_id", "item_status", "results",
                         F.posexplode(analytes).alias("pos0", "analyte_test_id")).select(
        "item_id", "requisition_id", "test_id", "item_status", "results", "analyte_test_id",
        (F.col("pos0") + 1).cast("int").alias("position"))


# ---- jobs --------------------------------------------------------------------------------

def result_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    items = t.requisition_items
    latest = latest_entries(items)
    pv = patient_at(requisitions(items), t.patient_versions)
    tests = catalog(t)
    ordered = tests.select(F.col("test_id").alias("item_test_id"), F.col("name_en").alias("ordered_test"),
                           F.col("panel_members").alias("_members"))
    analyte = tests.select("test_id", F.col("name_en").alias("test_name"), "loinc_code", "department")
    return (
        latest.join(analyte, "test_id", "inner")
        .join(ordered, "item_test_id", "left")
        .join(pv, "requisition_id", "left")
        .select(
            "requisition_id", "patient_id", F.col("pv.sex").alias("sex"),
            completed_years(F.col("pv.date_of_birth"), F.col("created_at")).alias("age_years"),
            "ordered_test", "test_id", "test_name", "loinc_code", "department", "result_id", "value_numeric",
            "value_text", "unit_code", "status", "resulted_at",
            F.coalesce(F.array_position(F.col("_members"), F.col("test_id")), F.lit(0)).cast("int").alias("sort_order"),
        )
    )


def range_inputs(t: Tables) -> DataFrame:
    items = t.requisition_items
    latest = latest_entries(items).filter(F.col("value_numeric").isNotNull())
    pv = patient_at(requisitions(items), t.patient_versions)
    on_date = utc_date(F.col("resulted_at"))
    return latest.join(pv, "requisition_id", "left").select(
        "result_id", "test_id", "value_numeric", F.col("pv.sex").alias("sex"),
        F.datediff(on_date, F.col("pv.date_of_birth")).alias("age_days"), "pregnancy_week",
        on_date.alias("on_date"),
    )


def reference_range_for(inputs: DataFrame, ranges: DataFrame, mode: str = "report") -> DataFrame:
    """Best range per input row: a range join on the test plus a top-1 by specificity.

    ``mode="report"``: pregnancy-specific first, exact sex before U, narrowest age
    band, smallest id; effective_to is exclusive. ``mode="entry"`` (the result
    entry screen) ignores pregnancy and band width and treats effective_to as inclusive.
    The catalog of ranges is small and broadcast; each input sees only its test's ranges.
    """
    r = ranges.select(
        F.col("range_id"), F.col("test_id"), F.col("sex").alias("r_sex"), "age_from_days", "age_to_days",
        "pregnancy_week_from", "pregnancy_week_to", "effective_from", "effective_to",
    )
    pregnancy_range = F.col("pregnancy_week_from").isNotNull() | F.col("pregnancy_week_to").isNotNull()
    if mode == "report":
        preg_ok = (~pregnancy_range) | (
            F.col("pregnancy_week").isNotNull()
            & (F.col("pregnancy_week") >= F.coalesce("pregnancy_week_from", F.col("pregnancy_week")))
            & (F.col("pregnancy_week") <= F.coalesce("pregnancy_week_to", F.col("pregnancy_week"))))
        eff_ok = (F.col("effective_from") <= F.col("on_date")) & (
            F.col("effective_to").isNull() | (F.col("on_date") < F.col("effective_to")))
        rank = F.struct(
            F.when(pregnancy_range, 0).otherwise(1),
            F.when(F.col("r_sex") == F.col("sex"), 0).otherwise(1),
            (F.col("age_to_days") - F.col("age_from_days")),
            F.col("range_id"),
        )
    else:
        preg_ok = F.lit(True)
        eff_ok = (F.col("effective_from") <= F.col("on_date")) & (
            F.col("effective_to").isNull() | (F.col("on_date") <= F.col("effective_to")))
        rank = F.struct(F.when(F.col("r_sex") == F.col("sex"), 0).otherwise(1), F.col("range_id"))
    cand = inputs.join(bounded_broadcast(r), "test_id", "inner").filter(
        ((F.col("r_sex") == F.col("sex")) | (F.col("r_sex") == "U"))
        & (F.col("age_days") >= F.col("age_from_days")) & (F.col("age_days") <= F.col("age_to_days"))
        & preg_ok & eff_ok
    )
    best = cand.groupBy("result_id").agg(F.min_by("range_id", rank).alias("range_id"))
    return inputs.select("result_id").join(best, "result_id", "left")


def reference_range_match(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reference_range_for(range_inputs(t), t.reference_ranges)


def flag_results_of(inputs: DataFrame, matched: DataFrame, ranges: DataFrame, mode: str = "report") -> DataFrame:
    r = bounded_broadcast(ranges.select("range_id", "low", "high", "critical_low", "critical_high", "display_text"))
    j = inputs.join(matched, "result_id").join(r, "range_id", "left")
    flag = abnormal_flag(F.col("value_numeric"), F.col("low"), F.col("high"), F.col("critical_low"),
                         F.col("critical_high"), has_range=F.col("range_id").isNotNull(), mode=mode)
    return j.select(
        "result_id", "range_id", F.col("low").alias("ref_low"), F.col("high").alias("ref_high"),
        F.when(F.col("range_id").isNotNull(), range_text(F.col("display_text"), F.col("low"), F.col("high")))
        .alias("ref_text"),
        flag.alias("flag"), F.coalesce(flag.isin("LL", "HH"), F.lit(False)).alias("is_critical"),
    )


def flagged_results(t: Tables) -> DataFrame:
    """The flag, range and range text of every numeric result."""
    inputs = range_inputs(t)
    return flag_results_of(inputs, reference_range_for(inputs, t.reference_ranges), t.reference_ranges)


def flag_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return flagged_results(_tables(spark, base_dir))


def expand_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return expand_items(t.requisition_items, catalog(t)).select(
        "item_id", "requisition_id", "analyte_test_id", "position", "item_status")


def item_status_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    items = t.requisition_items
    analytes = expand_items(items, catalog(t)).groupBy("item_id").agg(
        F.count(F.lit(1)).cast("int").alias("analyte_count"))
    live = items.filter(F.col("item_status") != "Cancelled").select(
        "item_id", "requisition_id", "item_status",
        F.size(F.array_distinct(F.col("results.result_id"))).cast("int").alias("result_count"))
    in_progress = items.groupBy("requisition_id").agg(
        F.max(F.size(F.coalesce("results", F.array())) > 0).alias("requisition_in_progress"))
    j = live.join(analytes, "item_id", "left").join(in_progress, "requisition_id", "left")
    derived = (
        F.when(F.col("result_count") == 0,
               F.when(F.col("item_status").isin("Ordered", "Collected"), F.col("item_status")).otherwise("InProgress"))
        .when(F.col("result_count") >= F.col("analyte_count"), "Resulted")
        .otherwise("InProgress")
    )
    return j.select("item_id", "result_count", "analyte_count", derived.alias("derived_status"),
                    "requisition_in_progress")


def missing_analytes_of(items: DataFrame, tests: DataFrame) -> DataFrame:
    a = expand_items(items.filter(F.col("item_status") != "Cancelled"), tests)
    missing = a.filter(~F.coalesce(F.array_contains(F.col("results.test_id"), F.col("analyte_test_id")), F.lit(False)))
    named = missing.join(tests.select(F.col("test_id").alias("analyte_test_id"), "name_en"), "analyte_test_id", "left")
    per_req = named.groupBy("requisition_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "position",
                                             F.coalesce("name_en", F.col("analyte_test_id").cast("string"))
                                             .alias("name")))).alias("_m"))
    return per_req.select("requisition_id", F.size("_m").cast("int").alias("missing_count"),
                          F.col("_m.name").alias("missing"))


def missing_analytes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return missing_analytes_of(t.requisition_items, catalog(t))


def release_reports_of(items: DataFrame, tests: DataFrame) -> DataFrame:
    latest = latest_entries(items)
    status = latest.groupBy("requisition_id").agg(
        F.count(F.when(F.col("status") == "Preliminary", 1)).cast("int").alias("released"),
        F.max(F.col("status").isin("Final", "Corrected")).alias("_has_final"),
    )
    blocked = missing_analytes_of(items, tests).select("requisition_id")
    ready = status.filter(F.col("released") > 0).join(blocked, "requisition_id", "left_anti")
    version = F.when(F.col("_has_final"), 2).otherwise(1).cast("int")
    return ready.select(
        "requisition_id", version.alias("version"),
        F.when(version == 1, "Final").otherwise("Amended").alias("report_status"),
        "released",
        F.when(version == 1, "Final").otherwise("Corrected").alias("result_status"),
    )


def release_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return release_reports_of(t.requisition_items, catalog(t))


def worklist(spark: SparkSession, base_dir: str, today: dt.date = dt.date(2026, 10, 31), limit: int = 100) -> DataFrame:
    """Top open requisitions, Stat first, oldest first (a top-k: Spark keeps k rows per task, then merges)."""
    t = _tables(spark, base_dir)
    items = t.requisition_items
    recent = items.select("requisition_id", F.explode("results.resulted_at").alias("ts")).filter(
        utc_date(F.col("ts")) >= F.lit(today.isoformat()).cast("date")).select("requisition_id").distinct()
    reqs = requisitions(items).join(recent.withColumn("_recent", F.lit(True)), "requisition_id", "left")
    open_reqs = reqs.filter((F.col("requisition_status") != "Cancelled") & (
        (F.col("requisition_status") != "Final") | F.col("_recent").isNotNull()))
    order = [F.when(F.col("priority") == "Stat", 0).otherwise(1), F.col("created_at"), F.col("requisition_id")]
    top = open_reqs.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)  # over at most `limit` rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "requisition_id", "priority", "created_at",
                      "items")


def result_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    items = t.requisition_items
    tests = catalog(t)
    names = tests.select("test_id", "name_en")
    latest = latest_entries(items).select(
        "item_id", F.col("test_id").alias("analyte_test_id"),
        F.when(F.col("value_numeric").isNotNull(), format_3dp(F.col("value_numeric"))).otherwise(F.col("value_text"))
        .alias("value"), "unit_code", "resulted_at", "pos")
    latest_per_analyte = latest.groupBy("item_id", "analyte_test_id").agg(
        F.max_by(F.struct("value", "unit_code"), F.struct("resulted_at", "pos")).alias("v"))
    a = expand_items(items, tests).join(latest_per_analyte, ["item_id", "analyte_test_id"], "left").join(
        names.select(F.col("test_id").alias("analyte_test_id"), F.col("name_en").alias("a_name")),
        "analyte_test_id", "left")
    per_item = a.groupBy("item_id", "requisition_id", "test_id", "item_status").agg(
        F.sort_array(F.collect_list(F.struct("position", F.struct(
            F.col("a_name").alias("test_name"), F.col("v.value").alias("value"),
            F.col("v.unit_code").alias("unit_code")).alias("a")))).alias("_a"))
    per_item = per_item.join(names.withColumnRenamed("name_en", "item_name"), "test_id", "left")
    patients = items.select("requisition_id", "patient_id").dropDuplicates(["requisition_id"])
    sheet = per_item.groupBy("requisition_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "item_id", F.col("item_name").alias("test_name"), F.col("item_status").alias("status"),
            F.col("_a.a").alias("analytes")))).alias("items"))
    return sheet.join(patients, "requisition_id").select("requisition_id", "patient_id", "items")


def priced_items(t: Tables) -> DataFrame:
    items = t.requisition_items
    pv = patient_at(requisitions(items), t.patient_versions)
    tests = catalog(t).select("test_id", "is_ohip_insured", "uninsured_price", "ohip_fee")
    j = items.join(pv, "requisition_id", "left").join(tests, "test_id", "left")
    has_plan = F.col("pv.health_card_number").isNotNull()
    insured = has_plan & F.coalesce(F.col("is_ohip_insured"), F.lit(False))
    return j.select(
        "item_id", "requisition_id", "requisition_no", "patient_id", "test_id", "item_status", "requisition_status",
        "created_at", insured.alias("insured"),
        F.when(~insured, F.col("uninsured_price")).cast("decimal(10,2)").alias("price"),
        F.when(has_plan, "OHIP").otherwise("Patient").alias("payer_type"), "ohip_fee",
    )


def price_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return priced_items(_tables(spark, base_dir)).select("item_id", "requisition_id", "insured", "price",
                                                        "payer_type")


def invoice_totals_of(priced: DataFrame) -> DataFrame:
    sums = priced.groupBy("requisition_id", "patient_id").agg(
        F.sum(F.coalesce("price", F.lit(0))).cast("decimal(12,2)").alias("subtotal"))
    return sums.filter(F.col("subtotal") > 0).select(
        "requisition_id", "patient_id", "subtotal", F.lit(0).cast("decimal(12,2)").alias("tax"),
        (F.col("subtotal") + F.lit(0)).cast("decimal(12,2)").alias("total"), F.lit("Open").alias("status"))


def invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_totals_of(priced_items(_tables(spark, base_dir)))


def tubes_to_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    tests = catalog(t).select("test_id", "specimen_type", "panel_members")
    items = t.requisition_items.select("requisition_id", "test_id")
    own = items.join(tests, "test_id", "left")
    members = own.select("requisition_id", F.explode("panel_members").alias("test_id")).join(
        tests.select("test_id", "specimen_type"), "test_id", "left")
    types = own.select("requisition_id", "specimen_type").unionByName(members.select("requisition_id",
                                                                                     "specimen_type"))
    return types.groupBy("requisition_id").agg(
        F.array_sort(F.collect_set("specimen_type")).alias("specimen_types"))


def test_catalog_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    tests = t.lab_tests
    names = tests.select(F.col("test_id").alias("m_id"), F.col("name_en").alias("m_name"))
    active = tests.filter(F.col("is_active") & F.col("is_orderable"))
    members = active.select("test_id", F.posexplode("panel_members").alias("p", "m_id")).join(names, "m_id").groupBy(
        "test_id").agg(F.sort_array(F.collect_list(F.struct("p", "m_name"))).alias("_m"))
    j = active.join(members, "test_id", "left")
    w = Window.orderBy("department_sort", "name_en", "test_id")  # the catalog is a few hundred rows
    return j.select(
        F.row_number().over(w).cast("int").alias("rank"), "test_id", "code", "name_en", "department",
        (F.col("result_type") == "Panel").alias("is_panel"),
        F.coalesce(F.col("_m.m_name"), F.array().cast("array<string>")).alias("member_names"),
        "is_ohip_insured", "uninsured_price", "fasting_required", "applicable_sex", "specimen_type",
    )


def panel_member_conflicts_of(items: DataFrame, tests: DataFrame) -> DataFrame:
    panels = items.select("requisition_id", F.col("test_id").alias("panel_test_id")).distinct().join(
        tests.select(F.col("test_id").alias("panel_test_id"), "panel_members",
                     F.col("name_en").alias("panel_name")), "panel_test_id").select(
        "requisition_id", "panel_test_id", "panel_name", F.explode("panel_members").alias("member_test_id"))
    ordered = items.select("requisition_id", F.col("test_id").alias("member_test_id")).distinct()
    names = tests.select(F.col("test_id").alias("member_test_id"), F.col("name_en").alias("member_name"))
    return panels.join(ordered, ["requisition_id", "member_test_id"]).join(names, "member_test_id", "left").select(
        "requisition_id", "panel_test_id", "member_test_id",
        F.concat(F.coalesce("member_name", F.lit("")), F.lit(" is already part of "),
                 F.coalesce("panel_name", F.lit("")), F.lit(".")).alias("message"))


def panel_member_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return panel_member_conflicts_of(t.requisition_items, catalog(t))


def insured_documents(spark: SparkSession, base_dir: str, tz: str = "America/Toronto") -> DataFrame:
    t = _tables(spark, base_dir)
    p = priced_items(t).filter(F.col("insured") & (F.col("item_status") != "Cancelled")
                               & (F.col("requisition_status") == "Final") & F.col("ohip_fee").isNotNull())
    sums = p.groupBy("requisition_id").agg(
        F.sum("ohip_fee").cast("decimal(12,2)").alias("amount"), F.first("requisition_no").alias("reference"),
        F.min("created_at").alias("created_at"))
    return sums.filter(F.col("amount") > 0).select(
        F.concat(F.lit("requisition:"), F.col("requisition_id").cast("string"), F.lit(":ohip")).alias("external_id"),
        F.lit("Invoice").alias("doc_type"), F.lit("OHIP").alias("party"), "reference",
        F.lit("Lab.OHIP").alias("account"), "amount", F.lit("EXEMPT").alias("tax_code"),
        local_date(F.col("created_at"), tz).alias("doc_date"))


def result_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patient's numeric results of a test and unit in time order, with the change from the one before.

    Only the latest entry of a result counts, and none that was cancelled.
    """
    dated = F.filter("results", lambda r: r["result_id"].isNotNull() & r["test_id"].isNotNull() & r["resulted_at"].isNotNull())
    latest = latest_entries(_tables(spark, base_dir).requisition_items.withColumn("results", dated)).filter(
        "value_numeric is not null and status is distinct from 'Cancelled'")
    series = Window.partitionBy("patient_id", "test_id", "unit_code").orderBy("resulted_at", "result_id")
    previous = F.lag(F.struct("value_numeric", "resulted_at")).over(series)
    hours = (F.unix_micros("resulted_at") - F.unix_micros("previous.resulted_at")) / F.lit(3.6e9)
    return latest.withColumn("position", F.row_number().over(series)).withColumn("previous", previous).select(
        "result_id", "patient_id", "test_id", "unit_code", "position", "value_numeric",
        F.col("previous.value_numeric").alias("previous_value"),
        (F.col("value_numeric") - F.col("previous.value_numeric")).alias("change"), hours.alias("hours_since"))


def turnaround_targets(spark: SparkSession, base_dir: str, now: dt.datetime = dt.datetime(2026, 10, 31)) -> DataFrame:
    """Per test: how many items were resulted later than the catalog promises, and how many open ones are overdue.

    An item is done when the last of its results first came in; corrections don't count.
    """
    t = _tables(spark, base_dir)
    targets = catalog(t).filter("turnaround_hours is not null").select("test_id", F.col("turnaround_hours").cast("int").alias("target_hours"))
    dated = F.filter("results", lambda r: r["resulted_at"].isNotNull())
    first_times = F.transform(F.array_distinct("dated.result_id"), lambda k: F.array_min(
        F.transform(F.filter("dated", lambda r: r["result_id"].eqNullSafe(k)), lambda r: r["resulted_at"])))
    done = F.when(F.col("item_status") == "Resulted", F.array_max(first_times))
    items = t.requisition_items.filter("collected_at is not null and item_status is distinct from 'Cancelled'").withColumn(
        "dated", dated).select("test_id", "collected_at", done.alias("done_at")).join(targets, "test_id")
    due = F.col("collected_at") + F.make_dt_interval(hours=F.col("target_hours"))
    is_open = F.col("done_at").isNull()
    counts = items.groupBy("test_id", "target_hours").agg(
        F.count("done_at").alias("resulted"), F.count_if(F.col("done_at") > due).alias("late"),
        F.count_if(is_open).alias("open_items"), F.count_if(is_open & (due < utc_instant(now))).alias("overdue"))
    return counts.select("test_id", "target_hours", "resulted", "late",
                         F.try_divide(F.col("late").cast("double"), F.col("resulted")).alias("late_pct"), "open_items", "overdue")


def format_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display identifiers of every requisition: accession number, patient record and invoice reference."""
    heads = requisitions(_tables(spark, base_dir).requisition_items)
    return heads.select("requisition_id", accession_no(F.year("created_at"), F.col("requisition_id")).alias("accession_no"),
                        record_no(F.col("patient_id")).alias("record_no"), invoice_reference(F.col("requisition_id")).alias("invoice_reference"))
