"""Data governance jobs: declared-rule audits, patient checks, history, consent and access reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labwise.functions.calendar import utc_instant
from labwise.functions.identity import email_ok, hcn_normalize, hcn_valid, hcn_version_valid, mask_email
from labwise.operators.intervals import interval_join_latest
from labwise.operators.neighbours import closest, in_ranges
from labwise.session import configure
from labwise.sources.bundles import json_value_ok
from labwise.sources.tables import Tables


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, base_dir)


def failing_rules(df: DataFrame, id_cols: list[Column | str], rules: dict[str, Column]) -> DataFrame:
    """One row per (id, rule) whose check is false; a NULL (unknown) outcome passes, as SQL CHECKs do."""
    checks = F.array(*[F.when(~F.coalesce(expr, F.lit(True)), F.lit(name)) for name, expr in rules.items()])
    return df.select(*id_cols, F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("rule"))


# ---- declared-rule audits ------------------------------------------------------------------

def catalog_rules() -> dict[str, dict[str, Column]]:
    c = F.col
    return {
        "lab_tests": {
            "loinc": c("loinc_code").rlike(r"^[0-9-]*[0-9]-[0-9]$"),
            "numeric_unit": (c("result_type") != "Numeric") | c("unit_code").isNotNull(),
            "uninsured_price": c("is_ohip_insured") | c("uninsured_price").isNotNull(),
            "result_type": c("result_type").isin("Numeric", "Text", "Coded", "Panel"),
        },
        "reference_ranges": {
            "sex": c("sex").isin("M", "F", "U"),
            "age": c("age_from_days") <= c("age_to_days"),
            "low_high": c("low") <= c("high"),
            "pregnancy": (c("pregnancy_week_from").isNull() & c("pregnancy_week_to").isNull())
            | (c("pregnancy_week_from") <= c("pregnancy_week_to")),
            "effective": c("effective_to").isNull() | (c("effective_to") > c("effective_from")),
        },
    }


def catalog_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    rules = catalog_rules()
    tests = failing_rules(t.lab_tests, [F.lit("lab_tests").alias("table_name"), F.col("test_id").alias("row_id")],
                          rules["lab_tests"])
    ranges = failing_rules(t.reference_ranges, [F.lit("reference_ranges").alias("table_name"),
                                                F.col("range_id").alias("row_id")], rules["reference_ranges"])
    return tests.unionByName(ranges)


def patient_rules() -> dict[str, Column]:
    c = F.col
    return {
        "health_card": c("health_card_number").rlike("^[0-9]*$"),
        "postal_code": c("postal_code").rlike("^[A-Z][0-9][A-Z] [0-9][A-Z][0-9]$"),
        "date_of_birth": c("date_of_birth") >= F.lit("1900-01-01").cast("date"),
        "sex": c("sex").isin("M", "F", "X", "U"),
        "language": F.lower(c("preferred_language")).isin("en", "fr"),
    }


def patient_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    versions = t.patient_versions.dropDuplicates(["patient_id", "version_at"])
    return failing_rules(versions, ["patient_id", "version_at"], patient_rules())


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each patient, by an aggregate (partial aggregation keeps hot patients cheap)."""
    cols = [c for c in versions.columns if c != "patient_id"]
    latest = versions.groupBy("patient_id").agg(F.max_by(F.struct(*cols), "version_at").alias("v"))
    return latest.select("patient_id", "v.*")


def uniqueness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural keys seen more than once; the patient checks count non-NULL values of latest versions."""
    t = _tables(spark, base_dir)
    r = t.legacy_results
    result_key = F.concat_ws("/", *[F.col(c).cast("string") for c in ["visit_no", "az_id", "child_az_id", "row",
                                                                          "row2"]])
    latest = latest_versions(t.patient_versions)
    checks = [
        ("legacy_results.key", r.select(result_key.alias("k"))),
        ("legacy_persons.person_code", t.legacy_persons.select(F.col("person_code").alias("k"))),
        ("lab_tests.code", t.lab_tests.select(F.col("code").alias("k"))),
        ("patients.mrn", latest.select(F.col("mrn").alias("k")).filter(F.col("k").isNotNull())),
        ("patients.health_card_number",
         latest.select(F.col("health_card_number").alias("k")).filter(F.col("k").isNotNull())),
    ]
    out = None
    for name, keys in checks:
        dup = keys.groupBy("k").agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1").select(
            F.lit(name).alias("check_name"), F.col("k").alias("key_value"), "occurrences")
        out = dup if out is None else out.unionByName(dup)
    return out


def orphan_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per relation: child rows (or list elements) whose non-NULL reference has no parent, and their distinct values."""
    t = _tables(spark, base_dir)
    panel_elems = t.lab_tests.select(F.explode("panel_members").alias("ref"))
    relations = [
        ("legacy_results.visit_no -> legacy_visits", t.legacy_results.select(F.col("visit_no").alias("ref")),
         t.legacy_visits.select(F.col("visit_no").alias("ref"))),
        ("legacy_results.child_az_id -> legacy_tests", t.legacy_results.select(F.col("child_az_id").alias("ref")),
         t.legacy_tests.select(F.col("az_id").alias("ref"))),
        ("legacy_visits.payer_id -> legacy_payers", t.legacy_visits.select(F.col("payer_id").alias("ref")),
         t.legacy_payers.select(F.col("payer_id").alias("ref"))),
        ("legacy_visits.person_code -> legacy_persons", t.legacy_visits.select(F.col("person_code").alias("ref")),
         t.legacy_persons.select(F.col("person_code").alias("ref"))),
        ("legacy_test_map.test_id -> lab_tests", t.legacy_test_map.select(F.col("test_id").alias("ref")),
         t.lab_tests.select(F.col("test_id").alias("ref"))),
        ("reference_ranges.test_id -> lab_tests", t.reference_ranges.select(F.col("test_id").alias("ref")),
         t.lab_tests.select(F.col("test_id").alias("ref"))),
        ("lab_tests.panel_members -> lab_tests", panel_elems, t.lab_tests.select(F.col("test_id").alias("ref"))),
        ("requisition_items.test_id -> lab_tests", t.requisition_items.select(F.col("test_id").alias("ref")),
         t.lab_tests.select(F.col("test_id").alias("ref"))),
        ("requisition_items.patient_id -> patient_versions",
         t.requisition_items.select(F.col("patient_id").alias("ref")),
         t.patient_versions.select(F.col("patient_id").alias("ref"))),
    ]
    out = None
    for name, child, parent in relations:
        child = child.filter(F.col("ref").isNotNull()).withColumn("ref", F.col("ref").cast("string"))
        parent = parent.filter(F.col("ref").isNotNull()).withColumn("ref", F.col("ref").cast("string")).distinct()
        # Pre-aggregate the child side per value before the anti join: a hot value is one row.
        per_value = child.groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
        orphans = per_value.join(parent, "ref", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values"),
        ).select(F.lit(name).alias("relation"), "orphan_rows", "orphan_values")
        out = orphans if out is None else out.unionByName(orphans)
    return out


# ---- patient checks ------------------------------------------------------------------------

def patient_details_violations(spark: SparkSession, base_dir: str, today: dt.date = dt.date(2026, 11, 1)) -> DataFrame:
    """Field errors of the registration screens for every saved patient version."""
    t = _tables(spark, base_dir)
    v = t.patient_versions.dropDuplicates(["patient_id", "version_at"])
    c = F.col

    def blank(x: Column) -> Column:
        return F.coalesce(F.trim(x), F.lit("")) == ""

    card = hcn_normalize(c("health_card_number"))
    version = F.upper(F.trim(c("health_card_version")))
    email = F.trim(c("email"))
    rules = {
        "firstName": ~(blank(c("first_name")) | (F.length("first_name") > 60)),
        "lastName": ~(blank(c("last_name")) | (F.length("last_name") > 60)),
        "dateOfBirth": ~((c("date_of_birth") < F.lit("1900-01-01").cast("date"))
                         | (c("date_of_birth") > F.lit(today.isoformat()).cast("date"))),
        "sex": F.coalesce(c("sex").isin("M", "F", "X", "U"), F.lit(False)),
        "preferredLanguage": F.coalesce(c("preferred_language").isin("en", "fr"), F.lit(False)),
        "healthCardNumber": blank(card) | hcn_valid(card),
        "healthCardVersion": (F.coalesce(version, F.lit("")) == "") | version.rlike("^[A-Z]{1,2}$"),
        "email": ~((~blank(c("email")) & ~F.coalesce(email_ok(email), F.lit(False)))
                   | (F.coalesce(c("consent_email"), F.lit(False)) & blank(c("email")))),
    }
    checks = F.array(*[F.when(~F.coalesce(expr, F.lit(True)), F.lit(name)) for name, expr in rules.items()])
    return v.select("patient_id", "version_at", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("field"))


def health_card_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    v = t.patient_versions.dropDuplicates(["patient_id", "version_at"]).filter(F.col("health_card_number").isNotNull())
    norm = hcn_normalize("health_card_number")
    return v.select("patient_id", "version_at", norm.alias("normalized"), hcn_valid(norm).alias("number_valid"),
                    hcn_version_valid("health_card_version").alias("version_valid"))


def mask_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    v = t.patient_versions.dropDuplicates(["patient_id", "version_at"]).filter(F.col("email").isNotNull())
    return v.select("patient_id", "version_at", mask_email("email").alias("masked"))


# ---- history -------------------------------------------------------------------------------

def history_intervals(df: DataFrame, key: list[str], ts: str) -> DataFrame:
    """SCD2: each version valid from its time until the next version of the same key (open for the latest)."""
    order = [*key, ts]
    following = closest(in_ranges(df, order, "history"), order, F.struct(*order), "_next", after=True)
    same = reduce(lambda a, b: a & b, [F.col(f"_next.{k}").eqNullSafe(F.col(k)) for k in key])
    return following.withColumn("valid_from", F.col(ts)).withColumn("valid_to", F.when(same, F.col(f"_next.{ts}"))).withColumn(
        "is_current", F.col("valid_to").isNull()).drop("_next", "_range")


def patient_history_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    v = t.patient_versions.dropDuplicates(["patient_id", "version_at"])
    return history_intervals(v, ["patient_id"], "version_at").select(
        "patient_id", "valid_from", "valid_to", "is_current", "mrn", "last_name", "first_name", "email",
        "health_card_number")


def as_of(versions: DataFrame, key: str, ts: str, at: dt.datetime) -> DataFrame:
    """The version of each key valid at ``at``: the latest one not after it (an aggregate, not a window)."""
    cols = [c for c in versions.columns if c != key]
    before = versions.filter(F.col(ts) <= utc_instant(at))
    return before.groupBy(key).agg(F.max_by(F.struct(*cols), ts).alias("v")).select(key, "v.*")


def patient_as_of(spark: SparkSession, base_dir: str, at: dt.datetime = dt.datetime(2026, 3, 1)) -> DataFrame:
    t = _tables(spark, base_dir)
    return as_of(t.patient_versions, "patient_id", "version_at", at).select(
        "patient_id", "version_at", "mrn", "last_name", "first_name", "email", "health_card_number")


def result_history_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    entries = t.requisition_items.select(F.posexplode("results").alias("pos", "r")).select("pos", "r.*")
    w = Window.partitionBy("result_id").orderBy("resulted_at", "pos")
    return entries.select(
        "result_id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("resulted_at").alias("valid_from"),
        F.lead("resulted_at").over(w).alias("valid_to"),
        "status",
        "value_numeric",
    )


# ---- access log ----------------------------------------------------------------------------

def access_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return t.access_log.filter(F.col("patient_id").isNotNull()).groupBy("patient_id", "user_id", "action").agg(
        F.count(F.lit(1)).alias("events"), F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"))


def override_reason(details: Column) -> Column:
    """The trimmed override reason from a JSON details text; NULL when unparsable or absent."""
    return F.trim(F.get_json_object(details, "$.reason"))


def valid_overrides(log: DataFrame, min_reason: int = 10) -> DataFrame:
    return log.filter(
        (F.col("action") == "RestrictedOverride")
        & F.coalesce(F.length(override_reason(F.col("details"))) >= min_reason, F.lit(False))
        & F.col("user_id").isNotNull() & F.col("entity_id").isNotNull()
    )


def order_views(log: DataFrame) -> DataFrame:
    return log.filter((F.col("action") == "View") & (F.col("entity_type") == "ElectronicOrder")
                      & F.col("user_id").isNotNull() & F.col("entity_id").isNotNull())


def override_window_of(log: DataFrame, hours: int = 1) -> DataFrame:
    views = order_views(log).select("audit_id", "user_id", "entity_id", "occurred_at")
    overrides = valid_overrides(log).select(F.col("audit_id").alias("override_id"), "user_id", "entity_id",
                                            F.col("occurred_at").alias("override_at"))
    matched = interval_join_latest(views, overrides, ["user_id", "entity_id"], "occurred_at", "override_at",
                                   hours * 3600, "override_id")
    return matched.select("audit_id", F.col("override_id").isNotNull().alias("open"), "override_id")


def override_window(spark: SparkSession, base_dir: str, hours: int = 1) -> DataFrame:
    """For each electronic-order view: was it opened by the same user's override within the hour before?"""
    return override_window_of(_tables(spark, base_dir).access_log, hours)


def details_kind(details: Column) -> Column:
    """NULL when the text is one JSON object or array; 'scalar' for a bare JSON value; else 'malformed'."""
    container = F.substring(F.btrim(details, F.lit(" \t\r\n")), 1, 1).isin("{", "[")
    return F.when(~json_value_ok(details), "malformed").when(~container, "scalar")


def details_json_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return t.access_log.filter(F.col("details").isNotNull()).select(
        "audit_id", details_kind(F.col("details")).alias("kind")).filter(F.col("kind").isNotNull())


def append_only_violations(old: DataFrame, new: DataFrame, key: str = "audit_id") -> DataFrame:
    """Rows of the old snapshot not present identically in the new one: 'missing' or 'changed'."""
    gone = old.exceptAll(new)
    new_keys = new.select(key).distinct().withColumn("_present", F.lit(True))
    return gone.join(new_keys, key, "left").select(
        key, F.when(F.col("_present").isNull(), "missing").otherwise("changed").alias("problem"))
