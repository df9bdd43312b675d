"""From the legacy extracts to the star schema: staging, cleaning, data quality, dimensions, facts.

Every function is lazy (DataFrame in, DataFrame out). The heavy path is one
shuffle join of result rows with their visits on ``visit_no``; the catalog-sized
frames (tests, payers, panels, mapping) are broadcast after a size check, so the
hot blood-count panel (a tenth of all rows) never concentrates in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labwise.functions.calendar import date_key, iso_weekday, jalali_to_date, shift_date
from labwise.functions.cleaning import (
    age_band,
    age_years,
    clean_answer,
    decode_cp1256,
    decode_sex,
    flag_positive,
    plain_decimal,
    source_key,
    turnaround_days,
)
from labwise.functions.identity import pseudonymize
from labwise.operators.joins import bounded_broadcast, left_join_split_nulls
from labwise.session import stored, tasks_for
from labwise.sources.tables import Tables

RESULT_KEY = ["visit_no", "az_id", "child_az_id", "row", "row2"]
MAPPED_STATUSES = ["Suggested", "Reviewed"]

# Staging columns and the only source columns allowed to leave the legacy system.
STAGED_VISIT_COLUMNS = [
    "visit_no", "patient_hash", "legacy_sex", "age", "age_kind", "date_j", "time", "answer_date_j",
    "answer_time", "payer_id", "cancel", "pregnancy_week",
]
STAGED_RESULT_COLUMNS = RESULT_KEY + [
    "answer", "unit", "normal_range", "out_of_range", "out_of_critical", "no_answer",
]
STAGED_TEST_COLUMNS = ["az_id", "legacy_code", "legacy_name", "legacy_unit", "section"]
STAGED_PAYER_COLUMNS = ["payer_id", "payer_name"]

OUTCOME_LOAD, OUTCOME_SKIPPED, OUTCOME_REJECTED = "Load", "Skipped", "Rejected"


@dataclass
class LoadParams:
    """Parameters of one nightly load. Salt and shift are secrets passed in, never generated."""

    salt: str = ""
    shift_days: int = 0
    from_visit_no: int = 0
    run_id: int = 1
    stored_facts: int = 0  # how many facts the results will be merged with


# --------------------------------------------------------------------------------------
# Staging (allow-listed extract)
# --------------------------------------------------------------------------------------

def staged_tests(t: Tables) -> DataFrame:
    """Legacy tests decoded from code page 1256; code, name and unit cut to 12, 50 and 15 characters."""
    return t.legacy_tests.select(
        "az_id",
        F.left(decode_cp1256("code_raw"), F.lit(12)).alias("legacy_code"),
        F.left(decode_cp1256("name_raw"), F.lit(50)).alias("legacy_name"),
        F.left(decode_cp1256("unit_raw"), F.lit(15)).alias("legacy_unit"),
        "section",
    )


def staged_payers(t: Tables) -> DataFrame:
    return t.legacy_payers.select("payer_id", F.left(decode_cp1256("name_raw"), F.lit(200)).alias("payer_name"))


def pseudonymized_visits(t: Tables, salt: str, from_visit_no: int = 0) -> DataFrame:
    """Visits above ``from_visit_no`` with the person code replaced by its salted hash.

    The person table contributes only its sex code; repeated person rows count once.
    Visits without a person code skip the join (they cannot match) instead of
    piling onto one reducer.
    """
    visits = t.legacy_visits.filter(F.col("visit_no") > F.lit(int(from_visit_no)))
    persons = t.legacy_persons.select("person_code", F.col("sex").alias("legacy_sex")).dropDuplicates(["person_code"])
    joined = left_join_split_nulls(visits, persons, "person_code")
    return joined.withColumn("patient_hash", pseudonymize("person_code", salt)).select(*STAGED_VISIT_COLUMNS)


def staged_results(t: Tables, from_visit_no: int = 0, stored_facts: int = 0) -> DataFrame:
    """Result rows above ``from_visit_no``; exact repeats (late re-sends) count once.

    Rows that agree on the five-part key are copies, so de-duplicating on the key
    is exact and compares five integers instead of every text column. They are dealt by
    visit and sorted by key, once: the joins with visits and with stored facts find them in place. As those
    joins keep the number of tasks, it is chosen by the rows, the ``stored_facts`` included.
    """
    results = t.legacy_results.filter(F.col("visit_no") > F.lit(int(from_visit_no)))
    # The first of equal keys: whole rows pass, where an aggregate would copy each text twice.
    copies = Window.partitionBy(*RESULT_KEY).orderBy(RESULT_KEY[-1])
    return (
        results.select(*STAGED_RESULT_COLUMNS)
        .repartition(tasks_for(t.spark, results.count() + stored_facts), "visit_no")
        .withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
    )


@dataclass
class Staging:
    tests: DataFrame
    payers: DataFrame
    visits: DataFrame
    results: DataFrame


def stage(t: Tables, params: LoadParams) -> Staging:
    return Staging(
        tests=staged_tests(t),
        payers=staged_payers(t),
        visits=pseudonymized_visits(t, params.salt, params.from_visit_no),
        results=staged_results(t, params.from_visit_no, params.stored_facts),
    )


# --------------------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------------------

def visit_frame(visits: DataFrame, shift_days: int = 0) -> DataFrame:
    """Visits with converted and shifted dates and age in years."""
    answer_text = F.when(F.col("answer_date_j") != "", F.col("answer_date_j"))
    return visits.select(
        "visit_no", "patient_hash", "legacy_sex", "age", "age_kind", "date_j", "answer_date_j", "payer_id",
        "cancel", "pregnancy_week",
        shift_date(jalali_to_date("date_j"), shift_days).alias("visit_date"),
        shift_date(jalali_to_date(answer_text), shift_days).alias("answer_date"),
        age_years("age", "age_kind").alias("age_years"),
    )


def cleaned_results(results: DataFrame) -> DataFrame:
    """Result rows with source key, cleaned text, plain-decimal value and answered flag."""
    value_text = clean_answer("answer")
    return results.select(
        "*",
        source_key(*RESULT_KEY).alias("source_key"),
        value_text.alias("value_text"),
        plain_decimal(value_text).alias("value_numeric"),
        value_text.isNotNull().alias("has_answer"),
        F.col("child_az_id").alias("test_az_id"),
        F.when(F.col("child_az_id") != F.col("az_id"), F.col("az_id")).alias("panel_az_id"),
    )


# --------------------------------------------------------------------------------------
# Data quality
# --------------------------------------------------------------------------------------

def detect_panels(results: DataFrame) -> DataFrame:
    """Tests under which other tests report, with member and header counts (distinct rows)."""
    return results.groupBy("az_id").agg(
        F.countDistinct(F.when(F.col("child_az_id") != F.col("az_id"), F.col("child_az_id"))).alias("member_count"),
        F.count(F.when(F.col("child_az_id") == F.col("az_id"), F.lit(1))).alias("header_rows"),
    ).filter(F.col("member_count") > 0)


def classify(results: DataFrame, visits: DataFrame, test_ids: DataFrame, panels: DataFrame,
             tests_bound: DataFrame | None = None) -> DataFrame:
    """Give every distinct result row one outcome by the first matching rule.

    ``visits`` is a :func:`visit_frame`; ``test_ids`` has ``az_id`` of known tests;
    ``panels`` has ``az_id`` of this extract's panels. The output keeps the visit's
    columns so the fact build needs no second join.
    """
    known = bounded_broadcast(test_ids.select(F.col("az_id").alias("child_az_id")).distinct()
                              .withColumn("_test_known", F.lit(True)), tests_bound)
    # Panels come from the results themselves, so nothing bounds their number but their size.
    panel_ids = panels.select("az_id").withColumn("_is_panel_az", F.lit(True))
    v = visits.withColumn("_visit_found", F.lit(True))
    joined = (
        cleaned_results(results)
        .join(v, "visit_no", "left")
        .join(known, "child_az_id", "left")
        .join(panel_ids, "az_id", "left")
    )
    rule = (
        F.when((F.col("child_az_id") == F.col("az_id")) & F.col("_is_panel_az").isNotNull(), "Panel header row")
        .when(F.coalesce(F.col("cancel"), F.lit(False)), "Cancelled visit")
        .when(F.col("_visit_found").isNull(), "Visit not in extract")
        .when(F.col("visit_date").isNull(), "Invalid visit date")
        .when(F.col("_test_known").isNull(), "Unknown test")
    )
    outcome = (
        F.when(F.col("rule").isin("Panel header row", "Cancelled visit"), OUTCOME_SKIPPED)
        .when(F.col("rule").isNotNull(), OUTCOME_REJECTED)
        .otherwise(OUTCOME_LOAD)
    )
    return (
        joined.withColumn("rule", rule)
        .withColumn("outcome", outcome)
        .drop("_visit_found", "_test_known", "_is_panel_az")
    )


REJECT_LOG_COLUMNS = ["run_id", "severity", "source_table", "source_key", "rule", "raw_value"]


def reject_rows(classified: DataFrame, run_id: int) -> DataFrame:
    return classified.filter(F.col("outcome") == OUTCOME_REJECTED).select(
        F.lit(int(run_id)).alias("run_id"),
        F.lit("Rejected").alias("severity"),
        F.lit("MRJAZ").alias("source_table"),
        "source_key",
        "rule",
        F.left(F.col("answer"), F.lit(250)).alias("raw_value"),
    )


def visit_warnings(visits: DataFrame, run_id: int) -> DataFrame:
    """Implausible age, answer before visit, no answer date: one pass, one row per visit and rule."""
    checks = F.array(
        F.when((F.col("age_kind") == 0) & (F.col("age") > 110),
               F.struct(F.lit("Implausible age").alias("rule"), F.col("age").cast("string").alias("raw_value"))),
        F.when(F.col("answer_date") < F.col("visit_date"),
               F.struct(F.lit("Answer date before visit").alias("rule"),
                        F.concat(F.coalesce("date_j", F.lit("")), F.lit(" -> "),
                                 F.coalesce("answer_date_j", F.lit(""))).alias("raw_value"))),
        F.when(F.col("visit_date").isNotNull() & F.col("answer_date").isNull(),
               F.struct(F.lit("No answer date").alias("rule"), F.col("date_j").alias("raw_value"))),
    )
    hits = visits.select("visit_no", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("w"))
    return hits.select(
        F.lit(int(run_id)).alias("run_id"),
        F.lit("Warning").alias("severity"),
        F.lit("MRJ").alias("source_table"),
        F.col("visit_no").cast("string").alias("source_key"),
        F.col("w.rule").alias("rule"),
        F.col("w.raw_value").alias("raw_value"),
    )


def result_issues(classified: DataFrame, dim_test: DataFrame, run_id: int,
                  tests_bound: DataFrame | None = None) -> DataFrame:
    """Rejected rows and :func:`non_numeric_warnings` from one pass; as only loaded rows get warnings, no row has both."""
    factored = bounded_broadcast(
        dim_test.filter(F.col("factor").isNotNull()).select(F.col("legacy_az_id").alias("test_az_id")).distinct()
        .withColumn("_factored", F.lit(True)), tests_bound
    )
    rejected = F.col("outcome") == OUTCOME_REJECTED
    not_numeric = (F.col("outcome") == OUTCOME_LOAD) & F.col("value_text").isNotNull() & F.col("value_numeric").isNull()
    return (
        classified.filter(rejected | not_numeric)
        .join(factored, "test_az_id", "left")
        .filter(rejected | F.col("_factored"))
        .select(
            F.lit(int(run_id)).alias("run_id"),
            F.when(rejected, "Rejected").otherwise("Warning").alias("severity"),
            F.lit("MRJAZ").alias("source_table"),
            "source_key",
            F.when(rejected, F.col("rule")).otherwise("Non-numeric answer, numeric test").alias("rule"),
            F.left(F.when(rejected, F.col("answer")).otherwise(F.col("value_text")), F.lit(250)).alias("raw_value"),
        )
    )


def non_numeric_warnings(classified: DataFrame, dim_test: DataFrame, run_id: int,
                         tests_bound: DataFrame | None = None) -> DataFrame:
    """Loaded rows of tests with a conversion factor whose answer is not a plain number."""
    return result_issues(classified.filter(F.col("outcome") == OUTCOME_LOAD), dim_test, run_id, tests_bound)


# --------------------------------------------------------------------------------------
# Dimensions (attribute rows; surrogate keys are added by the warehouse merge)
# --------------------------------------------------------------------------------------

def new_map_rows(tests: DataFrame, test_map: DataFrame) -> DataFrame:
    """Unmapped mapping rows for legacy tests that have none yet."""
    return tests.join(test_map.select(F.col("legacy_az_id").alias("az_id")), "az_id", "left_anti").select(
        F.col("az_id").alias("legacy_az_id"),
        "legacy_code",
        F.left("legacy_name", F.lit(50)).alias("legacy_name"),
        F.left("legacy_unit", F.lit(15)).alias("legacy_unit"),
        F.lit(None).cast("long").alias("test_id"),
        F.lit(None).cast("decimal(18,8)").alias("factor"),
        F.lit("Unmapped").alias("map_status"),
    )


def complete_map(tests: DataFrame, test_map: DataFrame) -> DataFrame:
    """The mapping table with a new Unmapped row for every legacy test that lacked one."""
    cols = ["legacy_az_id", "legacy_code", "legacy_name", "legacy_unit", "test_id", "factor", "map_status"]
    return test_map.select(*cols).unionByName(new_map_rows(tests, test_map))


def dim_test_rows(tests: DataFrame, full_map: DataFrame, lab_tests: DataFrame, panels: DataFrame) -> DataFrame:
    """Test dimension attributes: catalog codes and names, SI unit and factor when mapped, panel flag.

    One row per legacy test: the mapping has one row per test and the catalog
    and panel joins are many-to-one, so the result is bounded by the test table.
    """
    catalog = bounded_broadcast(lab_tests.select(
        "test_id", "loinc_code", F.col("code").alias("local_code"), "name_en", "unit_code",
        (F.col("result_type") == "Panel").alias("_catalog_panel"),
    ))
    panel_ids = panels.select(F.col("az_id").alias("legacy_az_id")).withColumn("_extract_panel", F.lit(True))
    m = full_map.select("legacy_az_id", "test_id", "factor", "map_status")
    mapped = F.col("map_status").isin(MAPPED_STATUSES)
    return (
        tests.withColumnRenamed("az_id", "legacy_az_id")
        .join(m, "legacy_az_id", "inner")
        .join(catalog, "test_id", "left")
        .join(panel_ids, "legacy_az_id", "left")
        .select(
            "legacy_az_id", "legacy_code", "legacy_name", "legacy_unit", "loinc_code", "local_code",
            F.coalesce("name_en", "legacy_name", F.concat(F.lit("Legacy test "), F.col("legacy_az_id").cast("string")))
            .alias("test_name"),
            F.when(mapped, F.col("unit_code")).alias("si_unit"),
            F.when(mapped, F.col("factor")).cast("decimal(18,8)").alias("factor"),
            "map_status",
            (F.col("_extract_panel").isNotNull() | F.coalesce("_catalog_panel", F.lit(False))).alias("is_panel"),
            "section",
        )
    )


def dim_payer_rows(payers: DataFrame) -> DataFrame:
    """Payer attributes plus the Unknown payer (-1) for facts without a known payer."""
    named = payers.select(
        F.col("payer_id").cast("short").alias("legacy_payer_id"),
        F.when(F.col("payer_id") == 0, F.lit("Self-pay"))
        .otherwise(F.coalesce(F.when(F.trim("payer_name") != "", F.trim("payer_name")),
                              F.concat(F.lit("Payer "), F.col("payer_id").cast("string"))))
        .alias("payer_name"),
        F.when(F.col("payer_id") == 0, F.lit("Self-pay")).otherwise(F.lit("Insured")).alias("payer_type"),
    )
    unknown = named.sparkSession.createDataFrame(
        [(-1, "Unknown payer", "Unknown")], "legacy_payer_id short, payer_name string, payer_type string"
    )
    return named.unionByName(unknown)


def dim_patient_rows(visits: DataFrame) -> DataFrame:
    """One row per patient hash; sex is the largest letter over its visits (F < M < U)."""
    return visits.groupBy("patient_hash").agg(F.max(decode_sex("legacy_sex")).alias("sex"))


_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def calendar_rows(first: Column | str, last: Column | str, bounds: DataFrame) -> DataFrame:
    """One row per day from ``first`` to ``last`` (columns of the one-row ``bounds``)."""
    days = bounds.filter(F.col(first).isNotNull() & F.col(last).isNotNull()).select(
        F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return date_attributes(days)


def date_attributes(days: DataFrame) -> DataFrame:
    month_names = F.array(*[F.lit(m) for m in _MONTHS])
    weekday_names = F.array(*[F.lit(d) for d in _WEEKDAYS])
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).cast("short").alias("year"),
        F.quarter(d).cast("short").alias("quarter"),
        F.month(d).cast("short").alias("month"),
        F.element_at(month_names, F.month(d)).alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).cast("short").alias("day"),
        iso_weekday(d).alias("weekday_no"),
        F.element_at(weekday_names, iso_weekday(d).cast("int")).alias("weekday_name"),
        (iso_weekday(d) >= 6).alias("is_weekend"),
    )


def dim_date_rows(visits: DataFrame) -> DataFrame:
    """Every day between the earliest and latest visit or answer date of the extract."""
    bounds = visits.agg(
        F.least(F.min("visit_date"), F.min("answer_date")).alias("lo"),
        F.greatest(F.max("visit_date"), F.max("answer_date")).alias("hi"),
    )
    return calendar_rows("lo", "hi", bounds)


# --------------------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------------------

def fact_rows(classified: DataFrame, dim_test: DataFrame, payers: DataFrame,
              tests_bound: DataFrame | None = None, patient: str = "patient_hash") -> DataFrame:
    """One fact per loaded row, with natural ids (test az ids, legacy payer id) and the column that names the ``patient``."""
    factors = bounded_broadcast(dim_test.select(F.col("legacy_az_id").alias("test_az_id"), "factor"), tests_bound)
    known_payers = bounded_broadcast(payers.select(F.col("payer_id"), F.lit(True).alias("_payer_known")))
    loaded = classified.filter(F.col("outcome") == OUTCOME_LOAD)
    return (
        loaded.join(factors, "test_az_id", "left")
        .join(known_payers, "payer_id", "left")
        .select(
            *RESULT_KEY,
            "source_key",
            "test_az_id",
            "panel_az_id",
            patient,
            F.when(F.col("_payer_known"), F.col("payer_id")).otherwise(F.lit(-1)).cast("short").alias("legacy_payer_id"),
            "visit_date",
            F.col("answer_date").alias("result_date"),
            "age_years",
            age_band("age_years").alias("age_band"),
            "has_answer",
            "value_text",
            "value_numeric",
            (F.col("value_numeric") * F.col("factor")).try_cast("decimal(18,6)").alias("value_si"),
            (flag_positive("out_of_range") | flag_positive("out_of_critical")).alias("is_abnormal"),
            flag_positive("out_of_critical").alias("is_critical"),
            turnaround_days("visit_date", "answer_date").alias("turnaround_days"),
        )
    )


FACT_COLUMNS = [
    "source_key", "test_az_id", "panel_az_id", "patient_hash", "legacy_payer_id", "visit_date", "result_date",
    "age_years", "age_band", "has_answer", "value_text", "value_numeric", "value_si", "is_abnormal",
    "is_critical", "turnaround_days",
]


@dataclass
class LoadFrames:
    """All frames of one load, built once and shared by every output; lazy but for the panels."""

    staging: Staging
    visits: DataFrame
    panels: DataFrame
    full_map: DataFrame
    dim_test: DataFrame
    dim_payer: DataFrame
    dim_patient: DataFrame
    dim_date: DataFrame
    classified: DataFrame
    facts: DataFrame


def build_load(t: Tables, params: LoadParams, staging: Staging | None = None) -> LoadFrames:
    s = staging or stage(t, params)
    visits = visit_frame(s.visits, params.shift_days)
    if staging:  # a load reads them several times, and converting dates takes long
        visits = stored(visits, "visits")
    # Written first: its real, small size lets the joins with it leave the results in place. Repeated
    # rows don't change which tests are panels, so the results needn't be dealt and sorted for it.
    extract = t.legacy_results.filter(F.col("visit_no") > F.lit(int(params.from_visit_no)))
    panels = stored(detect_panels(extract).select("az_id"), "panels")
    full_map = complete_map(s.tests, t.legacy_test_map)
    dim_test = dim_test_rows(s.tests, full_map, t.lab_tests, panels)
    classified = classify(s.results, visits, s.tests.select("az_id"), panels, t.legacy_tests)
    facts = fact_rows(classified, dim_test, s.payers, t.legacy_tests)
    return LoadFrames(
        staging=s,
        visits=visits,
        panels=panels,
        full_map=full_map,
        dim_test=dim_test,
        dim_payer=dim_payer_rows(s.payers),
        dim_patient=dim_patient_rows(s.visits),
        dim_date=dim_date_rows(visits),
        classified=classified,
        facts=facts,
    )


def load_frames(spark: SparkSession, base_dir: str, params: LoadParams | None = None) -> LoadFrames:
    return build_load(Tables(spark, base_dir), params or LoadParams())
