"""Reading-side jobs over the legacy extract: each takes (spark, base_dir, ...) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.functions.calendar import jalali_to_date, shift_date
from labwise.functions.cleaning import age_years, decode_cp1256
from labwise.operators.keys import assign_dense_keys
from labwise.plans import legacy_etl as etl
from labwise.session import configure
from labwise.sources.tables import Tables


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, base_dir)


def patient_pseudonyms(spark: SparkSession, base_dir: str, salt: str = "") -> DataFrame:
    """Each visit's person code replaced by its salted hash, with the person's sex code."""
    t = _tables(spark, base_dir)
    return etl.pseudonymized_visits(t, salt).select("visit_no", "patient_hash", "legacy_sex")


def visit_dates_gregorian(spark: SparkSession, base_dir: str, shift_days: int = 0) -> DataFrame:
    """Jalali visit and answer dates as shifted Gregorian dates, with age in years."""
    t = _tables(spark, base_dir)
    answer_text = F.when(F.col("answer_date_j") != "", F.col("answer_date_j"))
    return t.legacy_visits.select(
        "visit_no",
        shift_date(jalali_to_date("date_j"), shift_days).alias("visit_date"),
        shift_date(jalali_to_date(answer_text), shift_days).alias("answer_date"),
        age_years("age", "age_kind").alias("age_years"),
    )


def clean_result_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return etl.cleaned_results(etl.staged_results(t)).select(
        "source_key", "value_text", "value_numeric", "has_answer", "test_az_id", "panel_az_id"
    )


def detect_legacy_panels(spark: SparkSession, base_dir: str, from_visit_no: int = 0) -> DataFrame:
    t = _tables(spark, base_dir)
    return etl.detect_panels(etl.staged_results(t, from_visit_no))


def _load(spark: SparkSession, base_dir: str, **params) -> etl.LoadFrames:
    t = _tables(spark, base_dir)
    return etl.build_load(t, etl.LoadParams(**params))


def _visits(spark: SparkSession, base_dir: str, shift_days: int = 0, from_visit_no: int = 0) -> DataFrame:
    return etl.visit_frame(etl.pseudonymized_visits(_tables(spark, base_dir), "", from_visit_no), shift_days)


def classify_legacy_results(spark: SparkSession, base_dir: str, from_visit_no: int = 0) -> DataFrame:
    return _load(spark, base_dir, from_visit_no=from_visit_no).classified.select("source_key", "outcome", "rule")


def reject_rows(spark: SparkSession, base_dir: str, run_id: int = 1, from_visit_no: int = 0) -> DataFrame:
    return etl.reject_rows(_load(spark, base_dir, from_visit_no=from_visit_no).classified, run_id)


def visit_warnings(spark: SparkSession, base_dir: str, run_id: int = 1, from_visit_no: int = 0) -> DataFrame:
    return etl.visit_warnings(_visits(spark, base_dir, from_visit_no=from_visit_no), run_id)


def non_numeric_warnings(spark: SparkSession, base_dir: str, run_id: int = 1, from_visit_no: int = 0) -> DataFrame:
    lf = _load(spark, base_dir, from_visit_no=from_visit_no)
    return etl.non_numeric_warnings(lf.classified, lf.dim_test, run_id, Tables(spark, base_dir).legacy_tests)


def decode_legacy_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy test and payer definitions decoded from code page 1256 (no cutting)."""
    t = _tables(spark, base_dir)
    tests = t.legacy_tests.select(
        F.lit("test").alias("kind"), F.col("az_id").alias("id"),
        decode_cp1256("code_raw").alias("code"), decode_cp1256("name_raw").alias("name"),
        decode_cp1256("unit_raw").alias("unit"),
    )
    payers = t.legacy_payers.select(
        F.lit("payer").alias("kind"), F.col("payer_id").alias("id"),
        F.lit(None).cast("string").alias("code"), decode_cp1256("name_raw").alias("name"),
        F.lit(None).cast("string").alias("unit"),
    )
    return tests.unionByName(payers)


def test_map_new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return etl.new_map_rows(etl.staged_tests(t), t.legacy_test_map)


def dim_test_build(spark: SparkSession, base_dir: str, from_visit_no: int = 0) -> DataFrame:
    """Test dimension of a first build: keys 1..n in legacy id order."""
    lf = _load(spark, base_dir, from_visit_no=from_visit_no)
    keyed = assign_dense_keys(lf.dim_test, ["legacy_az_id"], "test_key", buckets=1)
    return keyed.select(F.col("test_key").cast("int").alias("test_key"), *[c for c in lf.dim_test.columns])


def dim_payer_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payer dimension: the Unknown payer keeps key -1, the others get keys 1..n in id order."""
    t = _tables(spark, base_dir)
    rows = etl.dim_payer_rows(etl.staged_payers(t))
    known = assign_dense_keys(rows.filter("legacy_payer_id <> -1"), ["legacy_payer_id"], "payer_key", buckets=1)
    unknown = rows.filter("legacy_payer_id = -1").withColumn("payer_key", F.lit(-1).cast("long"))
    return known.unionByName(unknown).select(
        F.col("payer_key").cast("short").alias("payer_key"), "legacy_payer_id", "payer_name", "payer_type"
    )


def dim_patient_build(spark: SparkSession, base_dir: str, salt: str = "", from_visit_no: int = 0) -> DataFrame:
    t = _tables(spark, base_dir)
    rows = etl.dim_patient_rows(etl.pseudonymized_visits(t, salt, from_visit_no))
    keyed = assign_dense_keys(rows, ["patient_hash"], "patient_key")
    return keyed.select(F.col("patient_key").cast("int").alias("patient_key"), "patient_hash", "sex")


def dim_date_build(spark: SparkSession, base_dir: str, shift_days: int = 0, from_visit_no: int = 0) -> DataFrame:
    return etl.dim_date_rows(_visits(spark, base_dir, shift_days, from_visit_no))


def fact_lab_result_build(spark: SparkSession, base_dir: str, salt: str = "", shift_days: int = 0,
                          from_visit_no: int = 0) -> DataFrame:
    lf = _load(spark, base_dir, salt=salt, shift_days=shift_days, from_visit_no=from_visit_no)
    return lf.facts.select(*etl.FACT_COLUMNS)


def surrogate_keys(spark: SparkSession, base_dir: str, salt: str = "", start: int = 0) -> DataFrame:
    """Dense patient keys start+1..start+n, deterministic for the same input and start."""
    t = _tables(spark, base_dir)
    hashes = etl.pseudonymized_visits(t, salt).select("patient_hash").distinct()
    return assign_dense_keys(hashes, ["patient_hash"], "patient_key", start=start)


def watermark_advance(spark: SparkSession, base_dir: str, old_mark: int | None = 0, lookback: int = 200) -> DataFrame:
    """Next high-water mark: read from max(0, old - lookback), never move the mark backward."""
    t = _tables(spark, base_dir)
    from_no = 0 if old_mark is None else max(0, int(old_mark) - int(lookback))
    extracted = t.legacy_visits.filter(F.col("visit_no") > F.lit(from_no)).agg(F.max("visit_no").alias("extracted_max"))
    old = F.lit(old_mark).cast("long")
    return extracted.select(
        F.lit(from_no).cast("long").alias("from_visit_no"),
        "extracted_max",
        F.coalesce(F.greatest(old, F.col("extracted_max")), old, F.col("extracted_max")).alias("new_mark"),
    )
