"""Report queries of the lab dashboard and the aggregate-only analytics share.

Each ``report`` function takes a star (see :func:`labwise.plans.measures.star_join`)
and returns the rows of one visual, sorted as the visual shows them. The
``*_report`` job functions build the star of a first load from the input tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labwise.plans import legacy_etl as etl
from labwise.plans.measures import MeasureSpec, measure, measure_eval, star_join
from labwise.session import configure
from labwise.sources.tables import Tables

AGE_BANDS = ["0-17", "18-39", "40-64", "65+", "Unknown"]
OVERVIEW = ["result_count", "visits", "patients", "abnormal_pct", "critical_results", "avg_turnaround_days"]


def first_load_star(spark: SparkSession, base_dir: str, salt: str = "", shift_days: int = 0,
                    use_date: str = "visit") -> tuple[DataFrame, etl.LoadFrames]:
    configure(spark)
    t = Tables(spark, base_dir)
    lf = etl.build_load(t, etl.LoadParams(salt=salt, shift_days=shift_days))
    star = star_join(lf.facts, lf.dim_test, lf.dim_patient, lf.dim_payer, use_date, t.legacy_tests, t.legacy_payers)
    return star, lf


# ---- overview page ---------------------------------------------------------------------

def overview_cards(star: DataFrame) -> DataFrame:
    return star.agg(*[measure(m) for m in OVERVIEW])


def results_by_visit_date(star: DataFrame) -> DataFrame:
    return star.groupBy("visit_date").agg(measure("result_count")).orderBy("visit_date")


def results_by_result_date(star: DataFrame) -> DataFrame:
    return star.groupBy("result_date").agg(measure("result_count")).orderBy(F.col("result_date").asc_nulls_last())


def results_by_age_band(star: DataFrame) -> DataFrame:
    return star.groupBy("age_band").agg(measure("result_count")).orderBy("age_band")


def payer_mix(star: DataFrame) -> DataFrame:
    counts = star.groupBy("payer_type").agg(measure("result_count"))
    # At most three payer types: the share's window runs over three rows.
    total = F.sum("result_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("result_count") / total).orderBy("payer_type")


def abnormal_pct_by_sex(star: DataFrame) -> DataFrame:
    return star.groupBy("sex").agg(
        measure("answered_results", "answered"), measure("abnormal_results", "abnormal"), measure("abnormal_pct")
    ).orderBy("sex")


def age_band_page_filter(star: DataFrame, bands: list[str] = ("18-39", "40-64")) -> DataFrame:
    return measure_eval(star, OVERVIEW, where={"age_band": list(bands)})


# ---- turnaround page -------------------------------------------------------------------

def turnaround_cards(star: DataFrame) -> DataFrame:
    return star.agg(
        measure("avg_turnaround_days"), measure("same_day_pct"), measure("results_with_turnaround"),
        measure("answered_pct"),
    )


def results_by_tat_band(star: DataFrame) -> DataFrame:
    return (
        star.groupBy(F.col("tat_band_order").alias("band_order"), "tat_band")
        .agg(measure("result_count"))
        .orderBy("band_order")
    )


def avg_turnaround_by_date(star: DataFrame) -> DataFrame:
    return star.groupBy("visit_date").agg(measure("avg_turnaround_days")).orderBy("visit_date")


def turnaround_by_test(star: DataFrame) -> DataFrame:
    return (
        star.groupBy(F.col("test_az_id").alias("legacy_az_id"), "test_name")
        .agg(measure("results_with_turnaround"), measure("avg_turnaround_days"), measure("same_day_pct"))
        .orderBy(F.desc("results_with_turnaround"), "legacy_az_id")
    )


# ---- abnormal page ---------------------------------------------------------------------

def abnormal_cards(star: DataFrame) -> DataFrame:
    return star.agg(
        measure("answered_results"), measure("abnormal_results"), measure("abnormal_pct"), measure("critical_results")
    )


def abnormal_by_test(star: DataFrame) -> DataFrame:
    return (
        star.groupBy(F.col("test_az_id").alias("legacy_az_id"), "test_name", "loinc_code")
        .agg(measure("answered_results"), measure("abnormal_results"), measure("abnormal_pct"),
             measure("critical_results"))
        .orderBy(F.desc("abnormal_results"), "legacy_az_id")
    )


def abnormal_by_age_band_sex(star: DataFrame) -> DataFrame:
    return (
        star.groupBy("age_band", "sex")
        .agg(measure("answered_results", "answered"), measure("abnormal_results", "abnormal"), measure("abnormal_pct"))
        .orderBy("age_band", "sex")
    )


def abnormal_by_payer_type(star: DataFrame) -> DataFrame:
    return star.groupBy("payer_type").agg(
        measure("answered_results", "answered"), measure("abnormal_results", "abnormal"), measure("abnormal_pct")
    ).orderBy("payer_type")


# ---- quality page ----------------------------------------------------------------------

def results_by_map_status(star: DataFrame) -> DataFrame:
    return star.groupBy("map_status").agg(measure("result_count")).orderBy("map_status")


def mapping_coverage(dim_test: DataFrame, facts: DataFrame) -> DataFrame:
    """Per mapping status: non-panel tests (with or without facts), their facts and answered facts."""
    per_test = facts.groupBy(F.col("test_az_id").alias("legacy_az_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("has_answer"), 1)).alias("_a")
    )
    tests = dim_test.filter(~F.col("is_panel")).select("legacy_az_id", "map_status")
    return (
        tests.join(per_test, "legacy_az_id", "left")
        .groupBy("map_status")
        .agg(
            F.countDistinct("legacy_az_id").alias("tests"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("results"),
            F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("with_answer"),
        )
        .orderBy("map_status")
    )


# ---- drill and analytics ---------------------------------------------------------------

def date_hierarchy_rollup(star: DataFrame) -> DataFrame:
    """Counts by year > quarter > month > day on a calendar padded to whole years, with subtotals."""
    daily = star.groupBy(F.col("visit_date").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    bounds = daily.agg(
        F.make_date(F.year(F.min("date")), F.lit(1), F.lit(1)).alias("lo"),
        F.make_date(F.year(F.max("date")), F.lit(12), F.lit(31)).alias("hi"),
    )
    calendar = etl.calendar_rows("lo", "hi", bounds).select("date", "year", "quarter", "month")
    # The calendar has one row per day: a few thousand rows, never data-sized.
    per_day = calendar.join(daily, "date", "left")
    rolled = per_day.rollup("year", "quarter", "month", "date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("result_count"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "month").when(F.col("_g") == 3, "quarter")
        .when(F.col("_g") == 7, "year").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"),
        F.col("date").alias("day"),
        "result_count",
    ).orderBy("year", "quarter", "month", "day")


def analytics_monthly(star: DataFrame) -> DataFrame:
    """The aggregate-only share: no patient, visit or row-level column leaves."""
    return (
        star.groupBy(
            F.year("visit_date").alias("year"), F.month("visit_date").alias("month"),
            F.col("test_az_id").alias("legacy_az_id"), "test_name", "loinc_code", "payer_type",
        )
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.countDistinct("visit_no").alias("visits"),
            F.count(F.when(F.col("has_answer"), 1)).alias("answered"),
            F.count(F.when(F.col("is_abnormal"), 1)).alias("abnormal"),
            F.count(F.when(F.col("is_critical"), 1)).alias("critical"),
            F.coalesce(F.sum("turnaround_days"), F.lit(0)).cast("long").alias("tat_sum"),
            F.count("turnaround_days").alias("tat_count"),
        )
    )


def approx_distinct_patients_monthly(star: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct patients per month and test from mergeable HLL sketches.

    Small groups stay in the sketch's exact list mode; large ones are within
    about 1% at ``lg_config_k=14``. Sketches can be stored per day and merged
    into months without touching the facts again.
    """
    return star.groupBy(F.date_format("visit_date", "yyyy-MM").alias("year_month"),
                        F.col("test_az_id").alias("legacy_az_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_hash", lg_config_k)).alias("patients"),
        F.count(F.lit(1)).alias("results"),
    )


def approx_turnaround_percentiles(star: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Median and 90th percentile per test, from the counts of the few different turnaround values.

    A value counts if its rank is within ``tolerance``; otherwise the exact nearest rank decides.
    """
    values = star.filter(F.col("turnaround_days").isNotNull()).groupBy(
        F.col("test_az_id").alias("legacy_az_id"), F.col("turnaround_days").cast("int").alias("days")).count()
    test = Window.partitionBy("legacy_az_id")
    rank = F.sum("count").over(test.orderBy("days")) / F.sum("count").over(test)
    ranked = values.withColumn("rank", rank)

    def at(share: float) -> Column:
        off = F.abs(F.col("rank") - share)
        order = F.when(off <= tolerance, F.struct(F.lit(0).alias("k"), off.alias("v"))).when(
            F.col("rank") >= share, F.struct(F.lit(1).alias("k"), F.col("rank").alias("v"))).otherwise(
            F.struct(F.lit(2).alias("k"), off.alias("v")))
        return F.min_by("days", order)

    return ranked.groupBy("legacy_az_id").agg(F.sum("count").alias("n"), at(0.5).alias("p50"), at(0.9).alias("p90"))


def filter_context_demo(star: DataFrame, bands: list[str] = ("18-39", "40-64")) -> DataFrame:
    """Abnormal share by sex under an age-band slicer, next to the result count over all bands."""
    return measure_eval(
        star,
        ["result_count", "abnormal_pct", MeasureSpec("result_count", {"age_band": AGE_BANDS}, "result_count_all_bands")],
        by=["sex"],
        where={"age_band": list(bands)},
    )


# ---- jobs over the input tables ----------------------------------------------------------

def _as_job(fn):
    def job(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
        star, _ = first_load_star(spark, base_dir)
        return fn(star, **kw)

    job.__name__ = fn.__name__ + "_report"
    job.__doc__ = fn.__doc__
    return job


overview_cards_report = _as_job(overview_cards)
results_by_visit_date_report = _as_job(results_by_visit_date)
results_by_age_band_report = _as_job(results_by_age_band)
payer_mix_report = _as_job(payer_mix)
abnormal_pct_by_sex_report = _as_job(abnormal_pct_by_sex)
age_band_page_filter_report = _as_job(age_band_page_filter)
turnaround_cards_report = _as_job(turnaround_cards)
results_by_tat_band_report = _as_job(results_by_tat_band)
avg_turnaround_by_date_report = _as_job(avg_turnaround_by_date)
turnaround_by_test_report = _as_job(turnaround_by_test)
abnormal_cards_report = _as_job(abnormal_cards)
abnormal_by_test_report = _as_job(abnormal_by_test)
abnormal_by_age_band_sex_report = _as_job(abnormal_by_age_band_sex)
abnormal_by_payer_type_report = _as_job(abnormal_by_payer_type)
results_by_map_status_report = _as_job(results_by_map_status)
date_hierarchy_rollup_report = _as_job(date_hierarchy_rollup)
approx_distinct_patients_monthly_report = _as_job(approx_distinct_patients_monthly)
approx_turnaround_percentiles_report = _as_job(approx_turnaround_percentiles)
filter_context_report = _as_job(filter_context_demo)


def analytics_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    star, _ = first_load_star(spark, base_dir)
    return analytics_monthly(star).select(
        "year", "month", "legacy_az_id", "test_name", "loinc_code", "payer_type", "results", "visits", "answered",
        "abnormal", "critical", "tat_sum", "tat_count",
    )


def results_by_result_date_report(spark: SparkSession, base_dir: str) -> DataFrame:
    star, _ = first_load_star(spark, base_dir, use_date="result")
    return results_by_result_date(star)


def mapping_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, lf = first_load_star(spark, base_dir)
    return mapping_coverage(lf.dim_test, lf.facts)

