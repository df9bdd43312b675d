"""Reporting measures over the star schema, and their evaluation under a filter context.

A measure is an aggregate Column usable under any grouping. ``measure_eval``
reproduces the report engine's filter context: slicer filters apply to every
measure, except that a measure carrying its own filter on a column replaces the
slicer filter on that same column.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labwise.functions.cleaning import tat_band_label, tat_band_order
from labwise.operators.joins import bounded_broadcast


def _ratio(num: Column, den: Column) -> Column:
    """Division that is NULL when the divisor is 0 (the report engine's DIVIDE)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# Measure name -> builder of its aggregate Column (built lazily: Columns need a session).
MEASURES = {
    "result_count": lambda: F.count(F.lit(1)),
    "visits": lambda: F.countDistinct("visit_no"),
    "patients": lambda: F.countDistinct("patient_hash"),
    "answered_results": lambda: _count_if(F.col("has_answer")),
    "answered_pct": lambda: _ratio(_count_if(F.col("has_answer")), F.count(F.lit(1))),
    "abnormal_results": lambda: _count_if(F.col("is_abnormal")),
    "abnormal_pct": lambda: _ratio(_count_if(F.col("is_abnormal")), _count_if(F.col("has_answer"))),
    "critical_results": lambda: _count_if(F.col("is_critical")),
    "avg_turnaround_days": lambda: F.avg("turnaround_days").cast("double"),
    "results_with_turnaround": lambda: F.count("turnaround_days"),
    "same_day_pct": lambda: _ratio(_count_if(F.col("turnaround_days") == 0), F.count("turnaround_days")),
    "loinc_mapped_pct": lambda: _ratio(_count_if(F.col("map_status") != "Unmapped"), F.count(F.lit(1))),
}


def measure(name: str, alias: str | None = None) -> Column:
    return MEASURES[name]().alias(alias or name)


def star_join(facts: DataFrame, dim_test: DataFrame, dim_patient: DataFrame, dim_payer: DataFrame,
              use_date: str = "visit", tests_bound: DataFrame | None = None,
              payers_bound: DataFrame | None = None) -> DataFrame:
    """Facts with the attributes of their dimensions (many-to-one, single direction).

    ``use_date`` picks the active date relationship: ``visit`` (default) or
    ``result`` (the inactive answer-date relationship) as ``report_date``.
    Test and payer dimensions are catalog-sized and broadcast after a size check;
    the patient dimension grows with the data and joins by shuffle.
    """
    tests = bounded_broadcast(dim_test.select(
        F.col("legacy_az_id").alias("test_az_id"), "test_name", "loinc_code", "map_status", "is_panel"
    ), tests_bound)
    payers = bounded_broadcast(dim_payer.select("legacy_payer_id", "payer_name", "payer_type"), payers_bound)
    star = (
        facts.join(tests, "test_az_id", "left")
        .join(payers, "legacy_payer_id", "left")
        .join(dim_patient.select("patient_hash", "sex"), "patient_hash", "left")
    )
    date_col = "visit_date" if use_date == "visit" else "result_date"
    return star.withColumn("report_date", F.col(date_col)).withColumn(
        "tat_band_order", tat_band_order("turnaround_days")
    ).withColumn("tat_band", tat_band_label("tat_band_order"))


@dataclass
class MeasureSpec:
    """A named measure with optional own filters {column: allowed values}."""

    name: str
    filters: dict[str, list] = field(default_factory=dict)
    alias: str | None = None


def _apply_filters(df: DataFrame, filters: dict[str, list]) -> DataFrame:
    for col, values in filters.items():
        df = df.filter(F.col(col).isin(list(values)))
    return df


def measure_eval(star: DataFrame, measures: list[str | MeasureSpec], by: list[str] = (),
                 where: dict[str, list] | None = None) -> DataFrame:
    """Evaluate measures grouped by ``by`` under slicer filters ``where``.

    Measures without own filters share one aggregation. A measure with its own
    filter on column ``c`` is evaluated with the slicer filter on ``c`` removed
    and its own filter applied, then joined on the grouping columns.
    """
    where = dict(where or {})
    by = list(by)
    specs = [m if isinstance(m, MeasureSpec) else MeasureSpec(m) for m in measures]
    plain = [s for s in specs if not s.filters]
    filtered = [s for s in specs if s.filters]

    def agg(df: DataFrame, group: list[MeasureSpec]) -> DataFrame:
        exprs = [measure(s.name, s.alias) for s in group]
        return df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)

    base = _apply_filters(star, where)
    parts = [agg(base, plain)] if plain else []
    for s in filtered:
        context = {k: v for k, v in where.items() if k not in s.filters}
        context.update(s.filters)
        parts.append(agg(_apply_filters(star, context), [s]))
    result = parts[0]
    for p in parts[1:]:
        # Groups present under one context and not another still appear (NULL measure).
        result = _join_groups(result, p, by) if by else _one_row_join(result, p)
    return result


def _join_groups(a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    """Full outer join on the groups, in which NULL is a group like any other."""
    b = b.withColumnsRenamed({c: f"_{c}" for c in by})
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
    joined = a.join(b, same, "full_outer")
    rest = [c for c in (*a.columns, *b.columns) if c not in by and c not in {f"_{g}" for g in by}]
    return joined.select(*[F.coalesce(c, f"_{c}").alias(c) for c in by], *rest)


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    a1 = a.withColumn("_one", F.lit(1))
    b1 = b.withColumn("_one", F.lit(1))
    return a1.join(b1, "_one").drop("_one")
