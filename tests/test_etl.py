"""Warehouse invariants on the smallest tables: counters add up, keys once, idempotent second run."""

import duckdb
from pyspark.sql import functions as F

from labwise.plans import governance, legacy_queries, warehouse as w
from labwise.plans.sql import ORACLE
from labwise.session import new_work_dir


def test_outcomes_add_up(spark, small):
    c = legacy_queries.classify_legacy_results(spark, small)
    total = c.count()
    assert c.select("source_key").distinct().count() == total
    by = {r.outcome: r["count"] for r in c.groupBy("outcome").count().collect()}
    assert sum(by.values()) == total and set(by) <= {"Load", "Skipped", "Rejected"}
    facts = legacy_queries.fact_lab_result_build(spark, small)
    assert facts.count() == by["Load"]


def test_first_and_second_run(spark, small):
    root = new_work_dir(spark, "test-wh")
    first = w.run_load(spark, small, root, run_id=1)
    c = first.counters
    assert c["results_extracted"] == c["results_inserted"] + c["results_skipped"] + c["results_rejected"]
    wh = w.Warehouse(spark, root)
    facts = wh.read("fact_lab_result")
    assert facts.count() == facts.select("result_key").distinct().count() == c["results_inserted"]
    assert facts.join(wh.read("dim_test"), "test_key", "left_anti").count() == 0
    assert facts.join(wh.read("dim_patient"), "patient_key", "left_anti").count() == 0
    before = facts.select("source_key", "value_text", "value_si").collect()
    second = w.run_load(spark, small, root, run_id=2)
    assert second.counters["results_inserted"] == 0 and second.counters["results_updated"] == 0
    assert second.new_mark == first.new_mark
    after = w.Warehouse(spark, root).read("fact_lab_result").select("source_key", "value_text", "value_si").collect()
    assert sorted(before) == sorted(after)


def _duck(small, names):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{small}/{n}.parquet')")
    return con


def _values(df):
    """Sorted rows of a pandas frame; instants in UTC, missing values as None."""
    for c in df.columns[[str(t).startswith("datetime64") for t in df.dtypes]]:
        df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None) if df[c].dt.tz else df[c]
    return sorted(map(str, df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)))


def test_oracle_sql(spark, small):
    con = _duck(small, ["access_log", "legacy_results", "patient_versions"])
    jobs = {"access_report": governance.access_report, "detect_legacy_panels": legacy_queries.detect_legacy_panels,
            "patient_history_intervals": governance.patient_history_intervals}
    for name, job in jobs.items():
        expected = con.execute(ORACLE[name]).fetchdf()
        got = job(spark, small).toPandas()
        assert list(got.columns) == list(expected.columns), name
        assert len(got) > 0 and _values(got) == _values(expected), name


def test_override_window_matches_brute_force(spark, small):
    log = spark.read.parquet(f"{small}/access_log.parquet")
    fast = governance.override_window_of(log)
    views = governance.order_views(log).alias("v")
    ov = governance.valid_overrides(log).alias("o")
    brute = views.join(ov, (F.col("v.user_id") == F.col("o.user_id")) & (F.col("v.entity_id") == F.col("o.entity_id"))
                       & (F.col("o.occurred_at") <= F.col("v.occurred_at"))
                       & (F.col("v.occurred_at") <= F.col("o.occurred_at") + F.expr("INTERVAL 1 HOUR")))
    best = brute.groupBy(F.col("v.audit_id").alias("audit_id")).agg(
        F.max_by(F.col("o.audit_id"), F.struct(F.col("o.occurred_at"), F.col("o.audit_id"))).alias("brute_id"))
    joined = fast.filter("open").join(best, "audit_id", "full_outer")
    assert joined.filter(~F.col("override_id").eqNullSafe(F.col("brute_id"))).count() == 0
    assert fast.filter("open").count() == best.count()
