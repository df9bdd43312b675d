"""Steps that must not deal the rows of large tables again."""

from pyspark.sql import functions as F

from labwise.operators.keys import number_in_place
from labwise.plans import warehouse as w
from labwise.plans.legacy_etl import staged_results
from labwise.session import stored
from made_up import rows, write_tables


def test_results_are_dealt_once_on_their_way_into_stored_facts(spark, tmp_path):
    lab = write_tables(spark, tmp_path, legacy_results=("visit_no az_id child_az_id row row2 answer", (1, 1, 1, 1, 0, "5"), (1, 1, 1, 1, 0, "5")))
    results = staged_results(w.Tables(spark, lab))
    facts = spark.createDataFrame([], w.SCHEMAS["fact_lab_result"])
    source = results.select(*w.FACT_KEY, *[F.lit(None).cast(f.dataType).alias(f.name) for f in facts.schema if f.name not in w.FACT_KEY])
    source = source.drop("result_key", "load_run_id", "updated_run_id")
    merged = w.merge_facts(stored(facts, "facts"), source.hint("merge"), 1)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan  # the results and the stored facts, once each
    assert rows(merged, "source_key", "action") == [("1/1/1/1/0", "INSERT")]


def test_keys_without_gaps(spark):
    df = stored(spark.range(0, 100, 1, 7), "ids")
    keyed = number_in_place(df.filter("id % 3 = 0"), "key")
    assert sorted(r.key for r in keyed.collect()) == list(range(1, 35))


def test_blocks_are_written_without_sorting_rows(spark, tmp_path):
    spark.sql(f"create table facts_in_blocks (answer string, visit_block int) using parquet partitioned by (visit_block) location '{tmp_path}/facts'")
    try:
        plan = spark.sql("explain insert into facts_in_blocks select string(id), int(id % 3) from range(9)").first()[0]
    finally:
        spark.sql("drop table facts_in_blocks")
    assert "InsertInto" in plan and "Sort" not in plan, plan


def test_results_are_dealt_among_more_tasks_the_more_there_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("labwise.session.ROWS_PER_TASK", 2, raising=False)
    lab = write_tables(spark, tmp_path, legacy_results=("visit_no az_id child_az_id row row2 answer", *[(v, 1, 1, 1, 0, "5") for v in range(1, 21)]))
    t = w.Tables(spark, lab)
    assert staged_results(t).rdd.getNumPartitions() == 10
    assert staged_results(t, stored_facts=20).rdd.getNumPartitions() == 20
    assert staged_results(t, from_visit_no=18).count() == 2


def test_copied_facts_are_merged_by_more_tasks_the_more_there_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("labwise.session.ROWS_PER_TASK", 5, raising=False)
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    for run in (1, 2):
        values = {"visit_no": F.col("id"), "result_key": F.col("id") + 1, "load_run_id": F.lit(1), "updated_run_id": F.lit(run)}
        facts = spark.range(40).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in w.SCHEMAS["fact_lab_result"]])
        wh = w.Warehouse(spark, source)
        wh.publish([("fact_lab_result", 0, wh.write(facts, f"r{run}", "fact_lab_result")),
                    ("load_run", None, wh.write(w._run_row(spark, run_id=run, status="Succeeded"), f"r{run}", "load_run"))])
        copied = w.copy_warehouse(spark, source, target).first()
    assert tuple(copied) == (1, 2, 40, 0, 40)
    copy = w.Warehouse(spark, target).read("fact_lab_result")
    assert copy.count() == 40 and len(copy.inputFiles()) > 4  # the session deals rows among four tasks
