"""Copies of the warehouse: only changed blocks are written, and the stores agree afterwards."""

from pyspark.sql import functions as F

from labwise.plans import warehouse as w

BLOCK = 100


def changed_answers(t, folder):
    """The legacy tables with another answer at one visit."""
    for name in ("legacy_tests", "legacy_payers", "legacy_persons", "legacy_visits", "legacy_results", "legacy_test_map", "lab_tests"):
        df = getattr(t, name)
        if name == "legacy_results":
            df = df.withColumn("answer", F.when(F.col("visit_no") == 100150, F.lit("changed")).otherwise(F.col("answer")))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def fact_blocks(spark, root):
    return {part: path for table, part, path in w.Warehouse(spark, root).entries() if table == "fact_lab_result"}


def test_copy_rewrites_only_changed_blocks(spark, small, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    loaded = w.run_load(spark, small, source, run_id=1, fact_block=BLOCK).counters["results_inserted"]
    first = w.copy_warehouse(spark, source, target, BLOCK).first()
    assert tuple(first) == (0, 1, loaded, loaded, 0)
    before = fact_blocks(spark, target)
    assert len(before) > 2
    assert w.differing_blocks(w.Warehouse(spark, source), w.Warehouse(spark, target), BLOCK).isEmpty()

    changed = w.run_load(spark, changed_answers(w.Tables(spark, small), str(tmp_path / "tables")), source, run_id=2, full_reload=True, fact_block=BLOCK).counters
    assert changed["results_inserted"] == 0 < changed["results_updated"]
    differ = w.differing_blocks(w.Warehouse(spark, source), w.Warehouse(spark, target), BLOCK).collect()
    assert [r.visit_block for r in differ] == [1001] and differ[0].rows == differ[0].copied_rows > 0

    second = w.copy_warehouse(spark, source, target, BLOCK).first()
    assert tuple(second) == (1, 2, changed["results_updated"], 0, changed["results_updated"])
    after = fact_blocks(spark, target)
    assert {b for b in after if after[b] != before.get(b)} == {1001} and set(after) == set(before)
    assert w.differing_blocks(w.Warehouse(spark, source), w.Warehouse(spark, target), BLOCK).isEmpty()

    assert tuple(w.copy_warehouse(spark, source, target, BLOCK).first()) == (2, 2, 0, 0, 0)
    assert fact_blocks(spark, target) == after
    assert {r.severity for r in w.Warehouse(spark, target).read("reject_row").collect()} <= {"Rejected", "Warning"}
