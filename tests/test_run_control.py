"""Loads of the warehouse that meet each other."""

import datetime as dt

import pytest

from labwise.plans import warehouse as w

NOW = dt.datetime(2026, 5, 4, 3)


def log(spark, root):
    return {r.run_id: (r.status, r.message) for r in w.Warehouse(spark, root).read("load_run").collect()}


def test_a_second_load_is_refused_while_one_runs(spark, small, tmp_path):
    root = str(tmp_path / "store")
    w.begin_run(w.Warehouse(spark, root), 1, NOW)
    assert log(spark, root) == {1: ("Running", None)}
    with pytest.raises(w.RunRefused):
        w.run_load(spark, small, root, run_id=2, now=NOW + dt.timedelta(minutes=119))
    assert log(spark, root) == {1: ("Running", None)}


def test_an_abandoned_load_is_closed(spark, tmp_path):
    root = str(tmp_path / "store")
    w.begin_run(w.Warehouse(spark, root), 1, NOW)
    w.begin_run(w.Warehouse(spark, root), 2, NOW + dt.timedelta(hours=3))
    assert log(spark, root) == {1: ("Failed", "Abandoned (no end recorded)"), 2: ("Running", None)}


def test_of_two_loads_that_start_at_once_one_is_refused(spark, tmp_path):
    """Both have read the log before either of them has written to it."""
    root = str(tmp_path / "store")
    first, second = w.Warehouse(spark, root), w.Warehouse(spark, root)
    assert first.entries() == second.entries() == []
    w.begin_run(first, 1, NOW)
    with pytest.raises(w.RunRefused):
        w.begin_run(second, 2, NOW)
    assert log(spark, root) == {1: ("Running", None)}


def test_a_failed_load_leaves_the_tables_and_says_why(spark, tmp_path):
    root = str(tmp_path / "store")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        w.run_load(spark, str(tmp_path / "nothing"), root, run_id=1, now=NOW)
    status, message = log(spark, root)[1]
    assert status == "Failed" and "PATH_NOT_FOUND" in message
    assert {table for table, _, _ in w.Warehouse(spark, root).entries()} == {"load_run"}
