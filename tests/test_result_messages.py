"""Messages to clinics, read back and compared with the results they came from."""

import json

from pyspark.sql import functions as F

from labwise.plans import labops, result_messages as rm
from labwise.plans.warehouse import Warehouse
from labwise.sources.tables import Tables


def test_messages_read_back_as_the_released_results(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    releases = labops.release_reports_of(t.requisition_items, t.lab_tests)
    found = {r.requisition_id: r for r in rm.result_bundles(spark, t.base_dir).collect()}
    results = {}
    for r in rm.released_results(t.requisition_items, releases).collect():
        key = (r.item_id, r.test_id)
        if key not in results or (r.resulted_at, r.result_id) > (results[key].resulted_at, results[key].result_id):
            results[key] = r
    flags = {r.result_id: r for r in labops.flagged_results(t).collect()}
    panels = {r.test_id: list(r.panel_members or []) or [r.test_id] for r in t.lab_tests.collect()}
    items = {}
    for r in t.requisition_items.filter("item_status != 'Cancelled'").select("requisition_id", "test_id", "item_id").collect():
        items[r.requisition_id, r.test_id] = min(r.item_id, items.get((r.requisition_id, r.test_id), r.item_id))

    seen = 0
    for head in t.requisitions.filter("state = 'Accepted' and source_clinic is not null").collect():
        expected = {}
        for test in {o.test_id: o for o in reversed(head.ordered) if o.cancelled_at is None}:
            item = items.get((head.requisition_id, test))
            told = [results[item, a] for a in panels[test] if (item, a) in results]
            if told:
                expected[f"urn:uuid:report-{item}"] = told
        if not expected:
            assert head.requisition_id not in found
            continue
        message = found[head.requisition_id]
        entries = {e["fullUrl"]: e["resource"] for e in json.loads(message.body)["entry"]}
        reports = {url: r for url, r in entries.items() if r["resourceType"] == "DiagnosticReport"}
        assert message.reports == len(reports) and message.observations == len(entries) - len(reports)
        assert reports.keys() == expected.keys()
        for url, report in reports.items():
            assert (head.label is None) == ("meta" not in report)
            for reference, r in zip(report["result"], expected[url], strict=True):
                seen += 1
                o = entries[reference["reference"]]
                assert o["status"] == ("corrected" if r.status == "Corrected" else "final")
                assert (o.get("valueQuantity", {}).get("value"), o.get("valueString")) == (
                    (float(r.value_numeric), None) if r.value_numeric is not None else (None, r.value_text))
                flag = flags[r.result_id].flag if r.result_id in flags else None
                assert (o["interpretation"][0]["coding"][0]["code"] if "interpretation" in o else None) == flag
    assert seen > 100


def test_release_happens_once_and_unchanged_messages_are_not_queued_again(spark, small, tmp_path):
    t, root = Tables(spark, small), str(tmp_path / "store")
    first = rm.release_and_queue(t, root).collect()
    store = Warehouse(spark, root, rm.TABLES)
    messages = store.read("message")
    assert len(first) == store.read("report").count() > 0 and messages.count() > 0
    assert store.read("result_status").count() == sum(r.released for r in first)
    assert rm.release_and_queue(t, root).count() == 0
    assert Warehouse(spark, root, rm.TABLES).read("message").count() == messages.count()

    told = messages.agg(F.min("requisition_id")).first()[0]  # one result of this requisition is corrected
    values = F.transform("results", lambda r: r.withField("value_text", F.lit("made up for the test")).withField("value_numeric", F.lit(None).cast("decimal(18,6)")))
    corrected = Tables(spark, small)
    corrected.requisition_items = t.requisition_items.withColumn("results", F.when(F.col("requisition_id") == told, values).otherwise(F.col("results")))
    rm.release_and_queue(corrected, root)
    again = Warehouse(spark, root, rm.TABLES).read("message").groupBy("requisition_id").count().filter("count > 1").collect()
    assert [(r.requisition_id, r["count"]) for r in again] == [(told, 2)]
