"""Releasing results: finished requisitions get a report version, and the clinic that ordered gets a message.

A message is a JSON Bundle with a DiagnosticReport for each ordered test, followed by its
Observations. It depends on the released results alone, so its hash tells whether the
clinic has them already.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.operators.joins import bounded_broadcast
from labwise.operators.keys import continue_keys
from labwise.plans import labops
from labwise.plans.orders import CONFIDENTIALITY, LOCAL, LOINC, clinic_system
from labwise.plans.warehouse import PublishConflict, Warehouse
from labwise.session import configure, new_work_dir, stored
from labwise.sources.tables import Tables

UNITS = "http://unitsofmeasure.org"
FLAGS = "http://terminology.hl7.org/CodeSystem/v3-ObservationInterpretation"

TABLES = {
    "report": "requisition_id long, version int, report_status string, released int",
    "result_status": "requisition_id long, result_id long, status string",
    "message": "message_id long, requisition_id long, clinic string, body string, content_sha256 string, attempts int",
}


def released_results(items: DataFrame, releases: DataFrame) -> DataFrame:
    """The latest entry of each released result, with the status that ``releases`` gives to preliminary ones."""
    latest = labops.latest_entries(items).join(releases.select("requisition_id", "result_status"), "requisition_id", "left")
    status = F.when(F.col("status") == "Preliminary", F.col("result_status")).otherwise(F.col("status"))
    return latest.withColumn("status", status).filter("status in ('Final', 'Corrected')").drop("result_status")


def _entry(kind: str, url: Column, resource: Column) -> Column:
    """An entry of the Bundle as JSON text; missing values leave their field out."""
    request = F.struct(F.lit("POST").alias("method"), F.lit(kind).alias("url"))
    return F.to_json(F.struct(url.alias("fullUrl"), resource.alias("resource"), request.alias("request")))


def _coded(system: str, code: Column, *more: Column) -> Column:
    return F.when(code.isNotNull(), F.struct(F.lit(system).alias("system"), code.alias("code"), *more))


def observations(items: DataFrame, results: DataFrame, flags: DataFrame, tests: DataFrame) -> DataFrame:
    """An Observation for each analyte of ``items`` that has a result: ``item_id``, ``position``, ``url``, ``corrected`` and ``entry``."""
    newest = results.groupBy("item_id", F.col("test_id").alias("analyte_test_id")).agg(
        F.max_by(F.struct("result_id", "value_numeric", "value_text", "unit_code", "status"), F.struct("resulted_at", "result_id")).alias("r"))
    names = tests.select(F.col("test_id").alias("analyte_test_id"), "code", "loinc_code", "name_en")
    rows = labops.expand_items(items, tests).select("item_id", "analyte_test_id", "position").join(newest, ["item_id", "analyte_test_id"])
    rows = rows.join(names, "analyte_test_id").join(
        flags.select(F.col("result_id").alias("flagged"), "flag", "ref_text"), F.col("r.result_id") == F.col("flagged"), "left")
    name, value = F.col("name_en").alias("display"), F.col("r.value_numeric")
    corrected = F.col("r.status") == "Corrected"
    url = F.format_string("urn:uuid:obs-%d-%d", "item_id", "analyte_test_id")
    codings = F.filter(F.array(_coded(LOINC, F.col("loinc_code"), name), _coded(LOCAL, F.col("code"), name)), lambda c: c.isNotNull())
    resource = F.struct(
        F.lit("Observation").alias("resourceType"), F.when(corrected, "corrected").otherwise("final").alias("status"),
        F.struct(codings.alias("coding"), F.col("name_en").alias("text")).alias("code"),
        F.when(value.isNotNull(), F.struct(value.alias("value"), F.col("r.unit_code").alias("unit"), F.lit(UNITS).alias("system"), F.col("r.unit_code").alias("code")))
        .alias("valueQuantity"),
        F.when(value.isNull(), F.col("r.value_text")).alias("valueString"),
        F.when(F.col("flag").isNotNull(), F.array(F.struct(F.array(_coded(FLAGS, F.col("flag"))).alias("coding")))).alias("interpretation"),
        F.when(F.col("ref_text").isNotNull(), F.array(F.struct(F.col("ref_text").alias("text")))).alias("referenceRange"),
    )
    return rows.select("item_id", "position", url.alias("url"), corrected.alias("corrected"), _entry("Observation", url, resource).alias("entry"))


def result_messages(t: Tables, releases: DataFrame) -> DataFrame:
    """A message for each requisition of an electronic order with released results, as they stand after ``releases``.

    It covers what the clinic ordered and neither side has withdrawn. Returns ``requisition_id``, ``clinic``,
    ``reports``, ``observations``, ``content_sha256`` and ``body``.
    """
    heads = t.requisitions.filter("state = 'Accepted' and source_clinic is not null")
    ordered = heads.select("requisition_id", "source_clinic", "label", F.inline("ordered")).filter("cancelled_at is null")
    ordered = ordered.groupBy("requisition_id", "source_clinic", "label", "test_id").agg(F.min("service_request").alias("service_request"))
    # A test entered twice is reported once.
    live = t.requisition_items.filter("item_status != 'Cancelled'").groupBy("requisition_id", "requisition_no", "test_id").agg(F.min("item_id").alias("item_id"))
    chosen = stored(ordered.join(live, ["requisition_id", "test_id"]), "ordered-items")
    items = t.requisition_items.join(chosen.select("item_id"), "item_id", "left_semi")
    tests = bounded_broadcast(t.lab_tests)
    found = observations(items, released_results(items, releases), labops.flagged_results(t), tests).groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "url", "corrected", "entry"))).alias("found"))
    rows = chosen.join(found, "item_id").join(tests.select("test_id", "code", "name_en"), "test_id")
    url = F.format_string("urn:uuid:report-%d", "item_id")
    named = lambda system, value: F.struct(system.alias("system"), value.alias("value"))
    resource = F.struct(
        F.lit("DiagnosticReport").alias("resourceType"),
        F.when(F.exists("found.corrected", lambda c: c), "corrected").otherwise("final").alias("status"),
        F.when(F.col("label").isNotNull(), F.struct(F.array(_coded(CONFIDENTIALITY, F.col("label"))).alias("security"))).alias("meta"),
        F.array(named(F.lit("urn:lab:accession"), F.concat_ws("-", "requisition_no", "code"))).alias("identifier"),
        F.when(F.col("service_request").isNotNull(), F.array(F.struct(named(
            clinic_system(F.col("source_clinic"), "service-request"), F.col("service_request")).alias("identifier")))).alias("basedOn"),
        F.struct(F.col("name_en").alias("text")).alias("code"),
        F.transform("found.url", lambda u: F.struct(u.alias("reference"))).alias("result"),
    )
    entries = F.concat(F.array(_entry("DiagnosticReport", url, resource)), F.col("found.entry"))
    whole = rows.groupBy("requisition_id", F.col("source_clinic").alias("clinic")).agg(
        F.count("*").cast("int").alias("reports"), F.sum(F.size("found")).cast("int").alias("observations"),
        F.sort_array(F.collect_list(F.struct("item_id", entries.alias("entries")))).alias("items"))
    body = F.concat(F.lit('{"resourceType":"Bundle","type":"transaction","entry":['), F.array_join(F.flatten("items.entries"), ","), F.lit("]}"))
    return whole.withColumn("body", body).select("requisition_id", "clinic", "reports", "observations", F.sha2("body", 256).alias("content_sha256"), "body")


def release_and_queue(t: Tables, root: str, attempts: int = 3) -> DataFrame:
    """Release what is complete and queue the messages that clinics don't have yet, in one change set.

    The store at ``root`` gets the report versions, the new status of each result and the messages.
    A requisition that an earlier run released is left alone, and a message with unchanged content isn't
    queued again. Returns each release, with its ``message_id`` if there is a clinic to tell.
    """
    for attempt in range(attempts):
        store = Warehouse(t.spark, root, TABLES)
        releases = labops.release_reports_of(t.requisition_items, bounded_broadcast(t.lab_tests))
        every = stored(releases, "releases")
        new = every.join(store.read("report").select("requisition_id", "version"), ["requisition_id", "version"], "left_anti")
        statuses = labops.latest_entries(t.requisition_items).filter("status = 'Preliminary'").join(new, "requisition_id").select(
            "requisition_id", "result_id", F.col("result_status").alias("status"))
        known = store.read("message")
        fresh = result_messages(t, every).join(known.select("requisition_id", "content_sha256"), ["requisition_id", "content_sha256"], "left_anti")
        queued = stored(continue_keys(known, "message_id", fresh, ["requisition_id"], "message_id").withColumn("attempts", F.lit(0)), "messages")
        folder = f"release-{uuid.uuid4().hex[:8]}"
        changes = {"report": new, "result_status": statuses, "message": queued}
        try:
            store.publish(store.entries() + [(table, None, store.write(df, folder, table)) for table, df in changes.items()])
            return new.join(queued.select("requisition_id", "clinic", "message_id"), "requisition_id", "left").drop("result_status")
        except PublishConflict:
            if attempt + 1 == attempts:
                raise


def result_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message for each electronic order with released results, once all complete requisitions are released."""
    t = Tables(configure(spark), base_dir)
    return result_messages(t, stored(labops.release_reports_of(t.requisition_items, bounded_broadcast(t.lab_tests)), "releases"))


def result_release_and_outbound(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release and queue everything, into a new store."""
    return release_and_queue(Tables(configure(spark), base_dir), new_work_dir(spark, "release"))
