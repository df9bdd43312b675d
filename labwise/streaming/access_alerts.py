"""Streaming alerts on electronic-order views made without an open override.

The access log is read as a stream twice: views and valid overrides. A
stream-stream LEFT OUTER join on (user, entity) with the time condition
``override <= view <= override + 1 hour`` and watermarks on both sides bounds
the join state to the lateness limit (2 hours by default). A view that no
override covered by the time its watermark passes is emitted as an alert;
overrides arriving late but within the limit still suppress it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.plans.governance import order_views, override_window_of, valid_overrides
from labwise.session import configure, new_work_dir
from labwise.sources.tables import SCHEMAS, table_files


def alert_stream(log_stream: DataFrame, log_stream2: DataFrame, lateness: str = "2 hours",
                 window: str = "1 hour") -> DataFrame:
    views = order_views(log_stream).select(
        "audit_id", "user_id", "entity_id", "occurred_at").withWatermark("occurred_at", lateness)
    overrides = valid_overrides(log_stream2).select(
        F.col("user_id").alias("o_user"), F.col("entity_id").alias("o_entity"),
        F.col("occurred_at").alias("override_at"), F.col("audit_id").alias("override_id")).withWatermark(
        "override_at", lateness)
    joined = views.join(
        overrides,
        (F.col("user_id") == F.col("o_user")) & (F.col("entity_id") == F.col("o_entity"))
        & (F.col("override_at") <= F.col("occurred_at"))
        & (F.col("occurred_at") <= F.col("override_at") + F.expr(f"INTERVAL {window}")),
        "leftOuter",
    )
    return joined.filter(F.col("override_id").isNull()).select("audit_id", "user_id", "entity_id", "occurred_at")


def run_alerts(spark: SparkSession, source_dir: str, work_dir: str) -> tuple[str, str]:
    """Run the stream over what has arrived; returns the sink and the watermark at which it stopped."""
    def read():
        return spark.readStream.schema(SCHEMAS["access_log"]).parquet(table_files(source_dir, "access_log"))

    out = f"{work_dir}/alerts"
    query = (
        alert_stream(read(), read()).writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    marks = [p["eventTime"].get("watermark") for p in query.recentProgress if p.get("eventTime")]
    return out, max((m for m in marks if m), default="1970-01-01T00:00:00.000Z")


def open_alerts(log: DataFrame, watermark: str) -> DataFrame:
    """Alerts for the views that the stream still held when it stopped: those from its watermark on."""
    since = F.lit(watermark).cast("timestamp") - F.expr("INTERVAL 2 HOURS")
    recent = log.filter(F.col("occurred_at") >= since)
    alerts = override_window_of(recent).filter("not open").select("audit_id")
    views = order_views(recent).filter(F.col("occurred_at") >= F.lit(watermark).cast("timestamp"))
    return views.join(alerts, "audit_id").select("audit_id", "user_id", "entity_id", "occurred_at")


def restricted_access_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    out, watermark = run_alerts(spark, base_dir, new_work_dir(spark, "access-alerts"))
    streamed = spark.read.schema("audit_id long, user_id long, entity_id string, occurred_at timestamp").parquet(out)
    log = spark.read.schema(SCHEMAS["access_log"]).parquet(f"{base_dir}/access_log.parquet")
    return streamed.unionByName(open_alerts(log, watermark)).dropDuplicates(["audit_id"])
