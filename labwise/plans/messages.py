"""Queues of outgoing messages: what is due, and when a failed one is tried again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.functions.calendar import utc_instant
from labwise.functions.identity import retry_backoff_seconds
from labwise.plans.governance import latest_versions
from labwise.session import configure
from labwise.sources.tables import Tables

NOW = dt.datetime(2026, 10, 31)


def _due(now: dt.datetime):
    """A message without a next attempt is due at once."""
    return F.coalesce(F.col("next_attempt_at") <= utc_instant(now), F.lit(True))


def due_messages(spark: SparkSession, base_dir: str, now: dt.datetime = NOW, batch: int = 20, attempts: int = 12) -> DataFrame:
    """The next batch of result messages to clinics, oldest first, and when to retry each should it fail again."""
    queue = Tables(configure(spark), base_dir).messages.filter("channel = 'Clinic' and sent_at is null")
    tried = F.coalesce("attempts", F.lit(0))
    wait = F.make_dt_interval(secs=retry_backoff_seconds(tried + 1))
    return queue.filter((tried < attempts) & _due(now)).orderBy("created_at", "message_id").limit(batch).select(
        "message_id", "clinic", "requisition_id", "created_at", "attempts", (utc_instant(now) + wait).alias("retry_at"))


def notifications_due(spark: SparkSession, base_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Queued notifications to send now; booking confirmations need the patient's consent and an address on file."""
    t = Tables(configure(spark), base_dir)
    queue = t.messages.filter("channel in ('Email', 'Sms') and status = 'Queued'").filter(_due(now))
    reachable = latest_versions(t.patient_versions).filter("consent_email and trim(email) <> ''").select("patient_id", F.lit(True).alias("reachable"))
    return queue.join(reachable, "patient_id", "left").filter(
        "template_code is distinct from 'AppointmentConfirmed' or reachable").select(
        "message_id", "channel", "template_code", "language", "recipient", "patient_id", "appointment_id", "created_at")
