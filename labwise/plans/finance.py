"""Documents for the accounting system: patient invoices, receipts, reversals and insured work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.functions.calendar import local_date
from labwise.functions.identity import invoice_reference
from labwise.operators.keys import assign_dense_keys
from labwise.plans.labops import insured_documents, patient_at
from labwise.session import configure, stored
from labwise.sources.tables import Tables

CHUNK = 100


def invoice_documents_of(requisitions: DataFrame, tz: str = "America/Toronto") -> DataFrame:
    """All documents that each patient invoice gives rise to.

    An invoice above zero gives an Invoice; a paid time on a Paid or Refunded one gives a
    Receipt. A refund reverses receipt and invoice, a void invoice only itself.
    """
    inv = requisitions.select(F.inline("invoices")).filter("subtotal > 0").withColumn("tax", F.coalesce("tax", F.lit(0)))
    key = F.concat(F.lit("invoice:"), F.col("invoice_id").cast("string"))
    total = (F.col("subtotal") + F.col("tax")).cast("decimal(12,2)")
    refunded = F.col("status") == "Refunded"

    def document(kind, suffix, at, amount=None, account=None, reverses=None):
        text = lambda v: F.lit(None).cast("string") if v is None else v
        return F.struct(
            F.concat(key, F.lit(suffix)).alias("external_id"), F.lit(kind).alias("doc_type"), F.lit("Patient").alias("party"),
            invoice_reference(F.col("invoice_id")).alias("reference"), text(account).alias("account"),
            (F.lit(None) if amount is None else amount).cast("decimal(12,2)").alias("amount"),
            text(None if account is None else F.when(F.col("tax") > 0, "HST13").otherwise("EXEMPT")).alias("tax_code"),
            local_date(at, tz).alias("doc_date"), text(reverses).alias("reverses"))

    created, paid = F.col("created_at"), F.col("paid_at")
    documents = F.array(
        document("Invoice", "", created, F.col("subtotal"), F.lit("Lab.Uninsured")),
        F.when(paid.isNotNull() & F.col("status").isin("Paid", "Refunded"), document("Receipt", ":paid", paid, total)),
        F.when(refunded, document("Reversal", ":refund", F.coalesce(paid, created), reverses=F.concat(key, F.lit(":paid")))),
        F.when(refunded | (F.col("status") == "Void"), document("Reversal", ":void", created, reverses=key)),
    )
    return inv.select(F.inline(F.filter(documents, lambda d: d.isNotNull())))


def invoice_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_documents_of(Tables(configure(spark), base_dir).requisitions)


def all_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of patient invoices and of insured work."""
    return invoice_documents(spark, base_dir).unionByName(insured_documents(spark, base_dir), allowMissingColumns=True)


def pending_of(documents: DataFrame, sent: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Documents without an export mark, numbered into chunks of ``chunk`` from 0."""
    left = documents.join(sent.select("external_id").distinct(), "external_id", "left_anti")
    return assign_dense_keys(left, ["external_id"], "number").withColumn("chunk", F.floor((F.col("number") - 1) / chunk)).drop("number")


def export_marks(requisitions: DataFrame) -> DataFrame:
    """When the accounting accepted each document."""
    return requisitions.select(F.inline("exported"))


def pending_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    marks = export_marks(Tables(configure(spark), base_dir).requisitions)
    return pending_of(all_documents(spark, base_dir), marks)


def finance_document_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the pending documents chunk by chunk for the accounting to fetch, then their marks.

    Returns the marks of all documents, old ones with their own time. Exporting again with
    these marks finds nothing left.
    """
    old = export_marks(Tables(configure(spark), base_dir).requisitions)
    sent = stored(pending_documents(spark, base_dir), "finance-documents")
    new = sent.select("external_id", F.current_timestamp().alias("sent_at"), "chunk")
    return stored(old.unionByName(new, allowMissingColumns=True), "finance-marks")


def draft_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim headers for the health plan: the patient's card when the requisition came in, and the referring number.

    Patients without a card then have no claim.
    """
    t = Tables(configure(spark), base_dir)
    accepted = t.requisitions.filter("state = 'Accepted'")
    card = patient_at(accepted, t.patient_versions, "submitted_at")
    return accepted.join(card, "requisition_id").filter("pv.health_card_number is not null").select(
        "requisition_id", "patient_id", "pv.health_card_number", "pv.health_card_version",
        F.col("billing_number").alias("referring_number"), local_date(F.col("submitted_at")).alias("service_date"), F.lit("Draft").alias("status"))
