"""Declared schemas of the input tables and a reader that enforces them.

The library never infers a schema: each table is read with its declared
``StructType`` so that a renamed or retyped upstream column fails at the scan
instead of deep inside a job. Parquet keeps column pruning and predicate
pushdown with a user schema, so a job that selects two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_H = T.ShortType()
_B = T.BooleanType()
_TS = T.TimestampType()
_D = T.DateType()
_BIN = T.BinaryType()
_DEC6 = T.DecimalType(18, 6)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RESULT_ENTRY = _schema(
    ("result_id", _L), ("test_id", _L), ("value_numeric", _DEC6), ("value_text", _S),
    ("unit_code", _S), ("status", _S), ("resulted_at", _TS), ("verified_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "legacy_tests": _schema(("az_id", _L), ("code_raw", _BIN), ("name_raw", _BIN), ("unit_raw", _BIN), ("section", _H)),
    "legacy_payers": _schema(("payer_id", _L), ("name_raw", _BIN)),
    "legacy_persons": _schema(("person_code", _S), ("sex", _H)),
    "legacy_visits": _schema(
        ("visit_no", _L), ("person_code", _S), ("age", _H), ("age_kind", _H), ("date_j", _S), ("time", _S),
        ("answer_date_j", _S), ("answer_time", _S), ("payer_id", _L), ("cancel", _B), ("pregnancy_week", _H),
    ),
    "legacy_results": _schema(
        ("visit_no", _L), ("az_id", _L), ("child_az_id", _L), ("row", _H), ("row2", _H), ("answer", _S), ("unit", _S),
        ("normal_range", _S), ("out_of_range", _H), ("out_of_critical", _H), ("no_answer", _S),
    ),
    "lab_tests": _schema(
        ("test_id", _L), ("code", _S), ("loinc_code", _S), ("name_en", _S), ("name_fr", _S), ("department", _S),
        ("department_sort", _H), ("specimen_type", _S), ("result_type", _S), ("unit_code", _S),
        ("decimal_places", _H), ("applicable_sex", _S), ("is_orderable", _B), ("ohip_fee_code", _S),
        ("is_ohip_insured", _B), ("uninsured_price", T.DecimalType(10, 2)), ("ohip_fee", T.DecimalType(10, 2)),
        ("fasting_required", _B), ("turnaround_hours", _H), ("is_active", _B), ("panel_members", T.ArrayType(_L)),
    ),
    "legacy_test_map": _schema(
        ("legacy_az_id", _L), ("legacy_code", _S), ("legacy_name", _S), ("legacy_unit", _S), ("test_id", _L),
        ("factor", T.DecimalType(18, 8)), ("map_status", _S), ("notes", _S),
    ),
    "reference_ranges": _schema(
        ("range_id", _L), ("test_id", _L), ("sex", _S), ("age_from_days", T.IntegerType()),
        ("age_to_days", T.IntegerType()), ("pregnancy_week_from", _H), ("pregnancy_week_to", _H), ("low", _DEC6),
        ("high", _DEC6), ("critical_low", _DEC6), ("critical_high", _DEC6), ("display_text", _S), ("comment", _S),
        ("effective_from", _D), ("effective_to", _D),
    ),
    "patient_versions": _schema(
        ("patient_id", _L), ("version_at", _TS), ("mrn", _S), ("health_card_number", _S),
        ("health_card_version", _S), ("health_card_expiry", _D), ("first_name", _S), ("middle_name", _S),
        ("last_name", _S), ("date_of_birth", _D), ("sex", _S), ("email", _S), ("mobile_phone", _S),
        ("preferred_language", _S), ("postal_code", _S), ("consent_email", _B), ("is_active", _B),
    ),
    "requisition_items": _schema(
        ("item_id", _L), ("requisition_id", _L), ("requisition_no", _S), ("patient_id", _L), ("test_id", _L),
        ("priority", _S), ("requisition_status", _S), ("item_status", _S), ("created_at", _TS),
        ("collected_at", _TS), ("cancelled_at", _TS), ("pregnancy_week", _H), ("results", T.ArrayType(RESULT_ENTRY)),
    ),
    "order_bundles": _schema(("bundle_id", _L), ("clinic", _S), ("received_at", _TS), ("body", _S)),
    "access_log": _schema(
        ("audit_id", _L), ("occurred_at", _TS), ("user_id", _L), ("action", _S), ("entity_type", _S),
        ("entity_id", _S), ("patient_id", _L), ("details", _S), ("ip_address", _S), ("correlation_id", _S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_files(base_dir: str, name: str) -> str:
    """Pattern of the files or folders that hold a table and its later parts, for reading it as a stream."""
    return f"{base_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).legacy_visits``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
