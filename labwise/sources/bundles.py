"""Order bundles (FHIR-style JSON transactions): one permissive schema and a parser.

The schema is the union of the three resource shapes (Patient, Practitioner,
ServiceRequest); unknown fields are ignored and missing ones are NULL. Key
matching is case-sensitive, as JSON keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
IDENT = T.StructType([T.StructField("system", _S), T.StructField("value", _S)])
NAME = T.StructType([T.StructField("family", _S), T.StructField("given", T.ArrayType(_S))])
LINK = T.StructType([T.StructField("type", _S), T.StructField(
    "other", T.StructType([T.StructField("identifier", IDENT), T.StructField("reference", _S)]))])
CODING = T.StructType([T.StructField("system", _S), T.StructField("code", _S), T.StructField("display", _S)])
RESOURCE = T.StructType([
    T.StructField("resourceType", _S),
    T.StructField("identifier", T.ArrayType(IDENT)),
    T.StructField("name", T.ArrayType(NAME)),
    T.StructField("gender", _S),
    T.StructField("birthDate", _S),
    T.StructField("active", T.BooleanType()),
    T.StructField("link", T.ArrayType(LINK)),
    T.StructField("status", _S),
    T.StructField("intent", _S),
    T.StructField("priority", _S),
    T.StructField("code", T.StructType([T.StructField("coding", T.ArrayType(CODING))])),
    T.StructField("note", T.ArrayType(T.StructType([T.StructField("text", _S)]))),
    T.StructField("meta", T.StructType([T.StructField("security", T.ArrayType(
        T.StructType([T.StructField("system", _S), T.StructField("code", _S)])))])),
])
BUNDLE = T.StructType([
    T.StructField("resourceType", _S),
    T.StructField("type", _S),
    T.StructField("identifier", IDENT),
    T.StructField("entry", T.ArrayType(T.StructType([
        T.StructField("resource", RESOURCE),
        T.StructField("request", T.StructType([T.StructField("method", _S), T.StructField("url", _S)])),
    ]))),
])


def json_value_ok(body: Column) -> Column:
    """The text is exactly one JSON value, with white space around it or not.

    The parser stops after a first value. Text that is valid both as the only element of
    an array and as the value of a field can be neither several values nor none.
    """
    element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    value = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return element.isNotNull() & value.isNotNull()


def parse_bundles(raw: DataFrame) -> DataFrame:
    """Raw bundles (bundle_id, clinic, received_at, body) -> parse status and typed bundle columns.

    parse_status: 'not_json', 'not_transaction_bundle' or 'ok'; for 'ok' rows
    ``b`` holds the typed bundle and ``entries`` its resources in order.
    """
    ok_json = json_value_ok(F.col("body"))
    is_object = F.substring(F.trim(F.col("body")), 1, 1) == "{"
    b = F.when(ok_json & is_object, F.from_json(F.col("body"), BUNDLE))
    parsed = raw.withColumn("b", b)
    status = (
        F.when(~ok_json, "not_json")
        .when(F.coalesce((F.col("b.resourceType") == "Bundle") & (F.col("b.type") == "transaction"), F.lit(False)),
              "ok")
        .otherwise("not_transaction_bundle")
    )
    out = parsed.withColumn("parse_status", status)
    return out.withColumn("b", F.when(F.col("parse_status") == "ok", F.col("b"))).withColumn(
        "entries", F.transform(F.coalesce(F.col("b.entry"), F.array()), lambda e: e["resource"]))


def of_type(entries: Column, kind: str) -> Column:
    return F.filter(entries, lambda r: r["resourceType"] == kind)


def identifier_value(resource: Column, system: Column | str) -> Column:
    """Value of the first identifier of ``resource`` under ``system``."""
    sys_col = F.lit(system) if isinstance(system, str) else system
    hits = F.filter(F.coalesce(resource["identifier"], F.array()), lambda i: i["system"] == sys_col)
    return F.try_element_at(hits, F.lit(1))["value"]
