"""Operators over a response log: one row per HTTP request with its status and body.

A response is accepted when its status is 200 and its body is a JSON array (an empty array
included). Everything else is failed and carries a reason. Accepted bodies explode into one row
per record with its 0-based position, so arrival order inside a response is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

from paddock.functions.json import parse_body
from paddock.operators.joins import broadcast_if_small

#: Why a response was not accepted.
REASONS = ("no_response", "http_status", "not_array", "malformed")


def gate(responses: DataFrame) -> DataFrame:
    """Adds ``n_records`` (NULL unless the body is an array), ``accepted`` and ``reason`` to every response.

    Text is read as the first of two elements of an array, which it is only if it is whole and nothing follows it. So a
    body of any length passes, in one reading; only a body that is no array is parsed to tell an error object from
    cut-off text.
    """
    whole = F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2
    begun = F.ltrim(F.col("body"), F.lit(" \t\r\n")).startswith("[")
    parsed = responses.withColumn("n_records", F.when((F.col("status") == 200) & whole, F.json_array_length("body")))
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_status"))
        .when(begun & whole, F.lit(None))
        .when(begun | parse_body("body").isNull(), F.lit("malformed"))
        .otherwise(F.lit("not_array"))
    )
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def response_gate(responses: DataFrame) -> DataFrame:
    """request_seq, endpoint, status, accepted, reason per response."""
    return gate(responses).select("request_seq", "endpoint", "status", "accepted", "reason")


def failed_responses(responses: DataFrame) -> DataFrame:
    """Failed responses with status and reason, for a quarantine table."""
    g = gate(responses)
    return g.where(~F.col("accepted")).select("request_seq", "endpoint", "url", "status", "reason", "body")


def raw_records(responses: DataFrame, keep: Sequence[str] = ("request_seq", "endpoint")) -> DataFrame:
    """One row per record of an accepted response with ``pos`` and the record's own JSON text.

    The text is compact and keeps the record's field order and number text (``27.0`` stays
    ``27.0``), which a VARIANT rendering would not. A null element is the text ``null``.
    """
    g = gate(responses).where(F.col("accepted"))
    records = g.select(*keep, F.posexplode(F.from_json("body", "array<string>")).alias("pos", "record"))
    return records.na.fill("null", ["record"])


def records_as_json(responses: DataFrame) -> DataFrame:
    """request_seq, endpoint, pos, record as compact JSON text with values written as delivered."""
    return raw_records(responses).select(
        "request_seq", "endpoint", F.col("pos").cast("int").alias("pos"), "record"
    )


def _as_text(kind: DataType) -> DataType:
    """``kind`` with text in place of whole numbers."""
    if isinstance(kind, ArrayType):
        return ArrayType(_as_text(kind.elementType))
    return StringType() if isinstance(kind, LongType) else kind


def _whole_numbers(value: Column, kind: DataType) -> Column:
    """Text that ``_as_text`` asked for as whole numbers: ``7`` and ``7.0`` are, ``7.5`` gives NULL."""
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, LongType):
        return F.transform(value, lambda v: _whole_numbers(v, kind.elementType))
    if not isinstance(kind, LongType):
        return value
    number = value.try_cast("decimal(38,9)")
    return F.coalesce(value.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))


def typed_records(responses: DataFrame, endpoint: str, schema: StructType,
                  keep: Sequence[str] = ("request_seq",), objects_only: bool = False) -> DataFrame:
    """Records of one endpoint typed by ``schema``; absent or null fields give NULL.

    Accepted bodies are parsed straight into the declared types (a streaming JSON parse), which is
    several times faster than reading each field out of a VARIANT. If a value has another form, such as ``7.0`` for a whole
    number, the body's numbers are read as text first. If an element is no object, that parse
    gives nothing and the elements are parsed one by one. Such an element gives a row without values, or no row if
    ``objects_only``. ``keep`` names response columns carried to every record (the request id first). Of answers
    stored in parts, ``first_record`` tells where a part begins, and ``pos`` counts on from there.
    """
    g = gate(responses.where(F.col("endpoint") == endpoint)).where(F.col("accepted"))
    declared = StructType([StructField("records", ArrayType(schema)), StructField("misfit", StringType())])
    fitting = F.from_json(F.concat(F.lit('{"records":'), "body", F.lit("}")), declared, {"columnNameOfCorruptRecord": "misfit"})
    parsed = StructType([StructField(f.name, _as_text(f.dataType)) for f in schema.fields])
    each = F.transform(F.from_json("body", "array<string>"), lambda e: F.when(e.startswith("{"), F.from_json(e, parsed)))
    as_text = F.transform(F.coalesce(F.from_json("body", ArrayType(parsed)), each), lambda r: F.when(r.isNotNull(), F.struct(
        *[_whole_numbers(r[f.name], f.dataType).alias(f.name) for f in schema.fields])))
    first = F.col("first_record") if "first_record" in responses.columns else F.lit(0)
    records = F.when(F.col("_fitting.misfit").isNull(), F.col("_fitting.records")).otherwise(as_text)
    ex = g.withColumn("_fitting", fitting).select(*keep, first.alias("_first"), F.posexplode(records).alias("pos", "_r"))
    if objects_only:
        ex = ex.where(F.col("_r").isNotNull())
    return ex.select(*keep, (F.col("_first") + F.col("pos")).cast("int").alias("pos"),
                     *[F.col("_r")[f.name].alias(f.name) for f in schema.fields])


def nth_record(responses: DataFrame, n: int = 0) -> DataFrame:
    """Record ``n`` (0-based) of every accepted response long enough to have one."""
    g = gate(responses).where(F.col("accepted") & (F.col("n_records") > n))
    record = F.get(F.from_json("body", "array<string>"), n)
    return g.select("request_seq", "endpoint", F.coalesce(record, F.lit("null")).alias("record"))


def param_value(url_col: str, name: str):
    """The value of one query parameter of a URL, or NULL."""
    v = F.regexp_extract(F.col(url_col), rf"[?&]{name}=([^&#]*)", 1)
    return F.when(v != "", v)


def load_counts(responses: DataFrame, key_param: str = "session_key") -> DataFrame:
    """Per endpoint: requests, accepted, failed, empty, records and distinct keys named in URLs."""
    g = gate(responses).withColumn("_n", F.when(F.col("accepted"), F.col("n_records")))
    return g.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("failed"),
        F.count_if(F.col("_n") == 0).alias("empty"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
        F.count_distinct(param_value("url", key_param)).alias("distinct_keys"),
    )


def record_fields(responses: DataFrame) -> DataFrame:
    """Per (endpoint, field): records having the field (null or not), records, and missing.

    Only records that are JSON objects count. Field names are read from each record's own text.
    """
    keyed = raw_records(responses).withColumn("_keys", F.json_object_keys("record")).where(F.col("_keys").isNotNull())
    with_field = keyed.select("endpoint", F.explode("_keys").alias("field")).groupBy("endpoint", "field").agg(
        F.count(F.lit(1)).alias("records_with_field")
    )
    totals = keyed.groupBy("endpoint").agg(F.count(F.lit(1)).alias("records"))
    out = with_field.join(broadcast_if_small(totals), "endpoint")
    return out.select(
        "endpoint", "field", "records_with_field", "records",
        (F.col("records") - F.col("records_with_field")).alias("missing"),
    )
