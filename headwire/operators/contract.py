"""The gateway's strict event contract.

A request body is valid when it is one JSON object with no repeated member
name and:

* ``id`` is a JSON string naming a UUID (see ``functions.ids``);
* ``headline`` is a JSON string with at least one non-white-space character;
* ``source`` is a JSON string (empty allowed);
* ``timestamp`` is a JSON number, a string holding only a decimal number, or
  an ISO-8601 date-time string, and names an instant in the years 1 to 9999.

Extra members are allowed and text is never trimmed or case-folded first.
Rejections carry one stable code per failing field, first rule that applies:
``missing``, ``wrong_type``, ``bad_uuid`` / ``blank`` / ``bad_time``; a body
that is not one object (or repeats a member) gets ``body: malformed`` alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.functions import (as_written, canonical_uuid, is_blank, is_object, is_uuid, json_type, member, parse_event_time,
                                repeats_member, typed_members, variant_text)
from headwire.operators.fence import fence

MEMBERS = ("id", "headline", "source", "timestamp")


def inspect_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Parse each body once and add typed member columns.

    Adds ``_object`` (one JSON object), ``_unique`` (no repeated member name),
    and per member ``<m>_type`` (STRING/NUMBER/NULL/...; NULL when absent)
    and ``<m>_text`` (string value or number text).
    """
    b = F.col(body)
    parsed = fence(requests.withColumn("_m", typed_members(b)))
    obj = is_object(F.col("_m"))
    cols = [F.col(c) for c in requests.columns]
    cols += [obj.alias("_object"),
             (obj & ~repeats_member(b)).alias("_unique")]
    for m in MEMBERS:
        value = member(F.col("_m"), m)
        cols += [F.when(obj, json_type(value)).alias(f"{m}_type"),
                 F.when(obj, variant_text(value)).alias(f"{m}_text")]
    return fence(parsed.select(*cols))


def _field_codes() -> dict:
    """Per member, its rejection code (NULL when the member passes)."""
    def t(m):
        return F.col(f"{m}_type")

    def x(m):
        return F.col(f"{m}_text")

    missing = {m: t(m).isNull() | (t(m) == "NULL") for m in MEMBERS}
    ts_ok = parse_event_time(x("timestamp"), numbers=t("timestamp") == "NUMBER").isNotNull()
    return {
        "id": F.when(missing["id"], "missing").when(t("id") != "STRING", "wrong_type")
               .when(~is_uuid(x("id")), "bad_uuid"),
        "headline": F.when(missing["headline"], "missing").when(t("headline") != "STRING", "wrong_type")
                     .when(is_blank(x("headline")), "blank"),
        "source": F.when(missing["source"], "missing").when(t("source") != "STRING", "wrong_type"),
        "timestamp": F.when(missing["timestamp"], "missing")
                      .when(~t("timestamp").isin("STRING", "NUMBER"), "wrong_type")
                      .when(~ts_ok, "bad_time"),
    }


def with_contract_check(inspected: DataFrame) -> DataFrame:
    """Add ``valid`` and ``_errors`` (array of field/code structs) to inspected requests."""
    codes = _field_codes()
    per_field = F.array_compact(F.array(*[
        F.when(codes[m].isNotNull(), F.struct(F.lit(m).alias("field"), codes[m].alias("code")))
        for m in MEMBERS]))
    malformed = F.array(F.struct(F.lit("body").alias("field"), F.lit("malformed").alias("code")))
    errors = F.when(~F.col("_unique"), malformed).otherwise(per_field)
    return fence(inspected.withColumn("_errors", errors).withColumn("valid", F.size("_errors") == 0))


def check_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Requests with typed members, ``valid`` and ``_errors``."""
    return with_contract_check(inspect_requests(requests, body))


def validate_contract(requests: DataFrame) -> DataFrame:
    """``request_seq, valid`` for every request."""
    return check_requests(requests).select("request_seq", "valid")


def rejection_details(requests: DataFrame) -> DataFrame:
    """One row per (invalid request, failing field) with its code."""
    return (check_requests(requests)
            .filter(~F.col("valid"))
            .select("request_seq", F.explode("_errors").alias("e"))
            .select("request_seq", F.col("e.field").alias("field"), F.col("e.code").alias("code")))


def rejection_code_counts(requests: DataFrame) -> DataFrame:
    """Number of rejection details per (field, code)."""
    return (rejection_details(requests).groupBy("field", "code")
            .agg(F.count(F.lit(1)).alias("requests")))


def canonical_ids(requests: DataFrame) -> DataFrame:
    """Canonical UUID for each body whose ``id`` member is a JSON string (NULL if not a UUID)."""
    return (inspect_requests(requests)
            .filter(F.col("id_type") == "STRING")
            .select("request_seq", F.col("id_text").alias("raw_id"), canonical_uuid(F.col("id_text")).alias("canonical_id")))


def parse_event_times(requests: DataFrame) -> DataFrame:
    """Parsed instant for each body whose ``timestamp`` member is a JSON string or number."""
    ins = inspect_requests(requests).filter(F.col("timestamp_type").isin("STRING", "NUMBER"))
    raw = F.col("timestamp_text")
    written = F.when(F.col("timestamp_type") == "NUMBER", as_written(F.col("body"), "timestamp", raw)).otherwise(raw)
    return ins.select("request_seq", written.alias("raw_time"),
                      parse_event_time(raw, numbers=F.col("timestamp_type") == "NUMBER").alias("event_time"))


def with_event_columns(checked: DataFrame) -> DataFrame:
    """Add the canonical event columns to checked requests; NULL on invalid rows."""
    ok = F.col("valid")
    ts = parse_event_time(F.col("timestamp_text"), numbers=F.col("timestamp_type") == "NUMBER")
    return (checked
            .withColumn("id", F.when(ok, canonical_uuid(F.col("id_text"))))
            .withColumn("headline", F.when(ok, F.col("headline_text")))
            .withColumn("source", F.when(ok, F.col("source_text")))
            .withColumn("timestamp", F.when(ok, ts)))


def canonical_events(checked: DataFrame) -> DataFrame:
    """Valid checked requests as canonical events (extra columns of the request kept)."""
    return with_event_columns(checked.filter(F.col("valid")))


def normalize_events(requests: DataFrame) -> DataFrame:
    """Valid requests as canonical events: canonical id, UTC instant, text as sent."""
    return canonical_events(check_requests(requests)).select("request_seq", "id", "headline", "source", "timestamp")
