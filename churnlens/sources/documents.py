"""Raw JSON event documents: key-value scan and typed event rows.

Exported documents spell the same field several ways (``member_id``,
``userId``, ``userID``), hold numbers as text or text as numbers, and write
times in five formats.  Reading them with ``spark.read.json`` fails on keys
that differ only by case, so each document is parsed once into a
``map<string,string>``: every key is kept with its exact spelling, numbers and
booleans keep their text, nested objects become compact JSON text and a JSON
null is a present key with a null value.  The typed columns are then plain
column expressions over that map, evaluated inside whole-stage code
generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import ids
from churnlens.functions.timestamps import event_time_format, parse_event_time

FIELDS_TYPE = T.MapType(T.StringType(), T.StringType())

#: Columns of a typed activity event.
ACTIVITY_COLUMNS = (
    "log_seq", "received_at", "member_id", "customer_id", "ts", "event_type",
    "feature", "feature_is_explicit_null", "session_duration_sec", "subscription_tier",
)
#: Columns of a typed onboarding step.
ONBOARDING_COLUMNS = ("log_seq", "received_at", "member_id", "customer_id", "ts", "event_type")

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_fields(doc: Column) -> Column:
    """``map<string,string>`` of a JSON object's top-level keys; null if ``doc`` is not an object."""
    return F.from_json(doc, FIELDS_TYPE)


def document_scan(raw: DataFrame) -> DataFrame:
    """One row per raw document: ``log_seq, received_at, fields, parse_ok``.

    Nothing is dropped or de-duplicated.
    """
    fields = parse_fields(F.col("doc"))
    return raw.select(
        "log_seq", "received_at", fields.alias("fields"), fields.isNotNull().alias("parse_ok")
    )


def _number(raw: Column) -> Column:
    text = F.trim(raw)
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def _evaluate_once(raw: DataFrame, typed: Column) -> DataFrame:
    """The fields of the struct ``typed``, computed once per row as the output of a one-row generator.

    Catalyst pushes a later filter below a projection by substituting the
    projected expressions into the condition, so a filter on the typed
    columns would parse the JSON and the time again, outside whole-stage code
    generation.  A filter cannot move below a generator's output, so the
    parse runs exactly once per document whatever the caller filters on.

    The struct is built in a projection, which is compiled and computes a
    repeated part (a key's lookup, say) once.  Inside the generator it would be
    interpreted, since JSON parsing has no generated code, and every repeated
    part computed again.
    """
    return raw.select(typed.alias("_typed")).select(F.inline(F.array("_typed")))


def type_activity(raw: DataFrame, *kept: str) -> DataFrame:
    """Typed activity columns for every raw row, readable or not, plus ``parse_ok`` and the raw columns ``kept``.

    Unreadable rows keep nulls in the typed columns; callers split them off
    with :func:`readable` / :func:`unreadable`.
    """
    f = parse_fields(F.col("doc"))
    parsed = raw.select("log_seq", "received_at", *kept, f.alias("_f"))
    fields = F.col("_f")
    typed = F.struct(
        F.col("log_seq").alias("log_seq"),
        F.col("received_at").alias("received_at"),
        ids.member_id(fields, ids.ACTIVITY_MEMBER_KEYS).alias("member_id"),
        ids.customer_id(fields, ids.CUSTOMER_KEYS).alias("customer_id"),
        parse_event_time(fields.getItem("timestamp")).alias("ts"),
        fields.getItem("event_type").alias("event_type"),
        fields.getItem("feature").alias("feature"),
        (F.map_contains_key(fields, "feature") & fields.getItem("feature").isNull()).alias(
            "feature_is_explicit_null"
        ),
        _number(fields.getItem("session_duration_sec")).alias("session_duration_sec"),
        fields.getItem("subscription_tier").alias("subscription_tier"),
        fields.isNotNull().alias("parse_ok"),
        *kept,
    )
    return _evaluate_once(parsed, typed)


def type_onboarding(raw: DataFrame, *kept: str) -> DataFrame:
    """Typed onboarding columns for every raw row, plus ``parse_ok`` and the raw columns ``kept``.

    The member id is read from ``member_id`` or ``userId`` only; the customer
    id from ``customer_id`` only.  Event types keep their case.
    """
    f = parse_fields(F.col("doc"))
    parsed = raw.select("log_seq", "received_at", *kept, f.alias("_f"))
    fields = F.col("_f")
    typed = F.struct(
        F.col("log_seq").alias("log_seq"),
        F.col("received_at").alias("received_at"),
        ids.member_id(fields, ids.ONBOARDING_MEMBER_KEYS).alias("member_id"),
        ids.truncate_to_long(fields.getItem("customer_id")).alias("customer_id"),
        parse_event_time(fields.getItem("timestamp")).alias("ts"),
        fields.getItem("event_type").alias("event_type"),
        fields.isNotNull().alias("parse_ok"),
        *kept,
    )
    return _evaluate_once(parsed, typed)


def quarantine_reason() -> Column:
    """Why a typed row cannot be used: ``not_a_json_object``, ``unreadable_timestamp`` or null."""
    return (
        F.when(~F.col("parse_ok"), F.lit("not_a_json_object"))
        .when(F.col("ts").isNull(), F.lit("unreadable_timestamp"))
    )


def readable(typed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return typed.where(F.col("parse_ok") & F.col("ts").isNotNull()).select(*columns)


def unreadable(typed: DataFrame) -> DataFrame:
    return typed.where(~F.col("parse_ok") | F.col("ts").isNull()).select(
        "log_seq", "received_at", quarantine_reason().alias("reason")
    )


def ingest_activity(raw: DataFrame) -> DataFrame:
    """Typed activity events: one row per document that is a JSON object with a readable time."""
    return readable(type_activity(raw), ACTIVITY_COLUMNS)


def ingest_onboarding(raw: DataFrame) -> DataFrame:
    """Typed onboarding steps: one row per document that is a JSON object with a readable time."""
    return readable(type_onboarding(raw), ONBOARDING_COLUMNS)


def unify_member_id(raw: DataFrame) -> DataFrame:
    """``log_seq, member_id`` for every document, from ``member_id``, ``userId``, ``userID`` in order."""
    f = parse_fields(F.col("doc"))
    return raw.select("log_seq", ids.member_id(f, ids.ACTIVITY_MEMBER_KEYS).alias("member_id"))


def unify_customer_id(raw: DataFrame) -> DataFrame:
    """``log_seq, customer_id`` for every document, from ``customer_id`` then ``customerId``."""
    f = parse_fields(F.col("doc"))
    return raw.select("log_seq", ids.customer_id(f, ids.CUSTOMER_KEYS).alias("customer_id"))


def normalize_timestamps(raw: DataFrame) -> DataFrame:
    """``log_seq, ts_format, ts`` for every document."""
    t = parse_fields(F.col("doc")).getItem("timestamp")
    return raw.select("log_seq", event_time_format(t).alias("ts_format"), parse_event_time(t).alias("ts"))
