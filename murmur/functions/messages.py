"""Message decoding and encoding as column expressions.

Two readings of a message's bytes are used:

- **Post decoding** (the main job's): valid UTF-8 holding one JSON object. Single quotes are accepted, field names are
  case-sensitive, other fields are ignored, a non-text JSON value in a text field
  is kept as its JSON text, and ``timestamp`` is read from date-time text (UTC
  unless an offset is given) or integer epoch seconds. Any other value, text behind
  the object included, gives all-null fields; a field that cannot be read is null while the
  others are kept.
- **Strict JSON** (the consumer's and the dashboard's): valid UTF-8 holding one
  standard JSON document, parsed into a ``VARIANT``.

Everything here is a JVM-side expression, so it stays inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

POST_FIELDS = ("id", "subreddit", "title", "body", "timestamp")

POST_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("subreddit", StringType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

# A message is parsed between these, so that what follows its first document is seen: the
# list then has another element, or the parser never gets to the mark at the end.
_BEFORE, _AFTER = '{"found":[', '],"whole":true}'
_MESSAGE = "found ARRAY<STRUCT<id STRING, subreddit STRING, title STRING, body STRING, timestamp VARIANT, event STRING>>, whole BOOLEAN"

_UTC = {"timeZone": "UTC"}

# Millisecond ISO-8601 text in UTC, as the results topic carries it.
RESULTS_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# Microsecond ISO-8601 text in UTC, as published posts carry it.
PUBLISH_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# A JSON text that starts with a time of day instead of a date.
_TIME_ONLY = r'^"\s*T?\d{1,2}:'


def value_text(value: str | Column = "value") -> Column:
    """Message bytes as text (bytes are not validated)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, as a lambda variable is."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _read_time(value: Column) -> Column:
    """The time that a JSON value gives: date-time text (UTC unless it has an offset) or whole epoch seconds.

    A time of day alone gives null: Spark would read it as a time on the day the job runs.
    """
    json = F.to_json(value)
    read = F.from_json(F.concat(F.lit('{"t":'), json, F.lit("}")), "t TIMESTAMP", _UTC)["t"]
    return F.when(F.schema_of_variant(value).isin("STRING", "BIGINT") & ~json.rlike(_TIME_ONLY), read)


def parse_message(value: str | Column = "value") -> Column:
    """Struct of the post fields, ``event`` and ``bad_timestamp``; null unless the bytes hold one JSON object.

    The message is parsed once. ``timestamp`` is judged by itself: ``bad_timestamp`` tells that
    there is one, not null, that cannot be read (empty, unparsable or fractional).
    """
    text = value_text(value)
    parsed = F.from_json(F.concat(F.lit(_BEFORE), text, F.lit(_AFTER)), _MESSAGE)

    def post(m: Column) -> Column:
        one = F.is_valid_utf8(text) & m["whole"] & (F.size(m["found"]) == 1)
        return F.when(one, F.element_at(F.when(one, m["found"]), 1))

    def read(p: Column) -> Column:
        given = p["timestamp"].isNotNull() & ~F.is_variant_null(p["timestamp"])
        return _once(
            _read_time(p["timestamp"]),
            lambda time: F.struct(
                *[p[f].alias(f) for f in POST_FIELDS[:-1]],
                time.alias("timestamp"),
                p["event"].alias("event"),
                (given & time.isNull()).alias("bad_timestamp"),
            ),
        )

    return _once(_once(parsed, post), lambda p: F.when(p.isNotNull(), read(p)))


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name``, computed once per row.

    A plain projection lets the optimizer copy the expression into any later
    filter on its result (pushing the filter down), so a JSON parse would run
    twice. Producing the column through a one-element generator keeps later
    filters above it; the row count is unchanged (a null value gives a null).
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def decode_posts(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: the ``keep`` columns followed by the five post fields.

    The message is parsed once even when later steps filter on decoded fields.
    """
    parsed = df.select(*keep, F.explode(F.array(parse_message(value))).alias("_message"))
    return parsed.select(*keep, *[F.col(f"_message.{f}").alias(f) for f in POST_FIELDS])


def with_envelope(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded post fields and the envelope checks to ``df``.

    Added columns: the five post fields, ``is_object`` (the value is one JSON object, single
    quotes accepted), ``event_raw`` and ``bad_timestamp`` (see :func:`parse_message`).
    """
    out = with_parsed(df, "_message", parse_message(value))
    return out.select(
        *df.columns,
        *[F.col(f"_message.{f}").alias(f) for f in POST_FIELDS],
        F.col("_message").isNotNull().alias("is_object"),
        F.col("_message.event").alias("event_raw"),
        F.coalesce("_message.bad_timestamp", F.lit(False)).alias("bad_timestamp"),
    )


def is_price_update(event: str | Column) -> Column:
    """True when an event name, trimmed and case-folded, is ``price_update``."""
    c = F.col(event) if isinstance(event, str) else event
    return F.coalesce(F.lower(F.trim(c)) == F.lit("price_update"), F.lit(False))


def strict_json(value: str | Column = "value") -> Column:
    """``VARIANT`` of a value that is valid UTF-8 holding one standard JSON document.

    Null for a null value, empty bytes, invalid UTF-8 or text that is not JSON
    (single-quoted and truncated documents included). Spark's parser stops after
    the first document, so the text is parsed wrapped as ``{"a": text}`` (whose
    member is the value returned) and checked wrapped as ``[text]`` (must be one
    element): content after a document breaks at least one of the two.
    """
    text = value_text(value)
    member = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    single = F.coalesce(one_element & member.isNotNull(), F.lit(False))
    return F.when(F.is_valid_utf8(text) & single, F.variant_get(member, "$.a", "variant"))


def json_kind(variant: str | Column) -> Column:
    """Kind of a strict-JSON variant: object, array, string, number, boolean, null or invalid."""
    v = F.col(variant) if isinstance(variant, str) else variant
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), "invalid")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def object_fields(variant: str | Column) -> Column:
    """Top-level fields of a strict-JSON object as ``MAP<STRING, VARIANT>``; null otherwise."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v.cast("map<string,variant>"))


def object_keys(variant: str | Column) -> Column:
    """Top-level field names of a JSON object sorted by code point; empty for other kinds."""
    keys = F.array_sort(F.map_keys(object_fields(variant)))
    return F.coalesce(keys, F.array().cast("array<string>"))


def has_json_id(variant: str | Column) -> Column:
    """True when a strict-JSON value is an object with a non-null ``id``."""
    v = F.col(variant) if isinstance(variant, str) else variant
    ident = F.try_variant_get(v, "$.id", "variant")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return is_obj & ident.isNotNull() & ~F.coalesce(F.is_variant_null(ident), F.lit(True))


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """Epoch seconds (fractions kept to the microsecond) as a UTC timestamp."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_micros(F.round(c * F.lit(1_000_000)).cast("long"))


def encode_json(*cols: str | Column, keep_nulls: bool = False, timestamp_format: str = RESULTS_TIMESTAMP_FORMAT) -> Column:
    """Serialise columns as one JSON object.

    ``keep_nulls=False`` leaves null fields out (the results topic convention);
    ``keep_nulls=True`` writes them as JSON null (the producer's convention).
    """
    opts = {
        "timeZone": "UTC",
        "timestampFormat": timestamp_format,
        "ignoreNullFields": "false" if keep_nulls else "true",
    }
    return F.to_json(F.struct(*cols), opts)
