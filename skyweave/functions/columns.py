"""Scalar column helpers: times, callsigns, coordinates and weather payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyweave.functions.grid import valid_point

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# The parts of a weather payload the reports read: the first condition label and
# the temperature. Spark's JSON reader keeps a non-string label as its JSON text
# and leaves a non-numeric temperature NULL, which is what the reports expect.
PAYLOAD_FIELDS = "weather array<struct<main string>>, main struct<temp double>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(when: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    delta = when - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(_col(seconds))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, computed from its epoch value."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour 0..23 of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_date_text(ts: Column | str) -> Column:
    """UTC date as ``yyyy-MM-dd`` text."""
    return utc_date(ts).cast("string")


def hour_text(ts: Column | str) -> Column:
    """UTC hour as two-digit text ``00``..``23``."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def clean_callsign(callsign: Column | str) -> Column:
    """Strip leading and trailing whitespace; blank or NULL becomes NULL.

    ``trim`` removes only spaces; ``\\s`` also covers tab, line feed, carriage
    return, form feed and vertical tab.
    """
    stripped = F.regexp_replace(_col(callsign), r"^\s+|\s+$", "")
    return F.nullif(stripped, F.lit(""))


def valid_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """True for finite coordinates within range, bounds included; never NULL."""
    return valid_point(lat, lon)


def is_valid_json(payload: Column | str) -> Column:
    """True when the text is exactly one complete JSON value; false for NULL or broken text.

    JSON readers stop after the first value and ignore what follows, so the text is
    checked inside ``[...]`` (exactly one element) and inside ``{"v": ...}`` (still
    an object): trailing content either adds an element or breaks the object.
    Both checks accept repeated keys. The second also accepts single quotes and bare
    line breaks, which the first refuses.
    """
    text = _col(payload)
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    strict = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(strict) == 1) & keys.isNotNull(), F.lit(False))


def payload_to_json(payload: Column | str) -> Column:
    """The payload when it is valid JSON text, else NULL."""
    payload = _col(payload)
    return F.when(is_valid_json(payload), payload)


def payload_fields(payload: Column | str) -> Column:
    payload = _col(payload)
    return F.when(is_valid_json(payload), F.from_json(payload, PAYLOAD_FIELDS))


def label_counts(payload: Column | str) -> Column:
    """``weather[0].main`` as text; numbers as their JSON text, '' kept.

    NULL when the payload is not JSON, the array is missing, empty or starts with
    null, or ``main`` is missing or null.
    """
    return F.get(payload_fields(payload).getField("weather"), 0).getField("main")


def label_hits(payload: Column | str) -> Column:
    """Label stored on as-of hits; the same rule as :func:`label_counts`."""
    return label_counts(payload)


def read_payload(payload: Column | str) -> Column:
    """Label and temperature of a valid payload as one value, for :func:`payload_attributes`."""
    payload = _col(payload)
    return F.when(is_valid_json(payload), F.from_json(payload, "weather array<struct<main string>>, main struct<temp variant>"))


def payload_attributes(read: Column | str) -> tuple[Column, Column]:
    """What :func:`label_hits` and :func:`temp_kelvin` say of a payload that :func:`read_payload` has read."""
    read = _col(read)
    return F.get(read.getField("weather"), 0).getField("main"), _kelvin(read)


# The first label kept as a VARIANT, so a JSON string can be told from a number.
LABEL_VARIANT = "weather array<struct<main variant>>"


def label_text(payload: Column | str) -> Column:
    """``weather[0].main`` when it is a non-empty JSON string, else NULL."""
    payload = _col(payload)
    return first_label(F.when(is_valid_json(payload), F.from_json(payload, LABEL_VARIANT)))


def first_label(parsed: Column) -> Column:
    """:func:`label_text` of a payload read with ``weather[].main`` as a VARIANT."""
    main = F.get(parsed.getField("weather"), 0).getField("main")
    text = F.try_variant_get(main, "$", "string")
    is_text = F.schema_of_variant(main) == F.lit("STRING")
    return F.when(is_text & (text != F.lit("")), text)


def label_report(payload: Column | str) -> Column:
    """``weather[0].main`` when it is a non-empty JSON string, else ``'Unknown'``."""
    return F.coalesce(label_text(payload), F.lit("Unknown"))


# The temperature kept as a VARIANT, so a JSON number can be told from a text like "NaN".
TEMP_VARIANT = "main struct<temp variant>"


def temp_kelvin(payload: Column | str) -> Column:
    """``main.temp`` when it is a JSON number, else NULL (Kelvin for standard units)."""
    payload = _col(payload)
    return _kelvin(F.when(is_valid_json(payload), F.from_json(payload, TEMP_VARIANT)))


def _kelvin(parsed: Column) -> Column:
    return json_number(parsed.getField("main").getField("temp"))


def json_number(value: Column) -> Column:
    """A VARIANT as a double when it holds a JSON number, else NULL."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))
