"""Column expressions for the access-log wire format.

A wire record is one UTF-8 JSON object whose eight known fields are
normally JSON strings.  Everything here is a plain ``Column`` built from
Spark's built-in functions, so it stays inside whole-stage codegen and
works the same in batch and in Structured Streaming.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight fields of a wire record, in the order a producer writes them.
WIRE_FIELDS = (
    "server",
    "client_ip",
    "method",
    "status",
    "request_time",
    "host",
    "country",
    "@timestamp",
)

# Every field is read as text.  A JSON number keeps its
# digits exactly, a nested value becomes JSON text with its numbers quoted, a
# missing field or JSON null is null; names match exactly and case-sensitively,
# and of a repeated name the last value counts.  The last field holds the text
# if it is not valid JSON.
MALFORMED = "_malformed"
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED,
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
}

# Text fields that are kept exactly as sent (case and white space included).
TEXT_FIELDS = ("server", "client_ip", "method", "host", "country")

# Integer part of a number written as text: optional sign, 1 to 11 digits,
# optional fraction.  Eleven digits keep epoch seconds inside the timestamp
# range and reject millisecond epochs (13 digits).
INTEGER_PART_PATTERN = r"^\s*([+-]?[0-9]{1,11})(?:[.][0-9]*)?\s*$"

# A plain decimal number, optionally with an exponent; group 1 is the number.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# JSON insignificant white space.
JSON_WHITESPACE = " \t\r\n"

# Window bounds in result payloads: UTC with milliseconds and a literal Z.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
PAYLOAD_JSON_OPTIONS = {"timestampFormat": PAYLOAD_TIME_FORMAT, "timeZone": "UTC"}


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(field: str) -> str:
    """Variant path of a top-level field, quoted so names like ``@timestamp`` work."""
    return '$["' + field.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def utf8_text(value: Column | str) -> Column:
    """Bytes reinterpreted as a string; validity is checked separately."""
    return col_of(value).cast("string")


# A bare number after everything up to it: other characters and whole string
# literals.  Possessive quantifiers keep long strings from backtracking.
BARE_NUMBER_PATTERN = (
    r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
)
# What every text with a bare number has somewhere (so may a string literal).
MAYBE_NUMBER_PATTERN = r"[:,\[]\s*-?[0-9]"

# An object without numbers, objects or arrays of its own: outside of string
# literals it has no digit and no further brace or bracket.
FLAT_OBJECT_PATTERN = (
    r'^\{[^"{}\[\]0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"{}\[\]0-9-]*+)*+\}\z'
)

# A JSON number of moderate length.
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]{0,99})(?:[.][0-9]{1,99})?(?:[eE][+-]?[0-9]{1,3})?"


def is_plain_record(text: Column, fields: tuple[str, ...] = WIRE_FIELDS) -> Column:
    """Whether ``text`` is laid out as producers write most records.

    That is one object of strings and numbers, spaced as usual, with none of
    ``fields`` a number.  If it is valid JSON, nothing follows the object and
    Spark's parser reads the fields exactly, so neither needs a test of its own.
    """
    names = "|".join(re.escape(field) for field in fields)
    string = r'"[^"\\]*": ?"[^"\\]*(?:\\.[^"\\]*)*+"'
    number = rf'"(?!(?:{names})")[^"\\]*": ?{NUMBER_PATTERN}'
    return F.coalesce(
        text.rlike(rf'^\{{(?:(?:{string}|{number})(?:, ?(?=")|(?=\}})))++\}}\z'), F.lit(False)
    )


def wire_record(
    text: Column, fields: tuple[str, ...] = WIRE_FIELDS, plain: Column | None = None
) -> Column:
    """Top-level fields of a JSON text as a struct of strings.

    Spark's parser would rewrite numbers (1.50 as 1.5), so bare ones are
    quoted first, except in a ``plain`` record.
    """
    maybe_number = text.rlike(MAYBE_NUMBER_PATTERN)
    if plain is not None:
        maybe_number = ~plain & maybe_number
    quoted = F.when(
        maybe_number, F.regexp_replace(text, BARE_NUMBER_PATTERN, '$1"$2"')
    ).otherwise(text)
    schema = ", ".join(f"`{f}`: string" for f in (*fields, MALFORMED))
    return F.from_json(quoted, f"struct<{schema}>", STRICT_JSON)


def is_one_object(text: Column, record: Column, plain: Column | None = None) -> Column:
    """Whether ``text``, read as ``record``, holds exactly one JSON object.

    Spark's parser stops after the first value, so a text may go on after
    it.  As the only element of an array and the only value of an object it
    may not.  A ``plain`` record or another flat object needs no such test.
    """
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    flat = trimmed.rlike(FLAT_OBJECT_PATTERN)
    alone = (
        F.json_object_keys(text).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v")))
    )
    one = trimmed.startswith("{") & F.when(flat, F.lit(True)).otherwise(alone)
    if plain is not None:
        one = F.when(plain, F.lit(True)).otherwise(one)
    return F.coalesce(record[MALFORMED].isNull() & one, F.lit(False))


def integer_part(text: Column | str) -> Column:
    """Integer part of a numeric text, truncated toward zero, else null."""
    return F.regexp_extract(col_of(text), INTEGER_PART_PATTERN, 1).try_cast("bigint")


def epoch_to_timestamp(text: Column | str) -> Column:
    """Epoch seconds written as text (fraction truncated) to a timestamp."""
    return F.timestamp_seconds(integer_part(text))


def status_code(text: Column | str) -> Column:
    """HTTP status from text: its integer part as INT ('404.0' and ' 404 ' give 404)."""
    return integer_part(text).try_cast("int")


def decimal_float(text: Column | str) -> Column:
    """A decimal number written as text, rounded once to a 32-bit float; null beyond its range."""
    value = F.regexp_extract(col_of(text), DECIMAL_PATTERN, 1).try_cast("float")
    return F.when(F.abs(value) < float("inf"), value)


def strip_line(line: Column | str) -> Column:
    """Line text without one leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(col_of(line), "^\ufeff", ""), "\r+$", "")


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing ``ts``."""
    s = F.unix_seconds(col_of(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))
