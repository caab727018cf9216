"""Strict parsers for the delivery feed's JSON notices. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field validation patterns. Anchored with `\z` because `$` would accept a trailing newline.
ID_PATTERN = r"\A[0-9]+\z"
KEY_PATTERN = r"\A0x[0-9a-f]{96}\z"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d{1,6})?Z\z"

_ENVELOPE_SCHEMA = """
    items array<struct<delivery_id string, builder_pubkey string, inserted_at string, seal string>>,
    damage string
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_envelope(line_col: str) -> Column:
    """Wrap a line in a JSON envelope and parse it for use with `extract_notice`.

    Spark's JSON functions ignore anything after the first value. To detect trailing content, the
    line is placed in an array between two sentinels containing its checksum. The array parses as
    one item between both sentinels only if the line was exactly one JSON value.
    """
    # The parser would convert an unquoted -0 to '0', which would pass id validation.
    sanitised = F.regexp_replace(line_col, r"-0(?=[\s,}])", "-1")
    # It also fails on 1000-digit unquoted numbers. Truncate to 200 digits, still an invalid id.
    sanitised = F.regexp_replace(sanitised, r"([\s:,\[.eE+-]\d{200})\d+", "$1")
    sentinel = F.concat(F.lit('{"seal":"'), _line_checksum(line_col), F.lit('"}'))
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        sanitised,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def extract_notice(envelope_col: str, line_col: str) -> Column:
    """Extract the notice fields as strings if the line was exactly one complete JSON object."""
    items = F.col(f"{envelope_col}.items")
    start_matches, end_matches = (
        F.get(items, i)["seal"] == _line_checksum(line_col) for i in (0, 2)
    )
    is_single_value = (F.size(items) == 3) & start_matches & end_matches
    return F.when(F.isnull(f"{envelope_col}.damage") & is_single_value, F.get(items, 1))


def parse_id(col_name: str) -> Column:
    """Parse a string of digits as a bigint. The value must be below 2^63."""
    return F.when(F.col(col_name).rlike(ID_PATTERN), F.col(col_name).try_cast("bigint"))


def parse_key(col_name: str) -> Column:
    """Return the key unchanged if it is '0x' followed by 96 lowercase hex digits."""
    return F.when(F.col(col_name).rlike(KEY_PATTERN), F.col(col_name))


def parse_timestamp(col_name: str) -> Column:
    """A UTC time like '2024-01-05T10:00:07.25Z' that exists in the calendar, as a timestamp."""
    return F.when(
        F.col(col_name).rlike(TIME_PATTERN), F.col(col_name).try_cast("timestamp_ltz")
    )


def _line_checksum(line_col: str) -> Column:
    return F.xxhash64(line_col).cast("string")
