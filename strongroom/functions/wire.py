"""Parsers for the wire formats of values in CDC messages.

Each takes a SQL string expression and returns an expression for the typed value, which is null if
the input is unparseable. They never raise errors and are independent of the session time zone.
"""

from __future__ import annotations

from strongroom.functions.measures import EPOCH
from strongroom.functions.sql import match_or_empty, full_match
from strongroom.model.sources import BOOLEAN, DATE, INT, STRING, TIMESTAMP, Field

DIGITS = "[0-9]+"
DAY_NUMBER = "-?0*[0-9]{1,5}"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
FRACTION_PATTERN = "[.][0-9]{1,6}"

_TIMESTAMP_PATTERN = f"{DATE_PATTERN}(?:[ T]{TIME_PATTERN}(?:{FRACTION_PATTERN})?|T{TIME_PATTERN}{FRACTION_PATTERN}Z)?"
_BASE64 = "[A-Za-z0-9+/]+={0,2}"
_HEX_DIGITS = "0123456789ABCDEF"

# Unit name -> units per second. An epoch value's unit is inferred from its magnitude. The
# supported range is 2001-09-09 (10^9 seconds) through the end of the year 9999.
_EPOCH_UNITS = {"micros": 1_000_000, "millis": 1_000, "seconds": 1}
_MIN_EPOCH_SECONDS = 10**9
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800


def _micros_to_timestamp(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, {EPOCH})"


def _is_in_epoch_range(text: str, units_per_second: int) -> str:
    number = f"try_cast({text} AS BIGINT)"
    return f"{number} >= {_MIN_EPOCH_SECONDS * units_per_second} AND {number} < {_MAX_EPOCH_SECONDS_EXCLUSIVE * units_per_second}"


def read_integer(text: str, type: str = INT) -> str:
    return f"try_cast({match_or_empty(text, f'-?{DIGITS}')} AS {type})"


def read_boolean(text: str) -> str:
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_change_time(text: str) -> str:
    """Parse a commit timestamp from positive epoch milliseconds of at most 14 digits."""
    millis = match_or_empty(text, "(?=0*[1-9])[0-9]{1,14}")
    return _micros_to_timestamp(f"try_cast({millis} AS BIGINT) * 1000")


def read_timestamp(text: str) -> str:
    """Parse epoch seconds, milliseconds or microseconds, or a date string with optional time."""
    scale_branches = " ".join(
        f"WHEN {_is_in_epoch_range(text, units_per_second)} THEN {1_000_000 // units_per_second}"
        for units_per_second in _EPOCH_UNITS.values()
    )
    from_epoch = _micros_to_timestamp(
        f"try_cast({text} AS BIGINT) * CASE {scale_branches} END"
    )
    return f"""CASE
        WHEN {full_match(text, DIGITS)} THEN {from_epoch}
        WHEN {full_match(text, _TIMESTAMP_PATTERN)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"""


def read_date(text: str) -> str:
    """Parse days since the Unix epoch, falling back to the date part of a parsed timestamp."""
    from_epoch = f"date_from_unix_date(try_cast({text} AS INT))"
    return f"IF({full_match(text, DAY_NUMBER)}, {from_epoch}, CAST({read_timestamp(text)} AS DATE))"


def detect_time_format(text: str) -> str:
    """Detect the format of a valid date or timestamp: days, seconds, millis, micros or text."""
    unit_branches = " ".join(
        f"WHEN {_is_in_epoch_range(text, units_per_second)} THEN '{unit}'"
        for unit, units_per_second in _EPOCH_UNITS.items()
    )
    return f"""CASE
        WHEN {full_match(text, DAY_NUMBER)} THEN 'days'
        WHEN contains({text}, '-') THEN 'text' {unit_branches} END"""


def _parse_hex(hex_digits: str) -> str:
    """Parse at most 16 significant hex digits, which already exceeds every column's precision."""
    return f"try_cast(conv(concat('0', left(ltrim('0', {hex_digits}), 16)), 16, 10) AS BIGINT)"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Decode a decimal from padded base64 of its big-endian two's complement unscaled value."""
    is_base64 = f"octet_length({text}) % 4 = 0 AND {full_match(text, _BASE64)}"
    hex_digits = f"hex(unbase64(IF({is_base64}, {text}, NULL)))"
    inverted = f"translate({hex_digits}, '{_HEX_DIGITS}', '{_HEX_DIGITS[::-1]}')"
    # A leading base64 character from A to f means the sign bit is clear.
    is_non_negative = f"{text} >= 'A' AND {text} < 'g'"
    unscaled = (
        f"IF({is_non_negative}, {_parse_hex(hex_digits)}, -1 - {_parse_hex(inverted)})"
    )
    return f"try_cast({unscaled} * 1E-{scale}BD AS DECIMAL({precision}, {scale}))"


def parse_field(text: str, field: Field) -> str:
    """Parse ``text`` as the field's type."""
    if field.type == STRING:
        return text
    if field.is_decimal:
        return parse_decimal(text, *field.digits)
    parsers = {
        INT: read_integer,
        BOOLEAN: read_boolean,
        DATE: read_date,
        TIMESTAMP: read_timestamp,
    }
    return parsers[field.type](text)
