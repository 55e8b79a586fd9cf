"""SQL expressions for strict parsing of RFC 4180 records.

Spark's built-in CSV parser tolerates malformed quoting and loosely formatted values, both of which
the source tables reject.
"""

from __future__ import annotations

from strongroom.functions.sql import full_match
from strongroom.functions.wire import (
    FRACTION_PATTERN,
    DATE_PATTERN,
    TIME_PATTERN,
    read_integer,
)
from strongroom.model.sources import BOOLEAN, DATE, INT, STRING, TIMESTAMP, Field

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_TYPE_PATTERNS = {
    BOOLEAN: "(?i)true|false|t|f",
    DATE: DATE_PATTERN,
    TIMESTAMP: f"{DATE_PATTERN} {TIME_PATTERN}(?:{FRACTION_PATTERN})?",
}


def split_record(record: str) -> str:
    """Split a record into an array of fields, or return null if its quoting is malformed.

    An unquoted empty field becomes null and a quoted one becomes an empty string. Most records
    contain no quotes, so they use a plain split, which is twice as fast.
    """
    return rf"""transform(
        CASE
            WHEN NOT {record} RLIKE r'["\r\n]' THEN split({record}, ',')
            WHEN {full_match(record, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+")}
            THEN regexp_extract_all(concat({record}, ','), r'({_FIELD_PATTERN}),')
        END,
        raw -> CASE
            WHEN startswith(raw, '"') THEN replace(substr(raw, 2, length(raw) - 2), '""', '"')
            WHEN raw != '' THEN raw
        END)"""


def parse_field(text: str, field: Field) -> str:
    """Parse ``text`` as the field's type without trimming or rounding; return null if invalid."""
    if field.type == STRING:
        return text
    if field.type == INT:
        return read_integer(text)
    if field.is_decimal:
        pattern = f"-?[0-9]+(?:[.][0-9]{{1,{field.digits[1]}}})?"
    else:
        pattern = _TYPE_PATTERNS[field.type]
    return f"try_cast(IF({full_match(text, pattern)}, {text}, NULL) AS {field.type})"
