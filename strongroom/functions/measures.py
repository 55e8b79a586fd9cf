"""SQL expressions for time and monetary arithmetic, independent of the session time zone."""

from __future__ import annotations

EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# True if a shipment arrived after its estimated delivery date; null if either date is missing.
DELIVERED_LATE = "actual_delivery_date > estimated_delivery_date"


def micros_between(start: str, end: str) -> str:
    """Return elapsed microseconds as a decimal, so sums are exact regardless of partitioning."""
    return f"CAST(({end} - {start}) div INTERVAL '0.000001' SECOND AS DECIMAL(20, 0))"


def minutes(micros: str) -> str:
    return f"(CAST({micros} AS DOUBLE) / {MICROS_PER_MINUTE})"


def hours(micros: str) -> str:
    return f"(CAST({micros} AS DOUBLE) / {MICROS_PER_HOUR})"


def money_sum(amount: str) -> str:
    return f"CAST(sum({amount}) AS DECIMAL(38, 2))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide and round to two decimals, half away from zero. The denominator must be positive.

    Uses integer division to avoid double rounding, since decimal division already rounds.
    """
    hundredths = f"(200 * abs({numerator}) + {denominator}) div (2 * {denominator})"
    return f"CAST(IF({numerator} < 0, -0.01, 0.01) * ({hundredths}) AS DECIMAL(20, 2))"


def percentage(part: str, total: str) -> str:
    return f"CAST({rounded_ratio(f'100 * {part}', total)} AS DECIMAL(10, 2))"


def month_number(timestamp: str) -> str:
    """Return calendar months since year 0, for month differences that ignore the day of month."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def month_start(month_index: str) -> str:
    """Return the first day of the month identified by a :func:`month_number` value."""
    return f"add_months(DATE '0001-01-01', {month_index} - 12)"
