"""Helpers that render Python values and model definitions as SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from string import ascii_lowercase, ascii_uppercase

from strongroom.model.sources import SourceTable


def timestamp_literal(value: date | datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is treated as midnight."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def string_literals(*names: str) -> str:
    """Format table or column names as comma-separated string literals."""
    return ", ".join(f"'{name}'" for name in names)


def full_match(text: str, pattern: str) -> str:
    """Test whether the entire string matches. Unlike ``$``, this allows no trailing newline."""
    return rf"({text} RLIKE r'^(?:{pattern})\z')"


def match_or_empty(text: str, pattern: str) -> str:
    """Return ``text`` on a full match, else an empty string. ``text`` is evaluated only once."""
    return rf"regexp_extract({text}, r'^(?:{pattern})\z', 0)"


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only, regardless of locale."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def switch(selector: str, cases: Mapping[str, str]) -> str:
    """Build a CASE expression on ``selector`` that evaluates to null if no case matches."""
    branches = " ".join(f"WHEN '{name}' THEN {value}" for name, value in cases.items())
    return f"CASE {selector} {branches} END"


def per_table(
    tables: Iterable[SourceTable], build_expr: Callable[[SourceTable], str | int]
) -> str:
    """Build a CASE expression on ``source_table`` with one branch per table."""
    return switch("source_table", {table.name: build_expr(table) for table in tables})


def array_per_table(
    tables: Iterable[SourceTable], get_names: Callable[[SourceTable], Iterable[str]]
) -> str:
    """Build a CASE expression that returns an array of names for the row's ``source_table``."""
    # One literal per table keeps the plan small; the optimizer constant-folds the split.
    return per_table(
        tables, lambda table: f"split('{' '.join(get_names(table))}', ' ')"
    )


def column_indexes(table: SourceTable, columns: Iterable[str]) -> str:
    """Build an array of the zero-based indexes of ``columns`` in ``table``."""
    return f"array({', '.join(str(table.columns.index(name)) for name in columns)})"
