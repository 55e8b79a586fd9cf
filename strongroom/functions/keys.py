"""Hash key expressions. Keys are derived from business keys alone, so loads need no key lookups."""

from __future__ import annotations

from strongroom.functions.sql import per_table, string_literals
from strongroom.model.sources import TABLES, SourceTable

# Expressions for multi-table DataFrames with source_table and business_key columns.
TABLE_SYSTEM = per_table(TABLES, lambda table: string_literals(table.system))
ENTITY_HUB_KEY = f"md5(concat(business_key, '|', {TABLE_SYSTEM}))"


def hub_key(business_key: str, entity: SourceTable) -> str:
    """Return the MD5 of the raw business key and the entity's source system id, pipe-delimited."""
    return f"md5(concat({business_key}, '|{entity.system}'))"


def link_key(left_hub_key: str, right_hub_key: str) -> str:
    """Return the MD5 of two hub keys. Their fixed length makes the concatenation unambiguous."""
    return f"md5(concat({left_hub_key}, '|', {right_hub_key}))"


def mart_id(text: str) -> str:
    """Return a mart surrogate key: the absolute value of the first 32 MD5 bits as a signed int.

    Null is hashed as 'UNKNOWN'. Ids can collide, so marts group by the original string.
    """
    unsigned = (
        f"CAST(conv(left(md5(coalesce({text}, 'UNKNOWN')), 8), 16, 10) AS BIGINT)"
    )
    return f"abs(shiftright(shiftleft({unsigned}, 32), 32))"
