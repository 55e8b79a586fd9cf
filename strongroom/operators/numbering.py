"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from strongroom.storage.scratch import materialize

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_BITS = 33


def add_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in ascending ``order``.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions. The partitions are materialized first, because their boundaries are
    sampled and would differ between the two reads. One count per partition is collected.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(ordered.withColumn("_id", monotonically_increasing_id()))
    partition_id = f"CAST(shiftright(_id, {_ROW_INDEX_BITS}) AS INT)"
    row_counts = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return indexed.withColumn(
        name, expr(f"{offset_expr} + (_id & {2**_ROW_INDEX_BITS - 1})")
    ).drop("_id")
