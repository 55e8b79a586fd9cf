from __future__ import annotations

from strongroom.operators.frames import deduplicate_for_write
from tests.compare import assert_rows_equal


def test_splits_only_large_partitions_and_removes_duplicates(strained):
    sizes = {"small": 10, "large": 200, None: 200}
    rows = [
        (partition, n * 10**9) for partition, size in sizes.items() for n in range(size)
    ]
    duplicated_df = strained.createDataFrame(rows * 2, "folder string, id long")
    deduplicated_df = deduplicate_for_write(
        duplicated_df, ["folder"], "id", part_rows=20
    )
    actual = deduplicated_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_rows_equal([row[:2] for row in actual], rows)
    is_split = {
        name: len({row.task for row in actual if row.folder == name}) > 1
        for name in sizes
    }
    assert is_split == {"small": False, "large": True, None: True}
