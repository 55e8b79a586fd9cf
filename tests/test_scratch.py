from __future__ import annotations

import pyarrow.parquet as pq

from strongroom.storage.scratch import ROW_GROUP_BYTES, staged


def test_staging_limits_row_group_size_for_large_partition(spark):
    df = spark.range(600_000, numPartitions=1).selectExpr(
        "unhex(sha2(STRING(id), 512)) AS blob"
    )
    with staged(df) as staged_df:
        (file,) = staged_df.inputFiles()
        footer = pq.read_metadata(file)
    sizes = [footer.row_group(n).total_byte_size for n in range(footer.num_row_groups)]
    assert footer.num_rows == 600_000
    assert len(sizes) > 1 and max(sizes) < 1.1 * ROW_GROUP_BYTES
