from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from strongroom.storage import scratch
from strongroom.storage.append_only import AppendOnlyTable, SegmentedTable
from strongroom.storage.published import PublishedTable
from strongroom.storage.segments import (
    COMPACTION_THRESHOLD,
    date_zone_sql,
    key_zone_sql,
)
from strongroom.storage.upserts import UpsertTable
from tests.builders import land_file
from tests.compare import assert_rows_equal

DDL = "key string, rank bigint"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, n) for n in (6, 7, 8))


@pytest.mark.parametrize("planner", ["spark", "strained"])
def test_insert_skips_existing_keys_unless_new_row_takes_precedence(
    request, planner, tmp_path
):
    session = request.getfixturevalue(planner)
    table = AppendOnlyTable(session, f"{tmp_path}/table", DDL, ["key"])
    assert table.read().isEmpty()
    table.insert(session.createDataFrame([("a", 5), ("b", 5)], DDL))
    incoming = session.createDataFrame([("a", 1), ("b", 9), ("c", 5)], DDL)
    table.insert(incoming)
    assert_rows_equal(table.read(), [("a", 5), ("b", 5), ("c", 5)])
    table.insert(incoming, precedence=["rank"])
    assert_rows_equal(table.read(), [("a", 5), ("b", 5), ("c", 5), ("a", 1)])


def test_uncommitted_files_from_killed_job_are_ignored(spark, tmp_path):
    uncommitted_dir = tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    land_file(pa.table({"key": ["a"], "rank": [1]}), uncommitted_dir)
    table = AppendOnlyTable(spark, str(tmp_path), DDL, ["key"])
    table.insert(spark.createDataFrame([("a", 1)], DDL))
    assert_rows_equal(table.read(), [("a", 1)])


def test_small_files_are_compacted_and_duplicate_insert_writes_nothing(spark, tmp_path):
    table = SegmentedTable(
        spark, str(tmp_path), "id bigint", ["id"], zone=key_zone_sql("id")
    )
    table.insert(spark.range(100, 20_000, numPartitions=1))
    (large_file,) = table.read().inputFiles()
    for batch_id in range(2 * COMPACTION_THRESHOLD):
        table.insert(spark.range(batch_id + 1, numPartitions=1))
        assert len(table.read().inputFiles()) <= COMPACTION_THRESHOLD + 1
    assert large_file in table.read().inputFiles()
    assert_rows_equal(
        table.read().filter("id < 100"), spark.range(2 * COMPACTION_THRESHOLD)
    )

    paths_before = set(tmp_path.rglob("*"))
    table.insert(spark.range(5))
    assert set(tmp_path.rglob("*")) == paths_before


def test_batch_with_late_row_pushes_down_only_its_own_dates(spark, tmp_path, capsys):
    ddl = "day date"
    table = SegmentedTable(
        spark, str(tmp_path), ddl, ["day"], zone=date_zone_sql("day")
    )
    table.insert(spark.createDataFrame([(MONDAY,), (TUESDAY,), (WEDNESDAY,)], ddl))
    pruned = table.near(spark.createDataFrame([(MONDAY,), (WEDNESDAY,)], ddl))
    pruned.explain("formatted")
    assert "PushedFilters: [In(_zone" in capsys.readouterr().out
    assert_rows_equal(pruned, [(MONDAY,), (WEDNESDAY,)])


def test_replace_is_atomic_and_preserves_reader_snapshot(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    first_snapshot = table.replace(spark.range(2)).read()
    table.replace(spark.range(10, 11))
    assert len(table.unused_folders()) == 1
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('broken'), id) AS id")
        )
    assert_rows_equal(first_snapshot, [(0,), (1,)])
    assert_rows_equal(table.read(), [(10,)])


def test_replace_dates_overwrites_or_clears_only_listed_partitions(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "day")
    ddl = "day date, value int"
    table.replace(
        spark.createDataFrame([(MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1)], ddl)
    )
    updates = spark.createDataFrame([(MONDAY, 2), (TUESDAY, 2)], ddl)
    for _ in range(2):
        table.replace_dates(updates, [TUESDAY, WEDNESDAY])
        assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 2)])


def test_upserts_are_idempotent_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), DDL, ["key"], compact_after=2)
    batches = [[("a", 1, False), ("b", 1, False)], [("a", 2, False)], [("b", 0, True)]]
    expected_states = [[], [("a", 1), ("b", 1)], [("a", 2), ("b", 1)], [("a", 2)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.upsert(
                spark.createDataFrame(rows, f"{DDL}, is_deleted boolean"), batch_id
            )
        assert_rows_equal(table.read(before=batch_id), expected_states[batch_id])
        assert_rows_equal(table.read(), expected_states[batch_id + 1])


def test_small_upserts_avoid_full_table_scan_and_rewrite(spark, tmp_path, capsys):
    table = UpsertTable(spark, str(tmp_path), DDL, ["key"], compact_after=2)
    (large_file,) = table.upsert(
        spark.range(20_000, numPartitions=1).selectExpr(
            "STRING(id) AS key", "id AS rank"
        ),
        0,
    ).inputFiles()
    for batch_id in range(1, 5):
        row_sql = (
            f"SELECT '{batch_id}' AS key, -1L AS rank, {batch_id == 1} AS is_deleted"
        )
        table.upsert(spark.sql(row_sql), batch_id)
    matched = table.read(
        matching=spark.createDataFrame([("1",), ("2",), ("9",)], "key string")
    )
    matched.explain("formatted")
    assert "In(_zone" in capsys.readouterr().out
    assert_rows_equal(matched, [("2", -1), ("9", 9)])
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) < 5
    )


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.staged(spark.range(3)):
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert materialized.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "step")
