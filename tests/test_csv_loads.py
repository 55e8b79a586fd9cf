from __future__ import annotations

import re
from functools import partial
from random import Random

import pytest

from strongroom.ingest.load import SourceStore, load_named_files
from strongroom.model.sources import ORDER_STATUS_HISTORY, TABLES, USERS
from strongroom.operators.frames import union_all
from strongroom.plans.csv_loads import csv_bulk_load, csv_insert_new_users
from strongroom.sources.csv_files import read_csv_files
from strongroom.sources.exports import read_export
from tests.builders import write_shop_exports
from tests.compare import assert_matches_definition, assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module")
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16")
    return session


def write_file(directory, name, text):
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def make_users_csv(*user_ids):
    """Return CSV text with a header and one synthetic user per ID."""
    ts = "2024-12-01 00:00:00"
    rows = (
        f"{user_id},a@shop.test,A,B,,,{ts},active,{ts},,t,{ts},{ts},web,web"
        for user_id in user_ids
    )
    return "\n".join(["header", *rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_splits(tiny_splits, tmp_path, line_end):
    records = [
        "header",
        'a,"b\r\nc"',
        "",
        '"' + 'long ""line""\n' * 20 + '",é',
        '"x",""',
        "last",
    ]
    write_file(tmp_path, "users/a b+c.csv", line_end.join(records) + line_end)
    actual_df = read_csv_files(tiny_splits, str(tmp_path))
    line_ranges = [(1, 1), (2, 3), (4, 4), (5, 25), (26, 26), (27, 27)]
    assert_rows_equal(
        actual_df,
        [("users/a b+c.csv", n, records[n], *line_ranges[n]) for n in range(6)],
    )


def test_record_boundaries_match_sequential_parser_on_random_files(
    tiny_splits, tmp_path
):
    rng, expected = Random(0), []
    field_re = r'(?:"(?:[^"]|"")*+"?)?[^,\n]*'
    for name in map(str, range(12)):
        text = "".join(rng.choices('""",,\n\na', k=90)) + "\n"
        write_file(tmp_path, name, text)
        for record_no, record in enumerate(
            re.finditer(f"(?s)(?=.){field_re}(?:,{field_re})*\n?", text)
        ):
            line_range = (
                1 + text.count("\n", 0, offset)
                for offset in (record.start(), record.end() - 1)
            )
            expected.append((name, record_no, *line_range))
    assert_rows_equal(
        read_csv_files(tiny_splits, str(tmp_path)).drop("record_text"), expected
    )


def test_unclosed_quote_extends_to_eof_without_buffering_remaining_lines(
    tiny_splits, tmp_path
):
    write_file(tmp_path, "users/1.csv", "\n".join(["header", '"open', *["line"] * 9]))
    records_df = read_csv_files(tiny_splits, str(tmp_path)).drop("file_name")
    assert_rows_equal(records_df, [(0, "header", 1, 1), (1, '"open', 2, 11)])


def test_unescaped_quote_rejects_only_its_record_and_long_fields_load(spark, tmp_path):
    long_id = "line\n" * 20_000
    text = make_users_csv("u1", '5" x', "u3", f'"{long_id}"', "u5")
    write_file(tmp_path / "csv", "users/1.csv", text)
    users_df = csv_insert_new_users(
        spark, write_shop_exports(tmp_path / "data"), csv_dir=f"{tmp_path}/csv"
    )
    assert_rows_equal(
        users_df.select("user_external_id"), [("u1",), ("u3",), (long_id,), ("u5",)]
    )


def test_load_report_includes_every_file(spark, tmp_path):
    files = {
        "top.csv": make_users_csv("u1"),
        "users/deep/1.txt": make_users_csv("u2"),
        "users/0.csv": "",
    }
    for name, text in files.items():
        write_file(tmp_path, name, text)
    report_df = csv_bulk_load(spark, "", csv_dir=str(tmp_path))
    status_df = report_df.select("file_name", "records", "loaded")
    assert_rows_equal(status_df, zip(files, [1, 1, 0], [False, True, True]))


def test_load_named_files_is_idempotent(spark, tmp_path):
    files = {
        "a [1]*.dat": make_users_csv("u1"),
        "_b": make_users_csv("u2"),
        "c": make_users_csv("u3", '"'),
    }
    path_table_pairs = [
        (str(write_file(tmp_path, name, text)), "users") for name, text in files.items()
    ]
    store = SourceStore(spark, f"{tmp_path}/tables")
    for _ in range(2):
        records_df = load_named_files(store, path_table_pairs).select(
            "record_no", "reason", "loaded"
        )
        assert_rows_equal(
            records_df, [(1, None, True)] * 2 + [(1, None, False), (2, "shape", False)]
        )
    assert_rows_equal(
        store.table(USERS).read().select("user_external_id"), [("u1",), ("u2",)]
    )
    assert_rows_equal(
        store.rejected_lines.read(), [(f"users/{tmp_path}/c", 2, 3, 3, "shape")]
    )


def test_csv_round_trip_preserves_rows(spark, shop, tmp_path):
    tables = [USERS, ORDER_STATUS_HISTORY]
    store = SourceStore(spark, f"{tmp_path}/tables")
    with connect_duckdb(shop) as connection:
        for table in tables:
            path = write_file(tmp_path / "csv", f"{table.name}/all.csv", "")
            query = f"SELECT {', '.join(table.columns)} FROM {table.export}"
            connection.sql(f"COPY ({query}) TO '{path}'")
    report_df = csv_bulk_load(spark, shop, store.path, csv_dir=f"{tmp_path}/csv")
    assert report_df.filter("loaded").count() == len(tables)
    for table in tables:
        loaded_df = store.table(table).read().select(*table.columns)
        assert_rows_equal(
            loaded_df, read_export(spark, shop, table).select(*table.columns)
        )


def test_bulk_load_stores_only_valid_files_and_is_idempotent(spark, shop, tmp_path):
    store = SourceStore(spark, str(tmp_path))
    csv_bulk_load(spark, shop, store.path)
    report_df = csv_bulk_load(spark, shop, store.path)
    assert_matches_definition(report_df, "csv_bulk_load", shop)
    assert_matches_definition(store.rejected.read(), "csv_rejected_records", shop)
    stored_df = union_all(
        store.table(table).read().select("file_name") for table in TABLES
    )
    reported_counts_df = report_df.filter("loaded_rows > 0").select(
        "file_name", "loaded_rows"
    )
    assert_rows_equal(stored_df.groupBy("file_name").count(), reported_counts_df)


def test_rejects_new_file_containing_existing_key(spark, tmp_path):
    store = SourceStore(spark, f"{tmp_path}/tables")
    load = partial(
        csv_bulk_load, spark, str(tmp_path), store.path, csv_dir=f"{tmp_path}/csv"
    )
    write_file(tmp_path / "csv", "users/2.csv", make_users_csv("u1"))
    load()
    write_file(tmp_path / "csv", "users/1.csv", make_users_csv("u2", "u1"))
    status_df = load().select("file_name", "loaded")
    assert_rows_equal(status_df, [("users/1.csv", False), ("users/2.csv", True)])
    assert_rows_equal(store.table(USERS).read().select("user_external_id"), [("u1",)])


def test_insert_new_users_is_idempotent(spark, messy, tmp_path):
    csv_insert_new_users(spark, messy, str(tmp_path))
    rerun_df = csv_insert_new_users(spark, messy, str(tmp_path))
    assert_matches_definition(rerun_df, "csv_insert_new_users", messy)
