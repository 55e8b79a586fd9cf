"""Builders for test change logs and exports. All IDs and values in the tests are synthetic."""

from __future__ import annotations

import json
import os
import time
from base64 import b64encode
from collections.abc import Sequence
from datetime import datetime, timedelta
from hashlib import md5
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from strongroom.model.sources import EXPORTED_TABLES
from strongroom.sources.change_log import get_change_log_path, read_change_log
from tests.messy_shop import EPOCH, LOG_SCHEMA

BROKER_TIME = datetime(2025, 2, 1)

_offsets = count()


def december_day(day: int) -> datetime:
    """Return midnight on the given day of December 2024."""
    return datetime(2024, 12, day)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def encode_amount(amount: int) -> str:
    """Encode an amount in the base64 format used by CDC messages."""
    return b64encode(amount.to_bytes(4, signed=True)).decode()


def find_colliding_skus() -> tuple[str, str]:
    sku_by_mart_id = {}
    for sku in (f"SKU-{n}" for n in count()):
        mart_id = abs(int.from_bytes(md5(sku.encode()).digest()[:4], signed=True))
        if sku_by_mart_id.setdefault(mart_id, sku) != sku:
            return sku_by_mart_id[mart_id], sku


def make_log_record(table: str, payload: dict | str | None, **overrides) -> dict:
    """Build a change log record with a unique offset."""
    return {
        "topic": f"postgres-master.public.{table}",
        "partition_id": 0,
        "log_offset": next(_offsets),
        "broker_ts": BROKER_TIME,
        "message_value": json.dumps(payload) if isinstance(payload, dict) else payload,
        **overrides,
    }


def change(
    table: str, at: datetime, op: str = "u", lsn: int | None = 1, **image
) -> dict:
    """Build a change log record containing a flattened CDC message."""
    metadata = {"__op": op, "__source_ts_ms": to_epoch_millis(at), "__source_lsn": lsn}
    return make_log_record(table, image | metadata)


def land_file(table: pa.Table, table_dir: Path | str, days_old: int = 0) -> None:
    """Atomically add a Parquet file to a table directory, keeping it hidden until fully written."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid4().hex}.parquet"
    pq.write_table(table, f"{table_dir}/_{filename}")
    os.utime(f"{table_dir}/_{filename}", (time.time() - days_old * 86_400,) * 2)
    Path(table_dir, f"_{filename}").rename(Path(table_dir, filename))


def land_messages(data_dir: Path | str, records: Sequence[dict]) -> str:
    land_file(
        pa.Table.from_pylist(records, LOG_SCHEMA), get_change_log_path(str(data_dir))
    )
    return str(data_dir)


def make_change_log(
    spark: SparkSession, base_dir: Path, records: Sequence[dict]
) -> DataFrame:
    return read_change_log(spark, land_messages(base_dir / uuid4().hex, records))


def write_shop_exports(data_dir: Path, **exports: Sequence[dict]) -> str:
    """Write rows to ``data_dir`` by export name. Omitted exports are empty; omitted fields are null."""
    for table in EXPORTED_TABLES:
        column_types = {
            table.serial_id: "bigint",
            **{field.name: field.type for field in table.fields},
        }
        null_exprs = (
            f"NULL::{dtype.removesuffix('_ntz')} AS {name}"
            for name, dtype in column_types.items()
        )
        schema = pa.table(duckdb.sql(f"SELECT {', '.join(null_exprs)}")).schema
        arrow_table = pa.Table.from_pylist(exports.get(table.export, []), schema)
        land_file(arrow_table, data_dir / f"{table.export}.parquet")
    return str(data_dir)
