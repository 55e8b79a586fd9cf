"""Generate a small shop dataset with frequent key and timestamp collisions and malformed input.

All data is synthetic, including the corrupted messages and records. Keys are skewed: each entity
has one hot key that accounts for about a third of the rows.
"""

from __future__ import annotations

import json
from base64 import b64encode
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from strongroom.model import sources
from strongroom.model.sources import ENTITY_BY_COLUMN, TABLES, Field, SourceTable

EPOCH = datetime(1970, 1, 1)
LOG_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "partition_id": pa.int32(),
        "log_offset": pa.int64(),
        "broker_ts": pa.timestamp("us"),
        "message_key": pa.string(),
        "message_value": pa.string(),
    }
)
CSV_SCHEMA = pa.schema(
    {"file_name": pa.string(), "record_no": pa.int64(), "record_text": pa.string()}
)
_ARROW_TYPES = {
    sources.STRING: pa.string(),
    sources.INT: pa.int32(),
    sources.BOOLEAN: pa.bool_(),
    sources.DATE: pa.date32(),
    sources.TIMESTAMP: pa.timestamp("us"),
}

# Job cutoff timestamps, plus one that falls in the Los Angeles DST gap.
_BOUNDARY_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 2),
    datetime(2024, 12, 20),
    datetime(2024, 12, 31),
    datetime(2025, 1, 1),
    datetime(2025, 1, 7),
    datetime(2025, 1, 15),
    datetime(2025, 1, 27),
]
_CATEGORICAL_VALUES = {
    "status": ["created", "paid", "cancelled", "Paid"],
    "destination_type": ["pickup_point", "address", "locker", "Address"],
    "currency": ["USD"] * 8 + ["€€€", "EURO", ""],
    "location_code": [
        "warehouses-0",
        "warehouses-1",
        *(f"depot-{n}" for n in range(12)),
    ],
    "email": ["", " ", " A1@shop.test", *(f"a{n}@shop.test" for n in range(40))],
    "phone": ["none", "+0 01", *(f"{n:03d}" for n in range(40))],
}
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "Zed",
    'say "hi", ok',
    "a\nb",
    "{}",
    "[x]",
    "é😀" * 140,
    "\\",
    "null",
]
_EDGE_CASE_FIELDS = [
    *[
        "",
        "n/a",
        "true",
        "TRUE",
        " 7",
        "+7",
        "007",
        "-0",
        "12\n",
        True,
        5.5,
        0,
        -1,
        2**31,
        2**70,
    ],
    *[
        {"a": 1},
        [],
        ["x"],
        99_999,
        100_000,
        -99_999,
        10**9 - 1,
        10**9,
        10**12 - 1,
        10**18,
    ],
    *[
        "2024-02-30",
        "2024-12-05",
        "2024-12-05T10:00:00Z",
        "2024-12-05T10:00:00.5Z",
        "2024-1-5",
    ],
    *[
        "2024-12-05 10:00:00.1234567",
        "2024-12-05 24:00:00",
        "2024-12-05T10:00:00+01:00",
    ],
    *[
        "/w==",
        "ATFE",
        "ATF",
        "AT=E",
        "AAAAAAAAAAE=",
        "f/////////8=",
        "gAAAAAAAAAA=",
        "====",
    ],
]
_EDGE_CASE_CSV_FIELDS = [
    *[
        "",
        '""',
        "x",
        " 1",
        "1.",
        "-0",
        "1.234",
        "2147483648",
        "T",
        "False",
        "yes",
        "9" * 14,
    ],
    *[
        "2024-02-30",
        "2024-12-05T10:00:00",
        "2024-12-05 10:00:60",
        'a"b',
        '"a"b',
        '"open',
        "a,b",
    ],
]


class _ShopDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self, step_days: int = 7) -> datetime:
        if self.chance(0.4):
            return self.random.choice(_BOUNDARY_TIMESTAMPS) + timedelta(
                milliseconds=self.random.randint(-1, 1)
            )
        days = step_days * self.random.randrange(9)
        return datetime(2025, 2, 1) - timedelta(
            days=days, seconds=self.random.randrange(86400)
        )

    def key(self, entity: str) -> str:
        if self.chance(0.03):
            return self.random.choice(["", f"{entity}-1".upper(), f"{entity}-1 "])
        num_keys = 6 if entity == "warehouses" else 45
        return (
            f"{entity}-{0 if self.chance(1 / 3) else self.random.randrange(num_keys)}"
        )

    def value(self, table: SourceTable, field: Field):
        if not field.required and self.chance(0.3):
            return None
        if field.name in table.key or field.name in ENTITY_BY_COLUMN:
            return self.key(ENTITY_BY_COLUMN.get(field.name, table.name))
        if field.name in table.unique:
            return f"no-{self.random.randrange(200)}"
        if field.is_decimal:
            return Decimal(self.random.choice([0, 1, -129, 128, 78148, 5])).scaleb(
                -field.digits[1]
            )
        match field.type:
            case sources.TIMESTAMP:
                return self.moment(60 if field.name == "order_date" else 7)
            case sources.DATE:
                return date(1970, 1, 1) + timedelta(
                    days=self.random.choice([-166, 0, 7305, 20060])
                )
            case sources.INT:
                return self.random.choice([1, 1, 2, 3, 0, -2, 2**31 - 1, 40])
            case sources.BOOLEAN:
                return self.chance(0.8)
        if categories := _CATEGORICAL_VALUES.get(
            field.name.removeprefix("old_").removeprefix("new_")
        ):
            return self.random.choice(categories)
        return self.random.choice(
            _EDGE_CASE_STRINGS if self.chance(0.1) else ["Alpha", "beta"]
        )

    def row(self, table: SourceTable) -> dict:
        return {field.name: self.value(table, field) for field in table.fields}

    def export(self, table: SourceTable) -> list[dict]:
        if not table.is_entity:
            rows = [self.row(table) for _ in range(240)]
            return [
                {table.serial_id: n, **row} for n, row in enumerate(rows + rows[:10])
            ]
        num_rows = {"orders": 120, "shipments": 200, "warehouses": 4}.get(
            table.name, 40
        )
        keys = ["", *(f"{table.name}-{n}" for n in range(num_rows) if n != 2)]
        return [{**self.row(table), table.key[0]: key} for key in keys]

    def on_wire(self, value):
        if self.chance(0.05):
            return self.random.choice(_EDGE_CASE_FIELDS)
        match value:
            case datetime():
                micros = (value - EPOCH) // timedelta(microseconds=1)
                return self.random.choice(
                    [micros, micros // 1000, str(micros), str(value)]
                )
            case date():
                return self.random.choice([(value - EPOCH.date()).days, str(value)])
            case Decimal():
                unscaled = int(value.scaleb(-value.as_tuple().exponent))
                num_bytes = unscaled.bit_length() // 8 + 1
                return b64encode(unscaled.to_bytes(num_bytes, signed=True)).decode()
        return value

    def image(self, table: SourceTable) -> dict:
        row = {name: self.on_wire(value) for name, value in self.row(table).items()}
        if self.chance(0.06):
            return {
                **{name: row[name] for name in table.key},
                table.attributes[0]: None,
                "x": 1,
            }
        extra_fields = {"note": "x", "Status": 1, "__hint": 1, "product_sku": "stray"}
        sampled_fields = {
            name: value for name, value in row.items() if self.chance(0.96)
        }
        return {
            table.serial_id: 1,
            **(extra_fields if self.chance(0.1) else {}),
            **sampled_fields,
        }

    def body(self, table: SourceTable, image: dict) -> dict:
        op = self.random.choice([*"ccuuuuurd", "", "x", "U", None])
        millis = (self.moment() - EPOCH) // timedelta(milliseconds=1)
        ts_ms = (
            self.random.choice([0, -5, "soon", 10**14, 1.5])
            if self.chance(0.05)
            else millis
        )
        lsn = self.random.choice([1, 2, 3, 2**40, None])
        if self.chance(0.7):
            metadata = {"__op": op, "__source_ts_ms": ts_ms, "__source_lsn": lsn}
            return {
                **image,
                **{name: v for name, v in metadata.items() if self.chance(0.95)},
            }
        source = {
            "db": self.random.choice(
                ["user_service_db", "order_service_db", "replay_db"]
            ),
            "table": self.random.choice(
                [table.name] * 12 + ["", "Orders", "../a b", None]
            ),
            "ts_ms": ts_ms,
            "lsn": lsn,
        }
        invalid_images = [None, None, "text", json.dumps(image), [image], 7, {}]
        before, after = (
            self.random.choice(invalid_images) if self.chance(0.15) else row_image
            for row_image in (self.image(table), image)
        )
        envelope = {"before": before, "after": after, "op": op, "source": source}
        return {name: value for name, value in envelope.items() if self.chance(0.9)}

    def message_value(self, body: dict) -> str | None:
        text = json.dumps(
            body, ensure_ascii=self.chance(0.5), indent=self.random.choice([None, 1])
        )
        if self.chance(0.9):
            return text
        split_at = self.random.randrange(len(text))
        escaped = text.replace('"table"', r'"table"').replace('s"', r's"')
        malformed = [
            text[:split_at],
            text[split_at:],
            f"{text} x",
            text + text,
            f"{text},{text}",
            f"{text}]",
        ]
        non_objects = [f"[{text}]", "null", "7", " ", "{'a': 1}"]
        return self.random.choice(
            [None, "", " { } ", f" {text}\n", escaped, *malformed, *non_objects]
        )

    def log(self, num_messages: int) -> list[dict]:
        rows, last_images = [], {}
        for offset in range(num_messages):
            table = self.random.choice([*TABLES, sources.ORDERS, sources.SHIPMENTS])
            if table not in last_images or self.chance(0.7):
                last_images[table] = self.image(table)
            topic = f"postgres-master.public.{table.name}"
            edge_case_topics = [
                f"{topic}.replay",
                f"other.public.{table.name}",
                "postgres-master.public.users",
                "postgres-master.public.audit",
                "postgres-master.heartbeat",
            ]
            rows.append(
                {
                    "topic": (
                        self.random.choice(edge_case_topics)
                        if self.chance(0.1)
                        else topic
                    ),
                    "partition_id": self.random.randrange(2),
                    "log_offset": offset,
                    "broker_ts": self.moment()
                    + timedelta(microseconds=self.chance(0.3) * 500),
                    "message_key": self.key("id"),
                    "message_value": self.message_value(
                        self.body(table, last_images[table])
                    ),
                }
            )
        resent_rows = [
            {**row, "log_offset": row["log_offset"] + num_messages}
            for row in rows[::25]
        ]
        return rows + resent_rows + rows[::15] + rows[::45]

    def csv_field(self, value, corruption_rate: float) -> str:
        if self.chance(corruption_rate):
            return self.random.choice(_EDGE_CASE_CSV_FIELDS)
        text = (
            ""
            if value is None
            else f"{value:f}" if isinstance(value, Decimal) else str(value)
        )
        needs_quotes = (
            value == "" or set(text) & set('",\n') or (text and self.chance(0.05))
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def csv_records(self) -> list[dict]:
        files = {
            "loose.csv": ["a"],
            "users": [""],
            "unknown/1.csv": ["a,b"],
            "orders/0.csv": [],
        }
        for table in TABLES:
            for batch, (num_rows, corruption_rate) in enumerate(
                [(1, 0), (2, 0), (3, 0), (60, 0.03)], start=1
            ):
                files[f"{table.name}/{batch}.csv"] = [
                    ",".join(
                        self.csv_field(value, corruption_rate)
                        for value in self.row(table).values()
                    )
                    for _ in range(num_rows)
                ]
        return [
            {"file_name": name, "record_no": record_no, "record_text": text}
            for name, records in files.items()
            for record_no, text in enumerate(['"a header', *records])
        ]


def _export_schema(table: SourceTable) -> pa.Schema:
    types = {
        f.name: _ARROW_TYPES.get(f.type) or pa.decimal128(*f.digits)
        for f in table.fields
    }
    return pa.schema(
        types if table.is_entity else {table.serial_id: pa.int64(), **types}
    )


def write(data_dir: Path, seed: int) -> str:
    """Write all input tables to the data directory as Parquet and return its path."""
    generator = _ShopDataGenerator(seed)
    tables = {
        "change_events": (generator.log(2500), LOG_SCHEMA),
        "csv_records": (generator.csv_records(), CSV_SCHEMA),
        **{
            t.export: (generator.export(t), _export_schema(t))
            for t in sources.EXPORTED_TABLES
        },
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
