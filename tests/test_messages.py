from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from strongroom.cdc.envelopes import open_envelopes, get_message_routes
from strongroom.cdc.messages import read_messages
from strongroom.model.sources import ORDERS, SHIPMENTS, USERS
from strongroom.sources.change_log import TOPIC_PREFIX_SETTING, from_kafka_records
from tests.builders import (
    BROKER_TIME,
    december_day,
    make_log_record,
    make_change_log,
    to_epoch_millis,
)

USER_ROW = {"user_external_id": "u1", "status": "active"}
USER_JSON = json.dumps(USER_ROW)


@pytest.fixture
def read(spark, tmp_path):
    """Provide a parser for users-topic payloads that returns selected columns in input order."""

    def parse_payloads(payloads, *columns):
        log_df = make_change_log(
            spark, tmp_path, [make_log_record("users", payload) for payload in payloads]
        )
        messages_df = read_messages(log_df, columns=["status"], strays=True)
        return [
            tuple(row)
            for row in messages_df.orderBy("log_offset").select(*columns).collect()
        ]

    return parse_payloads


def test_classifies_each_message_as_exactly_one_kind(read):
    # The malformed payloads are synthetic.
    cases = {
        "change": [
            USER_ROW,
            f" {USER_JSON}\n",
            {"after": USER_ROW},
            {**USER_ROW, "__op": "whatever"},
        ],
        "delete": [{**USER_ROW, "__op": "d"}, {"before": USER_ROW}],
        "tombstone": [None, "", "{ }"],
        "malformed": [
            USER_JSON[:-1],
            USER_JSON * 2,
            f"{USER_JSON} x",
            f"{USER_JSON}]",
            f"[{USER_JSON}]",
            "null",
            "{'a':1}",
        ],
        "unknown_table": [{"after": USER_ROW, "source": {"table": "Users"}}],
        "no_image": [
            {**USER_ROW, "after": None},
            {"after": USER_JSON},
            {"after": [USER_ROW]},
        ],
        "no_key": [
            {"status": "x"},
            {"user_external_id": ""},
            {"user_external_id": {"a": 1}},
        ],
    }
    all_payloads = [payload for payloads in cases.values() for payload in payloads]
    assert read(all_payloads, "kind") == [
        (kind,) for kind, payloads in cases.items() for _ in payloads
    ]


def test_rejects_payload_with_injected_end_marker(read):
    # The injection payloads are synthetic.
    payloads = [
        f'{USER_JSON},{{"__end":{marker}}}] junk' for marker in ("true", '""', "null")
    ]
    assert read([*payloads, {**USER_ROW, "tags": []}], "kind") == [
        ("malformed",)
    ] * 3 + [("change",)]


def test_preserves_numeric_literal_formatting(read):
    literals = ["1.50", "1e3", "-0", "-1.0E+2", "7", '"a\\":1.50,"']
    rows = [
        f'{{"note":"x:2.0 ","status" : {text},"user_external_id":1.10}}'
        for text in literals
    ]
    expected = [("1.10", text) for text in [*literals[:-1], 'a":1.50,']]
    assert read(rows, "business_key", "status") == expected
    assert (
        read([f'{{"after":{row}}}' for row in rows], "business_key", "status")
        == expected
    )
    malformed = [
        f'{{"a":1.5,"user_external_id":{text}}}' for text in ("01.5", "1.", "1.5x")
    ]
    assert read(malformed, "kind") == [("malformed",)] * 3


def test_infers_missing_op_from_envelope_fields_even_when_null(read):
    payloads = [
        {"before": None, "after": USER_ROW},
        {"after": USER_ROW, "op": ""},
        {"before": USER_ROW},
        {**USER_ROW, "__op": "", "op": "r"},
    ]
    assert read(payloads, "op") == [("u",), ("c",), ("d",), ("r",)]


def test_before_image_fallback_applies_only_to_update_keys(read):
    payloads = [
        {"before": USER_ROW, "after": {"email": "a@shop.test"}, "op": op} for op in "uc"
    ]
    expected = [("change", "u1", None), ("no_key", None, None)]
    assert read(payloads, "kind", "business_key", "status") == expected


def test_change_time_falls_back_to_source_then_broker_timestamp(read):
    source = {"source": {"ts_ms": to_epoch_millis(december_day(2))}}
    payloads = [
        {**USER_ROW, **source, "__source_ts_ms": to_epoch_millis(december_day(1))},
        {**USER_ROW, **source, "__source_ts_ms": 0},
        {**USER_ROW, "__source_ts_ms": 10**14},
    ]
    assert read(payloads, "change_time") == [
        (december_day(1),),
        (december_day(2),),
        (BROKER_TIME,),
    ]


def test_nested_values_parse_as_null_but_json_like_strings_are_preserved(read):
    payloads = [
        {**USER_ROW, "status": status}
        for status in ({"a": 1}, '{"a":1}', ["x"], "[x]", 5, None)
    ]
    statuses = [None, '{"a":1}', None, "[x]", "5", None]
    assert read(payloads, "status", "is_bare") == list(
        zip(statuses, [False] * 5 + [True])
    )


def test_source_table_overrides_topic_even_when_unicode_escaped(spark, tmp_path):
    payload = json.dumps({"after": USER_ROW, "source": {"table": "users"}})
    escaped_payload = payload.replace("users", "user\\u0073").replace(
        "table", "\\u0074able"
    )
    records = [
        make_log_record("orders", payload),
        make_log_record("orders", escaped_payload),
        make_log_record("users", {"after": USER_ROW, "source": {"table": "orders"}}),
        make_log_record("users", payload, topic="another-shop.public.users"),
    ]
    messages_df = read_messages(make_change_log(spark, tmp_path, records), [USERS])
    assert {row.message_value for row in messages_df.collect()} == {
        payload,
        escaped_payload,
    }


def test_topic_prefix_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TOPIC_PREFIX_SETTING, "staging")
    records = [
        make_log_record("users", USER_ROW),
        make_log_record("users", USER_ROW, topic="staging.public.users"),
    ]
    (message,) = read_messages(make_change_log(session, tmp_path, records)).collect()
    assert message.topic == "staging.public.users"


def test_resolves_source_system_from_database_then_table(spark, tmp_path):
    records = [
        make_log_record("users", {"source": {"db": "order_service_db"}}),
        make_log_record("shipments", {"source": {"db": "replay_db"}}),
        make_log_record("coupons", {"code": 1}),
    ]
    routes = (
        get_message_routes(make_change_log(spark, tmp_path, records * 2))
        .orderBy("log_offset")
        .collect()
    )
    assert [(row.source_system_id, row.is_captured) for row in routes] == [
        ("order_service", True),
        ("logistics_service", True),
        ("user_service", False),
    ]


def test_rejects_column_with_conflicting_types_across_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="actual_delivery_date"):
        read_messages(
            make_change_log(spark, tmp_path, []),
            [ORDERS, SHIPMENTS],
            ["actual_delivery_date"],
        )


def test_kafka_timestamps_remain_in_utc(strained):
    kafka_df = strained.createDataFrame(
        [(b"k", "é".encode(), "t", 3, 7, datetime(2024, 12, 1, tzinfo=timezone.utc))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert from_kafka_records(kafka_df).collect() == [
        ("t", 3, 7, december_day(1), "k", "é")
    ]


def test_positional_parsing_matches_name_based_parsing(spark, tmp_path, read):
    metadata = {
        "__op": "u",
        "__source_ts_ms": to_epoch_millis(december_day(1)),
        "__source_lsn": 7,
        "__deleted": "false",
    }
    full_payload = (
        dict.fromkeys([USERS.serial_id, *USERS.columns]) | USER_ROW | metadata
    )
    regular_cases = [
        {},
        {"__op": ""},
        {"__op": "d"},
        {"__source_ts_ms": None},
        {"status": "[x]"},
    ]
    irregular_cases = [
        {"status": ["x"]},
        {"status": {"a": 1}},
        {"status": 1e30},
        {"before": USER_ROW},
    ]
    payloads = [
        full_payload | overrides for overrides in (*regular_cases, *irregular_cases)
    ]
    partial_payload = {
        name: value
        for name, value in full_payload.items()
        if name not in list(metadata)[2:]
    }
    payloads.append(partial_payload | {"__source_lsn __deleted": 7})

    log_df = make_change_log(
        spark, tmp_path, [make_log_record("users", payload) for payload in payloads]
    )
    envelopes = (
        open_envelopes(log_df, [USERS], strays=False).orderBy("log_offset").collect()
    )
    assert [row.is_regular for row in envelopes] == [
        n < len(regular_cases) for n in range(len(payloads))
    ]
    columns = ("kind", "op", "change_time", "lsn", "is_bare", "fields")
    reordered_payloads = [dict(reversed(payload.items())) for payload in payloads]
    assert read(payloads, *columns) == read(reordered_payloads, *columns)
