from __future__ import annotations

from base64 import b64encode
from datetime import date, datetime
from decimal import Decimal
from hashlib import md5
from random import Random

from strongroom.functions import csv_text, keys, measures, wire
from strongroom.model.sources import ORDERS, Field

NEW_YEAR = datetime(2024, 1, 1)


def evaluate(session, expression, inputs):
    df = session.createDataFrame([(text,) for text in inputs], "text string")
    return dict(df.selectExpr("text", expression).collect())


def assert_parse_results(session, expression, valid_cases, invalid_inputs=()):
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    assert evaluate(session, expression, expected) == expected


def test_infers_epoch_timestamp_unit_from_magnitude(strained):
    valid_cases = {
        "1704067200": NEW_YEAR,
        "1704067200000": NEW_YEAR,
        "1704067200000001": NEW_YEAR.replace(microsecond=1),
        "1000000000": datetime(2001, 9, 9, 1, 46, 40),
        "253402300799": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        "999999999",
        "253402300800",
        "-1704067200",
        "1704067200.0",
        "9" * 30,
        "",
    ]
    assert_parse_results(
        strained, wire.read_timestamp("text"), valid_cases, invalid_inputs
    )


def test_parses_timestamp_strings_without_timezone_conversion(strained):
    valid_cases = {
        "2024-01-01": NEW_YEAR,
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:00:00.5Z": NEW_YEAR.replace(microsecond=500_000),
    }
    invalid_inputs = [
        "2024-02-30",
        "2024-1-1",
        "2024-01-01\n",
        "2024-01-01T00:00:00Z",
        "2024-01-01 00:00:00.5Z",
        "2024-01-01T00:00:00+01:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00.1234567",
    ]
    assert_parse_results(
        strained, wire.read_timestamp("text"), valid_cases, invalid_inputs
    )


def test_parses_dates_from_epoch_days_and_timestamps(strained):
    valid_cases = {
        "7305": date(1990, 1, 1),
        "-1": date(1969, 12, 31),
        "1704067200": NEW_YEAR.date(),
        "2024-01-01 23:59:59": NEW_YEAR.date(),
    }
    assert_parse_results(
        strained, wire.read_date("text"), valid_cases, ["100000", "-100000", "soon"]
    )


def test_integer_and_boolean_parsing_is_strict(spark):
    valid_cases = {"007": 7, "-2147483648": -(2**31)}
    assert_parse_results(
        spark, wire.read_integer("text"), valid_cases, ["2147483648", "+1", " 1", "1.0"]
    )
    assert_parse_results(
        spark, wire.read_boolean("text"), {"true": True, "false": False}, ["TRUE", "1"]
    )


def test_base64_decimal_round_trip(spark):
    rng = Random(0)
    boundary_values = [0, -1, 127, 128, -128, -129, 10**15 - 1, 1 - 10**15]
    random_values = [
        rng.randrange(1 - 10**digits, 10**digits) for digits in list(range(1, 16)) * 10
    ]
    valid_cases = {
        b64encode(
            n.to_bytes(n.bit_length() // 8 + extra_bytes, signed=True)
        ).decode(): Decimal(n)
        / 100
        for n in boundary_values + random_values
        for extra_bytes in (1, 12)
    }
    out_of_range = [
        b64encode(n.to_bytes(12, signed=True)).decode()
        for n in (10**15, 2**64, -(2**70))
    ]
    invalid_inputs = [*out_of_range, "", "ATF", "AT=E", "====", "12.50"]
    assert_parse_results(
        spark, wire.parse_decimal("text", 15, 2), valid_cases, invalid_inputs
    )


def test_csv_parsing_distinguishes_null_from_empty_string(spark):
    valid_cases = {
        'a,,""': ["a", None, ""],
        ' a ,"b,""c""\nd"': [" a ", 'b,"c"\nd'],
        "": [None],
    }
    invalid_inputs = ['"open', 'a"b', '"a"b', "a\nb"]
    assert_parse_results(
        spark, csv_text.split_record("text"), valid_cases, invalid_inputs
    )


def test_long_csv_field_is_not_truncated(spark):
    text = 'say "hi",\n' * 100_000
    record = '"' + text.replace('"', '""') + '",end'
    assert_parse_results(spark, csv_text.split_record("text"), {record: [text, "end"]})


def test_csv_decimals_are_not_rounded(spark):
    parse_expr = csv_text.parse_field("text", Field("amount", "decimal(4,2)"))
    valid_cases = {"-1.5": Decimal("-1.50"), "99": Decimal("99.00")}
    assert_parse_results(
        spark, parse_expr, valid_cases, ["1.234", "100", "1e1", "1.", "1,5"]
    )


def test_hash_keys_match_md5_reference(spark):
    inputs = ["", "é😀", *map(str, range(200))]
    hub_keys = {
        text: md5(f"{text}|order_service".encode()).hexdigest() for text in inputs
    }
    assert_parse_results(spark, keys.hub_key("text", ORDERS), hub_keys)

    def compute_mart_id(text):
        return abs(int.from_bytes(md5(text.encode()).digest()[:4], signed=True))

    expected = {text: compute_mart_id(text) for text in inputs} | {
        None: compute_mart_id("UNKNOWN")
    }
    assert evaluate(spark, keys.mart_id("text"), expected) == expected


def test_ratios_round_half_away_from_zero(spark):
    ratio_expr = measures.rounded_ratio("CAST(text AS DECIMAL(38, 2))", "8")
    expected = {"1": Decimal("0.13"), "-1": Decimal("-0.13"), "0.99": Decimal("0.12")}
    assert_parse_results(spark, ratio_expr, expected)
