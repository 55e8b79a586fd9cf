"""Test the physical plan properties that keep the jobs efficient at scale."""

from __future__ import annotations

import re

import pytest

from strongroom.cdc.changes import version_candidates
from strongroom.model.sources import ORDERS
from strongroom.operators.versions import get_latest_versions
from strongroom.plans import customers, marts
from strongroom.sources.change_log import read_change_log, split_by_arrival
from tests.builders import december_day


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filters_on_decoded_columns_parse_json_once(spark, shop, plan_of):
    changes = version_candidates(
        read_change_log(spark, shop), [ORDERS], ["status", "order_date"]
    )
    filtered = changes.filter("status = 'paid' AND order_date < load_date")
    assert plan_of(filtered).count("from_json(ArrayType") == 1


def test_topic_and_arrival_filters_are_pushed_down(spark, shop, plan_of):
    _, recent = split_by_arrival(read_change_log(spark, shop), december_day(9))
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(version_candidates(recent, [ORDERS]))
    )
    assert (
        "StringStartsWith(topic" in pushed_filters
        and "GreaterThanOrEqual(broker_ts" in pushed_filters
    )


def test_latest_versions_applies_window_group_limit_before_shuffle(
    spark, shop, plan_of
):
    changes = version_candidates(read_change_log(spark, shop), [ORDERS])
    assert "row_number(), 1, Partial" in plan_of(
        get_latest_versions(changes, ["business_key"])
    )


def test_cohort_report_prunes_columns_and_has_no_joins(spark, shop, plan_of):
    plan = plan_of(customers.cohort_report(spark, shop))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {"user_external_id", "order_date", "total_amount"}
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job", [marts.purchase_top_products, marts.warehouse_daily_ranking]
)
def test_rankings_are_sorted_by_date_descending_then_position(spark, shop, job):
    sort_keys = [
        (-row[0].toordinal(), row.position) for row in job(spark, shop).collect()
    ]
    assert sort_keys == sorted(sort_keys)
