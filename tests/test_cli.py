from __future__ import annotations

from datetime import date

import pytest

from strongroom.catalog import define_cohort_view
from strongroom.cli import main
from strongroom.plans.registry import JOBS
from tests.builders import change, december_day, land_messages, find_colliding_skus


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_registers_report_view(spark, shop, tmp_path):
    report_path = f"{tmp_path}/report"
    options = [
        "--data-dir",
        shop,
        "--year",
        "2023",
        "--skip-cancelled",
        "--save",
        report_path,
    ]
    assert main(["cohort_report", *options]) == 0
    for report_df in (spark.read.parquet(report_path), spark.table("cohort_report")):
        assert max(row.cohort_month for row in report_df.collect()) == date(2023, 12, 1)


def test_sql_queries_cohort_view_after_csv_load(spark, tmp_path, capsys):
    # Synthetic order record.
    ts = "2023-03-04 00:00:00"
    order = f"o1,u1,N1,{ts},paid,7,0,0,0,7,EUR,a1,standard,,,card,paid,{ts},,t,{ts},{ts},web,web"
    (tmp_path / "export.txt").write_text(f"header\n{order}\n")
    out_args = ["--out-dir", f"{tmp_path}/warehouse"]
    define_cohort_view(spark.newSession(), out_args[1], 2023)
    assert (
        main(["load_csv", *out_args, "--files", f"orders={tmp_path}/export.txt"]) == 0
    )
    assert (
        main(["sql", *out_args, "--query", "SELECT cohort_month FROM cohort_report"])
        == 0
    )
    assert "2023-03-01" in capsys.readouterr().out


def test_rejected_mart_fails_command_and_sql_reads_previous_release(
    spark, tmp_path, capsys
):
    out_args = ["--out-dir", f"{tmp_path}/warehouse"]
    first_sku, second_sku = find_colliding_skus()
    for sku, exit_code in ((first_sku, 0), (second_sku, 1)):
        sale = change(
            "order_items",
            december_day(1),
            order_external_id="o1",
            product_sku=sku,
            quantity=1,
        )
        data_args = ["--data-dir", land_messages(tmp_path / "data", [sale])]
        assert main(["purchase_analytics_refresh", *data_args, *out_args]) == exit_code

    capsys.readouterr()
    assert (
        main(
            ["sql", *out_args, "--query", "SELECT product_sku FROM purchase_analytics"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert first_sku in stdout and second_sku not in stdout
