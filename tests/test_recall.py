"""Questions about the present and the past, answered from a stored warehouse without the log."""

from __future__ import annotations

from functools import partial

import pytest

from strongroom.model import vault as model
from strongroom.plans import history
from strongroom.session import run_concurrently
from strongroom.sources.change_log import read_change_log, split_by_arrival
from strongroom.streaming.archive import RawArchive
from strongroom.vault.load import VaultLoader
from strongroom.vault.store import UnloadedVaultError, Vault
from tests.compare import assert_matches_definition

SATELLITE_JOBS = (
    history.history_drop_unchanged_versions,
    history.order_items_price_as_of,
    history.users_bitemporal_status,
    history.vault_pit_orders,
)
JOBS_WITH_REFERENCES = (
    history.link_warehouse_effectivity,
    history.vault_current_orders,
    history.vault_shipments_as_of,
)
TABLES = (
    *model.CHANGES_ONLY_SATELLITES,
    model.SAT_PRODUCT_DETAILS,
    model.SAT_USER_DETAILS,
    model.HUB_ORDER,
    model.HUB_PRODUCT,
    model.HUB_USER,
)


@pytest.fixture
def assert_answers(spark, messy, tmp_path, monkeypatch):
    monkeypatch.delattr(history, "read_change_log")

    def check(job):
        assert_matches_definition(
            job(spark, messy, stored_dir=str(tmp_path)), job.__name__, messy
        )

    return lambda jobs: run_concurrently(spark, [partial(check, job) for job in jobs])


def test_satellites_answer_in_whatever_order_they_were_loaded(
    spark, messy, tmp_path, assert_answers
):
    loader = VaultLoader(Vault(spark, str(tmp_path)), TABLES)
    for batch in reversed(
        split_by_arrival(read_change_log(spark, messy), history.YEAR_END_CLOSE)
    ):
        loader.load_changes(batch)
    assert_answers(SATELLITE_JOBS)
    with pytest.raises(UnloadedVaultError, match="origin_warehouse_code"):
        history.link_warehouse_effectivity(spark, messy, stored_dir=str(tmp_path))


def test_the_archive_answers_what_no_satellite_does(
    spark, messy, tmp_path, assert_answers
):
    RawArchive(spark, str(tmp_path)).write_batch(read_change_log(spark, messy), 0)
    assert_answers([*SATELLITE_JOBS, *JOBS_WITH_REFERENCES])


@pytest.mark.parametrize("job", [*SATELLITE_JOBS, *JOBS_WITH_REFERENCES])
def test_an_empty_folder_is_not_taken_for_an_empty_history(spark, messy, tmp_path, job):
    with pytest.raises(UnloadedVaultError):
        job(spark, messy, stored_dir=str(tmp_path))
