"""Expose a stored warehouse as SQL views for ad hoc queries and dashboards."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strongroom.analytics import cohorts
from strongroom.ingest.load import SourceStore
from strongroom.marts.deliveries import DELIVERY_MART
from strongroom.marts.purchases import PURCHASE_MART
from strongroom.marts.totals import PURCHASE_TOTALS
from strongroom.model.sources import ORDERS, TABLES
from strongroom.model.vault import REGISTRY, ALL_VAULT_TABLES
from strongroom.storage import files
from strongroom.vault.store import REJECTED_MESSAGES_TABLE, Vault

COHORT_VIEW = "cohort_report"

_MARTS = (PURCHASE_MART, PURCHASE_TOTALS, DELIVERY_MART)


def define_cohort_view(
    spark: SparkSession, warehouse_dir: str, year: int, name: str = COHORT_VIEW
) -> None:
    """Save a year's cohort report as a named view over the warehouse's ``orders`` table.

    Only the definition is stored, so the view reflects the orders present at read time.
    Repeating a definition is a no-op; reusing the name for another year raises ``FileExistsError``.
    """
    path = f"{warehouse_dir}/cohort_views/{name}.json"
    definition = json.dumps({"year": year})
    if not files.exists(spark, path):
        files.create_text_atomically(spark, path, definition)
    elif files.read_text(spark, path) != definition:
        raise FileExistsError(f"the view {name} is already defined for another year")


def _read_cohort_view(store: SourceStore, path: str) -> DataFrame:
    definition = json.loads(files.read_text(store.spark, path))
    return cohorts.build_cohort_report(store.table(ORDERS).read(), definition["year"])


def _build_readers(vault: Vault) -> dict[str, Callable[[], DataFrame]]:
    store = SourceStore(vault.spark, vault.path)
    views_dir = f"{vault.path}/cohort_views"
    tables = {REGISTRY: vault.registry, REJECTED_MESSAGES_TABLE: vault.rejected}
    tables |= {mart.name: mart.table(vault.spark, vault.path) for mart in _MARTS}
    tables |= {table.name: store.table(table) for table in TABLES}
    readers = {name: table.read for name, table in tables.items() if table.exists()}
    readers |= {
        t.name: partial(vault.read, t)
        for t in ALL_VAULT_TABLES
        if vault.table(t).exists()
    }
    for filename in files.list_names(vault.spark, views_dir):
        readers[filename.removesuffix(".json")] = partial(
            _read_cohort_view, store, f"{views_dir}/{filename}"
        )
    return readers


def register_views(vault: Vault, only: Collection[str] | None = None) -> list[str]:
    """Register stored tables and views as temporary views and return their names.

    Pass ``only`` to register a subset. Satellites include ``load_end_date``. Each view is a
    snapshot of the data at the time of this call.
    """
    readers = _build_readers(vault)
    names = sorted(name for name in readers if only is None or name in only)
    for name in names:
        readers[name]().createOrReplaceTempView(name)
    return names


def sql(spark: SparkSession, out_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query against the current state of a stored warehouse's tables and views."""
    register_views(Vault(spark, out_dir), only=re.findall(r"\w+", query.lower()))
    return spark.sql(query)
