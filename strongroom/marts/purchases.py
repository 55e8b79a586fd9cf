"""Purchase mart: quantity, amount and average price per day and product.

An item is keyed by order and product. Its purchase date is the order date, falling back to the
item's own timestamp. Items are aggregated before joining product attributes, so even a hot product
has only one row per day in that join. Brand is a proxy for supplier; currencies are not converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from strongroom.functions.keys import mart_id
from strongroom.functions.measures import money_sum
from strongroom.marts.refresh import Mart
from strongroom.model import vault as model
from strongroom.model.sources import ORDER_ITEMS
from strongroom.operators.frames import get_first_row_per_key
from strongroom.operators.skew import join_dimension
from strongroom.vault.store import Vault

PURCHASE_MART = Mart(
    "purchase_analytics", "purchase_date", ("product_id", "supplier_id")
)
DATE_PRODUCT_KEYS = ["purchase_date", "product_sku"]

VAULT_INPUTS = (
    model.SAT_ORDER_ITEM_DETAILS,
    model.SAT_ORDER_DETAILS,
    model.SAT_PRODUCT_DETAILS,
    model.LINK_ORDER_ITEM,
    model.HUB_ORDER,
    model.HUB_PRODUCT,
)

# Maps each product attribute to the item column holding its value at the time of sale.
_SNAPSHOT_COLUMNS = {
    "product_name": "product_name_snapshot",
    "category": "product_category_snapshot",
    "brand": "product_brand_snapshot",
}
_UNKNOWN = "'Unknown'"
_ITEM_FACT_COLUMNS = (
    "quantity",
    "unit_price",
    "total_price",
    *_SNAPSHOT_COLUMNS.values(),
)
_TOTAL_AGGREGATES = (
    "sum(nvl(quantity, 0)) AS purchase_qty",
    f"{money_sum('nvl(total_price, 0)')} AS total_purchase_amount",
)


def with_purchase_date(
    items: DataFrame,
    orders: DataFrame,
    join_key: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Add ``purchase_date`` from ``order_date``, falling back to the item's ``own_time``."""
    joined = join_dimension(
        items, orders.select(join_key, "order_date"), join_key, counted_in=counted_in
    )
    return joined.selectExpr(
        *items.columns, "DATE(nvl(order_date, own_time)) AS purchase_date"
    )


def deduplicate_exported_items(order_items: DataFrame) -> DataFrame:
    """Keep the first line per order and product, matching the vault's behavior."""
    return get_first_row_per_key(order_items, ORDER_ITEMS.key, [ORDER_ITEMS.serial_id])


def _product_attribute_sql(attribute: str, fallback: str) -> str:
    """Return SQL for a product attribute, defaulting to the greatest item snapshot value.

    Null snapshots are treated as ``fallback``.
    """
    fallback_sql = f"IF(lacks_{attribute}, {fallback}, NULL)"
    return f"nvl({attribute}, greatest({_SNAPSHOT_COLUMNS[attribute]}, {fallback_sql}))"


def _build_mart_rows(items: DataFrame, products: DataFrame, join_key: str) -> DataFrame:
    daily_sales = items.groupBy("purchase_date", join_key).agg(
        *map(expr, _TOTAL_AGGREGATES),
        expr("CAST(sum(nvl(unit_price, 0)) AS DOUBLE) / count(*) AS avg_unit_price"),
        *(expr(f"max({column}) AS {column}") for column in _SNAPSHOT_COLUMNS.values()),
        *(
            expr(f"any({column} IS NULL) AS lacks_{name}")
            for name, column in _SNAPSHOT_COLUMNS.items()
        ),
    )
    return daily_sales.join(products, join_key, "left").selectExpr(
        *DATE_PRODUCT_KEYS,
        f"{mart_id('product_sku')} AS product_id",
        f"{_product_attribute_sql('product_name', 'product_sku')} AS product_name",
        f"{_product_attribute_sql('category', _UNKNOWN)} AS category",
        f"{mart_id('nvl(brand, product_brand_snapshot)')} AS supplier_id",
        f"{_product_attribute_sql('brand', _UNKNOWN)} AS supplier_name",
        "purchase_qty",
        "total_purchase_amount",
        "avg_unit_price",
    )


def from_vault(vault: Vault) -> DataFrame:
    """Build the mart from current vault versions, including cancelled and deleted orders."""
    order_key = model.HUB_ORDER.key
    product_key = model.HUB_PRODUCT.key
    items = vault.current(model.SAT_ORDER_ITEM_DETAILS).selectExpr(
        order_key,
        product_key,
        *_ITEM_FACT_COLUMNS,
        "nvl(created_at, load_date) AS own_time",
    )
    orders = vault.current(model.SAT_ORDER_DETAILS)
    dated_items = with_purchase_date(
        items, orders, order_key, counted_in=vault.read(model.LINK_ORDER_ITEM)
    )
    skus = vault.read(model.HUB_PRODUCT).select(product_key, "product_sku")
    products = skus.join(vault.current(model.SAT_PRODUCT_DETAILS), product_key, "left")
    return _build_mart_rows(dated_items, products, product_key)


def build_from_exports(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the mart from exports, the only source that covers the full history."""
    items = deduplicate_exported_items(order_items).selectExpr(
        *ORDER_ITEMS.key, *_ITEM_FACT_COLUMNS, "created_at AS own_time"
    )
    dated_items = with_purchase_date(
        items, orders, "order_external_id", counted_in=order_items
    )
    return _build_mart_rows(dated_items, products, "product_sku")


def get_daily_top_products(
    order_items: DataFrame, orders: DataFrame, top_n: int
) -> DataFrame:
    """Return each day's ``top_n`` products by amount, along with the daily total."""
    items = deduplicate_exported_items(order_items).selectExpr(
        *ORDER_ITEMS.key, "quantity", "total_price", "created_at AS own_time"
    )
    # Rank the daily subtotal (null SKU) ahead of the products so a single top-N window returns
    # both. Spark also applies the window's limit before the shuffle.
    rank_window = """OVER (PARTITION BY purchase_date
        ORDER BY product_sku IS NOT NULL, total_purchase_amount DESC, product_sku)"""
    return (
        with_purchase_date(items, orders, "order_external_id", counted_in=order_items)
        .groupingSets([DATE_PRODUCT_KEYS, ["purchase_date"]], *DATE_PRODUCT_KEYS)
        .agg(*map(expr, _TOTAL_AGGREGATES))
        .selectExpr("*", f"row_number() {rank_window} AS place")
        .filter(f"place <= {top_n + 1}")
        .selectExpr(
            "purchase_date",
            "place - 1 AS position",
            "product_sku",
            "purchase_qty",
            "total_purchase_amount",
            "min_by(total_purchase_amount, place) OVER (PARTITION BY purchase_date) AS day_amount",
        )
        .filter("position > 0")
        .orderBy(desc("purchase_date"), "position")
    )
