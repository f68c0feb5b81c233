"""Data-quality audits across all source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shopgauge.frames import union_by_name
from shopgauge.functions.sql import literal
from shopgauge.operators.audits import profile_key, profile_join, count_rows_per_window
from shopgauge.session import map_concurrently
from shopgauge.sources.schemas import REPORT_SOURCES
from shopgauge.sources.tables import Tables

# Maps each foreign key used in report joins to the key it references.
FOREIGN_KEYS = {
    "order_lines.order_id": "sales_orders.order_id",
    "refunds.order_id": "sales_orders.order_id",
    "refunds.mid": "order_lines.mid",
    "exemptions.refund_id": "refunds.rid",
    "item_reviews.goods_id": "goods.goods_id",
    "goods.sort_id": "categories.goods_catalog",
    "order_reviews.shop_id": "shops.shop_id",
    "tracking_scans.express_code": "carriers.express_code",
}

# Large tables keyed by a row ID rather than by a foreign key shared across many rows.
_MOSTLY_UNIQUE_KEY_TABLES = ("sales_orders", "order_lines", "refunds", "goods")


def audit_keys(tables: Tables) -> DataFrame:
    """Run `profile_key` on each source table, using its first column as the key."""

    def profile_table(table_name: str) -> DataFrame:
        key = next(iter(REPORT_SOURCES[table_name]))
        counts = profile_key(
            tables.open(table_name),
            key,
            mostly_unique=table_name in _MOSTLY_UNIQUE_KEY_TABLES,
        )
        return counts.selectExpr(f"{literal(table_name)} AS table_name", "*")

    return union_by_name(map_concurrently(tables.spark, profile_table, REPORT_SOURCES))


def audit_joins(tables: Tables) -> DataFrame:
    """Run `profile_join` on each relationship in `FOREIGN_KEYS`."""

    def profile_foreign_key(foreign_key: str) -> DataFrame:
        (child_table, child_key), (parent_table, parent_key) = foreign_key.split(
            "."
        ), FOREIGN_KEYS[foreign_key].split(".")
        counts = profile_join(
            tables.open(child_table), child_key, tables.open(parent_table), parent_key
        )
        return counts.selectExpr(f"{literal(foreign_key)} AS link", "*")

    return union_by_name(
        map_concurrently(tables.spark, profile_foreign_key, FOREIGN_KEYS)
    )


def audit_windows(tables: Tables, last_day: date, windows: Sequence[int]) -> DataFrame:
    """Run `count_rows_per_window` on each source table to measure rows read per lookback window."""

    def count_table_rows(table_name: str) -> DataFrame:
        counts = count_rows_per_window(tables.open(table_name), last_day, windows)
        return counts.selectExpr(f"{literal(table_name)} AS table_name", "*")

    return union_by_name(
        map_concurrently(tables.spark, count_table_rows, REPORT_SOURCES)
    )
