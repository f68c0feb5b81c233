"""Approximate queries for when exact distinct counts and quantiles are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import ALL_DAYS, Days
from shopgauge.frames import union_by_name
from shopgauge.functions.sql import literal
from shopgauge.operators import sketches
from shopgauge.queries.common import open_tables
from shopgauge.session import map_concurrently, new_checkpoint_path
from shopgauge.sinks.tables import KeyedTable

MONITORED_KEYS = (
    "tracking_scans.express_id",
    "item_reviews.goods_id",
    "order_reviews.shop_id",
)


def approx_dispatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, on-time orders and shops per payment date, within a few percent."""
    return sketches.estimate_dispatch_counts(open_tables(spark, data_dir).sales_orders)


def approx_dispatch_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail dispatch delays per payment date, which the report's mean hides."""
    return sketches.estimate_dispatch_percentiles(
        open_tables(spark, data_dir).sales_orders
    )


def approx_reviewed_products_90d(
    spark: SparkSession, data_dir: str, target: str | None = None, days: Days = ALL_DAYS
) -> DataFrame:
    """Estimate daily and trailing 90-day distinct reviewed products from stored daily sketches.

    Only the sketches for `days` are rebuilt, so a daily run with the same `target` reads one day.
    """
    item_reviews = open_tables(spark, data_dir).item_reviews
    path = f"{target or new_checkpoint_path(spark, 'sketches')}/reviewed_products"
    summaries = KeyedTable(
        spark, path, sketches.PRODUCT_SUMMARY_SCHEMA, ["dt"], "dt", monthly=True
    )
    summaries.replace_days(sketches.build_product_summaries(item_reviews, days))
    return sketches.reviewed_products(summaries.read())


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find tracking numbers, products and shops with at least `min_share` of their table's rows."""
    tables = open_tables(spark, data_dir)

    def find_source_hot_keys(source: str) -> DataFrame:
        table, key = source.split(".")
        hot_keys = sketches.find_hot_keys(tables.open(table), key, min_share)
        return hot_keys.selectExpr(f"{literal(source)} AS source", "*")

    return union_by_name(map_concurrently(spark, find_source_hot_keys, MONITORED_KEYS))
