"""Queries for reviews, categories and seller ratings."""

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import ALL_DAYS, Days
from shopgauge.operators import catalog, ratings, reviews
from shopgauge.plans.reports import find_layout_mismatches
from shopgauge.queries.common import open_tables
from shopgauge.session import new_checkpoint_path
from shopgauge.sinks.tables import overwrite_table


def review_counts_daily(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count item reviews (explicitly rated, total and positive) and rated orders per day."""
    tables = open_tables(spark, data_dir)
    return reviews.review_counts(tables.item_reviews, tables.order_reviews, days)


def category_reviews_daily(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count total and positive reviews per day and top-level category."""
    tables = open_tables(spark, data_dir)
    return reviews.count_reviews_by_category(
        tables.item_reviews, tables.goods, tables.categories, days
    )


def top_review_categories(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return each day's most reviewed top-level categories and their share of daily reviews."""
    return reviews.get_most_reviewed_categories(
        category_reviews_daily(spark, data_dir), top_n
    )


def category_review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review counts and positive rates from leaf categories to the grand total."""
    tables = open_tables(spark, data_dir)
    return reviews.compute_category_rollup(
        tables.item_reviews, tables.goods, tables.categories
    )


def worst_products_by_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the products with the most unfavourable reviews in each top-level category."""
    tables = open_tables(spark, data_dir)
    return reviews.get_worst_reviewed_products(
        tables.item_reviews, tables.goods, tables.categories, top_n
    )


def goods_category_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the dimension table of product listings and their categories."""
    tables = open_tables(spark, data_dir)
    listings = catalog.goods_categories(tables.goods, tables.categories)
    return overwrite_table(
        listings,
        f"{output_dir or new_checkpoint_path(spark, 'lookups')}/goods_categories",
    )


def segment_ratings_daily(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Compute the four daily seller ratings and the overall score, site-wide and per segment."""
    tables = open_tables(spark, data_dir)
    return ratings.compute_site_and_segment_ratings(
        tables.order_reviews, tables.shops, days
    )


def shop_ratings_rolling_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's rolling 90-day ratings for every day on which it was rated."""
    return ratings.compute_rolling_shop_ratings(
        open_tables(spark, data_dir).order_reviews
    )


def shop_rank_in_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops within each segment and include the segment's mean shop score."""
    tables = open_tables(spark, data_dir)
    return ratings.rank_in_segment(tables.order_reviews, tables.shops)


def rating_by_dispatch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean seller ratings grouped by days from payment to dispatch."""
    tables = open_tables(spark, data_dir)
    return ratings.compute_ratings_by_dispatch_delay(
        tables.order_reviews, tables.sales_orders
    )


def check_metric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories and segments that the review report drops or zero-fills each day."""
    return find_layout_mismatches(open_tables(spark, data_dir))
