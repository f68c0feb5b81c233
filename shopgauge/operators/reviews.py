"""Product review counts by day and category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopgauge.days import ALL_DAYS, Days
from shopgauge.frames import union_by_name
from shopgauge.functions.ratings import (
    EXPLICITLY_RATED,
    POSITIVE,
    REVIEW_COUNTS,
    SHIPPING_RATED,
    VISIBLE,
)
from shopgauge.functions.sql import named
from shopgauge.operators.catalog import (
    CATEGORY_LEVELS,
    count_listings,
    get_top_level_categories,
)
from shopgauge.operators.joins import prefilter


def filter_visible(reviews: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Return the item or order reviews within `days` that are visible to buyers."""
    return reviews.where(f"{VISIBLE} AND {days.holds('dt')}")


def count_item_reviews(item_reviews: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Count explicitly rated, total and positive item reviews per day. Supports streaming."""
    return (
        filter_visible(item_reviews, days)
        .groupBy("dt")
        .agg(
            *named(
                reviews_rated=f"count_if({EXPLICITLY_RATED})",
                reviews_total="count(*)",
                reviews_positive=f"count_if({POSITIVE})",
            )
        )
    )


def count_order_reviews(order_reviews: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Count reviews with a shipping rating for each day with a visible order review."""
    return (
        filter_visible(order_reviews, days)
        .groupBy("dt")
        .agg(*named(order_reviews_total=f"count_if({SHIPPING_RATED})"))
    )


def review_counts(
    item_reviews: DataFrame, order_reviews: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Return the four review counts for each day with a visible item or order review."""
    combined_counts = union_by_name(
        [
            count_item_reviews(item_reviews, days),
            count_order_reviews(order_reviews, days),
        ]
    )
    return combined_counts.groupBy("dt").agg(
        *named(**{column: f"coalesce(sum({column}), 0)" for column in REVIEW_COUNTS})
    )


# A review counts once per listing of its product, or once if the product is unknown.
_LISTING_WEIGHTED_COUNTS = {
    "reviews": "sum(reviews * coalesce(listings, 1))",
    "positive": "sum(positive * coalesce(listings, 1))",
}


def _count_per_product_with_listings(
    reviews: DataFrame, listings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        reviews.groupBy("goods_id", *keys)
        .agg(*named(reviews="count(*)", positive=f"count_if({POSITIVE})"))
        .join(listings, "goods_id", "left")
    )


def count_reviews_by_category(
    item_reviews: DataFrame,
    goods: DataFrame,
    categories: DataFrame,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Count total and positive reviews per day and top-level category (null if unknown)."""
    reviews = filter_visible(item_reviews, days)
    if days.is_bounded:
        goods = prefilter(goods, reviews, "goods_id")
    listings = count_listings(goods, categories, ["catalog1"])
    return (
        _count_per_product_with_listings(reviews, listings, ["dt"])
        .groupBy("dt", "catalog1")
        .agg(*named(**_LISTING_WEIGHTED_COUNTS))
    )


def get_most_reviewed_categories(daily_counts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's top `count_reviews_by_category` rows and their share of its reviews."""
    return daily_counts.selectExpr(
        "dt",
        "row_number() OVER (PARTITION BY dt ORDER BY reviews DESC, catalog1 NULLS FIRST) AS place",
        "catalog1",
        "reviews",
        "reviews / sum(reviews) OVER (PARTITION BY dt) AS share",
    ).where(f"place <= {top_n}")


def compute_category_rollup(
    item_reviews: DataFrame, goods: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute all-time review counts and positive rates at every level of the category tree."""
    listings = count_listings(goods, categories, CATEGORY_LEVELS)
    leaf_counts = (
        _count_per_product_with_listings(item_reviews.where(VISIBLE), listings, [])
        .groupBy(*CATEGORY_LEVELS)
        .agg(*named(**_LISTING_WEIGHTED_COUNTS))
    )
    totals = leaf_counts.rollup(*CATEGORY_LEVELS).agg(
        *named(
            depth=f"{len(CATEGORY_LEVELS)} - bit_count(grouping_id())",
            reviews="sum(reviews)",
            positive="sum(positive)",
        )
    )
    return totals.selectExpr(
        "depth",
        *CATEGORY_LEVELS,
        "reviews",
        "positive",
        "positive / reviews AS positive_rate",
    )


def get_worst_reviewed_products(
    item_reviews: DataFrame, goods: DataFrame, categories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the products with the most unfavourable reviews in each top-level category.

    Spark applies the `top_n` group limit within each task before shuffling by category.
    """
    products = (
        item_reviews.where(f"{VISIBLE} AND level > 0")
        .groupBy("goods_id")
        .agg(*named(rated="count(*)", unfavourable=f"count_if(NOT {POSITIVE})"))
        .where("unfavourable > 0")
    )
    rank_window = "PARTITION BY catalog1 ORDER BY unfavourable DESC, rated, goods_id"
    return (
        products.join(
            get_top_level_categories(goods, categories).where("catalog1 IS NOT NULL"),
            "goods_id",
        )
        .selectExpr(
            "catalog1",
            f"row_number() OVER ({rank_window}) AS place",
            "goods_id",
            "rated",
            "unfavourable",
            "unfavourable / rated AS unfavourable_rate",
        )
        .where(f"place <= {top_n}")
    )
