"""Daily time series for each review and refund metric in the daily reports.

Every query takes `(spark, data_dir, days)` and covers the full history unless filtered by `days`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import ALL_DAYS, Days
from shopgauge.functions.ratings import RATINGS, segment_label
from shopgauge.functions.sql import literal
from shopgauge.operators import cohorts, ratings, reviews
from shopgauge.queries import refunds
from shopgauge.queries.common import open_tables
from shopgauge.queries.reviews import category_reviews_daily

SeriesQuery = Callable[..., DataFrame]


def _load_item_review_counts(
    spark: SparkSession, data_dir: str, days: Days
) -> DataFrame:
    return reviews.count_item_reviews(open_tables(spark, data_dir).item_reviews, days)


def reviews_rated(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count item reviews for which the buyer gave both scores."""
    return _load_item_review_counts(spark, data_dir, days).select("dt", "reviews_rated")


def reviews_total(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count all visible item reviews."""
    return _load_item_review_counts(spark, data_dir, days).select("dt", "reviews_total")


def reviews_positive(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count item reviews with at least four stars."""
    return _load_item_review_counts(spark, data_dir, days).select(
        "dt", "reviews_positive"
    )


def order_reviews_total(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count orders whose buyer rated the seller."""
    return reviews.count_order_reviews(open_tables(spark, data_dir).order_reviews, days)


def reviews_by_category(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count item reviews per top-level category."""
    return category_reviews_daily(spark, data_dir, days).drop("positive")


def reviews_positive_by_category(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count positive item reviews per top-level category, omitting zero counts."""
    return (
        category_reviews_daily(spark, data_dir, days)
        .where("positive > 0")
        .drop("reviews")
    )


def ratings_sitewide(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Return the four seller ratings and their overall score across all shops."""
    return ratings.compute_site_ratings(
        open_tables(spark, data_dir).order_reviews, days
    ).drop("reviews")


def ratings_by_segment(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Return the seller ratings and overall score per shop segment, with its code and label."""
    tables = open_tables(spark, data_dir)
    return ratings.segment_ratings(tables.order_reviews, tables.shops, days).selectExpr(
        "dt", f"{segment_label('mayjor')} AS segment", "mayjor", *RATINGS
    )


def units_90d_sold(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Return the total units of orders paid in a rolling 90-day window."""
    return refunds.sales_rolling_90d(spark, data_dir, days).select("stat_date", "units")


def money_90d_sold(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Return the total price of orders paid in a rolling 90-day window."""
    orders_df = open_tables(spark, data_dir).sales_orders
    return cohorts.compute_rolling_sales(orders_df, None, days).select(
        "stat_date", "money"
    )


def _refund_series(
    by_class: SeriesQuery, day: str, measure: str, refund_class: str
) -> SeriesQuery:
    """Build a query that selects one measure and refund class from the `by_class` query."""

    def refund_series(
        spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
    ) -> DataFrame:
        totals_df = by_class(spark, data_dir, days)
        return totals_df.where(f"refund_class = {literal(refund_class)}").select(
            day, measure
        )

    refund_series.__doc__ = (
        f"The {measure} of class {refund_class} in `{by_class.__name__}`."
    )
    return refund_series


def _make_rolling_query(measure: str, refund_class: str) -> SeriesQuery:
    """Build a rolling 90-day query for one measure and refund class, skipping unneeded joins."""

    def rolling_series(
        spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
    ) -> DataFrame:
        tables = open_tables(spark, data_dir)
        order_lines_df = tables.order_lines if measure == "units" else None
        sources = tables.refunds, tables.exemptions, order_lines_df, tables.sales_orders
        totals_df = cohorts.compute_rolling_refunds(
            *sources, days, only_class=refund_class
        )
        return totals_df.select("stat_date", measure)

    rolling_series.__doc__ = (
        f"The {measure} of class {refund_class} in `refunds_rolling_90d`."
    )
    return rolling_series


_make_requested_query = partial(_refund_series, refunds.refunds_requested_daily, "dt")
_make_completed_query = partial(
    _refund_series, refunds.refunds_completed_daily, "finish_day"
)

requested_units_fault = _make_requested_query("units", "fault")
requested_units_shipping = _make_requested_query("units", "shipping")
requested_units_description = _make_requested_query("units", "description")
requested_units_quality = _make_requested_query("units", "quality")
requested_units_nofault = _make_requested_query("units", "nofault")

requested_money_fault = _make_requested_query("money", "fault")
requested_money_shipping = _make_requested_query("money", "shipping")
requested_money_description = _make_requested_query("money", "description")
requested_money_quality = _make_requested_query("money", "quality")
requested_money_nofault = _make_requested_query("money", "nofault")

completed_units_fault = _make_completed_query("units", "fault")
completed_units_shipping = _make_completed_query("units", "shipping")
completed_units_description = _make_completed_query("units", "description")
completed_units_quality = _make_completed_query("units", "quality")
completed_units_nofault = _make_completed_query("units", "nofault")

completed_money_fault = _make_completed_query("money", "fault")
completed_money_shipping = _make_completed_query("money", "shipping")
completed_money_description = _make_completed_query("money", "description")
completed_money_quality = _make_completed_query("money", "quality")
completed_money_nofault = _make_completed_query("money", "nofault")

units_90d_fault = _make_rolling_query("units", "fault")
units_90d_shipping = _make_rolling_query("units", "shipping")
units_90d_description = _make_rolling_query("units", "description")
units_90d_quality = _make_rolling_query("units", "quality")
units_90d_nofault = _make_rolling_query("units", "nofault")

money_90d_fault = _make_rolling_query("money", "fault")
money_90d_shipping = _make_rolling_query("money", "shipping")
money_90d_description = _make_rolling_query("money", "description")
money_90d_quality = _make_rolling_query("money", "quality")
money_90d_nofault = _make_rolling_query("money", "nofault")
