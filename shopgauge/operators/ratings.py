"""Seller ratings for the whole site, per segment and per shop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.days import ALL_DAYS, Days
from shopgauge.frames import union_by_name
from shopgauge.functions.ratings import (
    VALID_RATING,
    RATINGS,
    SCORES,
    WHOLE_SITE,
    overall_rating,
    score_aggregates,
    segment_label,
)
from shopgauge.functions.shipping import PAID
from shopgauge.functions.sql import literal, named, safe_divide
from shopgauge.functions.times import elapsed_days
from shopgauge.operators.joins import join_summary
from shopgauge.operators.ranks import with_rows_before
from shopgauge.rules import STANDARD, Rules
from shopgauge.session import materialize

# Ratings closer than this differ only by floating-point error and share a rank.
TIE_TOLERANCE = 1e-9
_RATING_BAND_WIDTH = 0.001


def _sum_scores_by(reviews: DataFrame, *keys: str) -> DataFrame:
    return reviews.where(VALID_RATING).groupBy(*keys).agg(*named(**score_aggregates()))


def totals_to_ratings(totals: DataFrame, *keys: str) -> DataFrame:
    """Convert `score_aggregates` totals to means, ignoring missing scores, and add `overall`."""
    means = (
        f"{safe_divide(f'{score}_stars', f'{score}_given')} AS {score}"
        for score in SCORES
    )
    return totals.selectExpr(*keys, "reviews", *means).selectExpr(
        "*", f"{overall_rating()} AS overall"
    )


def _compute_ratings_by(reviews: DataFrame, key: str) -> DataFrame:
    return totals_to_ratings(_sum_scores_by(reviews, key), key)


def with_segments(order_reviews: DataFrame, shops: DataFrame) -> DataFrame:
    """Join reviews of known shops to each of their segments (`mayjor`), weighted by `shop_rows`."""
    segments = shops.groupBy("shop_id", "mayjor").agg(*named(shop_rows="count(*)"))
    return join_summary(order_reviews, segments, ["shop_id"])


def compute_site_ratings(order_reviews: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Compute the four ratings and overall score per day for all shops, including unknown ones."""
    return _compute_ratings_by(order_reviews.where(days.holds("dt")), "dt")


def segment_totals(
    order_reviews: DataFrame, shops: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Compute `score_aggregates` per day and segment code. Unlike means, these are additive."""
    per_shop = _sum_scores_by(order_reviews.where(days.holds("dt")), "shop_id", "dt")
    weighted_sums = {
        column: f"sum({column} * shop_rows)" for column in score_aggregates()
    }
    return (
        with_segments(per_shop, shops)
        .groupBy("dt", "mayjor")
        .agg(*named(**weighted_sums))
    )


def segment_ratings(
    order_reviews: DataFrame, shops: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Compute ratings per day and segment code."""
    return totals_to_ratings(segment_totals(order_reviews, shops, days), "dt", "mayjor")


def compute_site_and_segment_ratings(
    order_reviews: DataFrame, shops: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Union site and segment ratings. Unknown codes share a label but remain separate rows."""
    site = compute_site_ratings(order_reviews, days).selectExpr(
        "*", f"{literal(WHOLE_SITE)} AS segment"
    )
    segments = segment_ratings(order_reviews, shops, days).selectExpr(
        "*", f"{segment_label('mayjor')} AS segment"
    )
    return union_by_name([segments, site]).selectExpr(
        "dt", "segment", "mayjor", "reviews", *RATINGS
    )


def compute_shop_ratings(order_reviews: DataFrame) -> DataFrame:
    """Compute each shop's ratings over all the given reviews."""
    return _compute_ratings_by(order_reviews.where("shop_id IS NOT NULL"), "shop_id")


def compute_rolling_shop_ratings(
    order_reviews: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute each shop's ratings over the trailing window for every day on which it was rated.

    Reviews are aggregated to one row per shop and day before the window is applied. Each rolling
    sum is the difference of two running totals, so its cost is independent of the window length.
    """
    keys = ("shop_id", "dt")
    daily_totals = _sum_scores_by(order_reviews.dropna(subset=keys), *keys)

    def rolling_sum_expr(column: str) -> str:
        window_prefix = "PARTITION BY shop_id ORDER BY day_number RANGE BETWEEN UNBOUNDED PRECEDING AND"
        expired_sum = (
            f"sum({column}) OVER ({window_prefix} {rules.cohort_days} PRECEDING)"
        )
        return f"sum({column}) OVER ({window_prefix} CURRENT ROW) - coalesce({expired_sum}, 0) AS {column}"

    with_day_number = daily_totals.selectExpr("*", "unix_date(dt) AS day_number")
    return totals_to_ratings(
        with_day_number.selectExpr(*keys, *map(rolling_sum_expr, score_aggregates())),
        *keys,
    )


def rank_in_segment(order_reviews: DataFrame, shops: DataFrame) -> DataFrame:
    """Rank shops by overall rating within each of their segments, and add the segment mean.

    A shop's rank is looked up in the segment's rating histogram at a threshold just above its own
    rating, which avoids sorting a whole segment in one task.
    """
    shop_ratings = compute_shop_ratings(order_reviews).select(
        "shop_id", "reviews", "overall"
    )
    rated_shops = materialize(
        shops.distinct().join(shop_ratings.where("overall IS NOT NULL"), "shop_id")
    )

    # `mark` is the negated rating, so that higher-rated shops sort first.
    threshold = f"-(overall + {literal(TIE_TOLERANCE)})"
    histogram = (
        rated_shops.selectExpr(
            "mayjor", f"stack(2, -overall, 1, {threshold}, 0) AS (mark, shops)"
        )
        .groupBy("mayjor", "mark")
        .agg(*named(value_rows="sum(shops)"))
    )
    ranks = with_rows_before(
        histogram, ["mayjor"], "mark", _RATING_BAND_WIDTH
    ).selectExpr("mayjor AS ranked_in", "mark", "rows_before + 1 AS place")
    segment_stats = rated_shops.groupBy(*named(segment="mayjor")).agg(
        *named(segment_shops="count(*)", segment_overall="avg(overall)")
    )
    return (
        rated_shops.join(ranks, F.expr(f"mayjor <=> ranked_in AND mark = {threshold}"))
        .join(segment_stats, F.expr("mayjor <=> segment"))
        .selectExpr(
            "mayjor",
            "shop_id",
            "reviews",
            "overall",
            "place",
            "segment_shops",
            "segment_overall",
        )
    )


def compute_ratings_by_dispatch_delay(
    order_reviews: DataFrame, sales_orders: DataFrame
) -> DataFrame:
    """Compute mean shipping and service scores by days from payment to dispatch, rounded up."""
    delays = (
        sales_orders.where(f"{PAID} AND send_time > pay_time")
        .groupBy("order_id")
        .agg(*named(delay_days=f"ceil(min({elapsed_days('pay_time', 'send_time')}))"))
    )
    reviews = join_summary(order_reviews, delays, ["order_id"], "left")
    return _compute_ratings_by(reviews, "delay_days").select(
        "delay_days", "reviews", "fast", "attitude"
    )
