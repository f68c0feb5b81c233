"""Drill-down queries for tracing a report metric to its source rows and intermediate values."""

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import DateLike
from shopgauge.frames import union_by_name
from shopgauge.functions.ratings import (
    EXPLICITLY_RATED,
    SCORES,
    VISIBLE,
    positive_or_null,
    segment_label,
)
from shopgauge.functions.refunds import (
    FIRST_NO_FAULT_REASON,
    NO_FAULT,
    PAID_OUT,
    REASON_COLUMN,
    REFUND_MULTIPLICITY,
    reason_suffix,
    refund_cause,
    refund_class,
    settled_amount,
)
from shopgauge.functions.shipping import meets_shipping_sla, scan_time
from shopgauge.functions.sql import literal, named, is_in, value_if
from shopgauge.functions.times import day_id, elapsed_days, format_epoch
from shopgauge.operators import catalog, cohorts, ratings, refunds, shipping, tracking
from shopgauge.operators.joins import join_summary
from shopgauge.queries.common import RUN_DATE, open_tables, get_reported_day
from shopgauge.queries.reviews import category_review_rollup
from shopgauge.rules import STANDARD

# Run inputs.


def ratings_of_day(
    spark: SparkSession, data_dir: str, run_date: DateLike | None = RUN_DATE
) -> DataFrame:
    """Return the order reviews for a run's reporting date, including hidden reviews."""
    return open_tables(spark, data_dir).order_reviews.where(
        get_reported_day(run_date).holds("dt")
    )


def lines_in_lookback(
    spark: SparkSession, data_dir: str, run_date: DateLike | None = RUN_DATE
) -> DataFrame:
    """Return the order lines in the lookback window for a run's 90-day metrics."""
    lookback = get_reported_day(run_date).trailing(STANDARD.cohort_filing_days)
    return open_tables(spark, data_dir).order_lines.where(lookback.holds("dt"))


def orders_in_cohort(
    spark: SparkSession, data_dir: str, run_date: DateLike | None = RUN_DATE
) -> DataFrame:
    """Return the order rows included in a run's 90-day sales."""
    orders = open_tables(spark, data_dir).sales_orders
    return cohorts.get_cohort_orders(orders, get_reported_day(run_date)).selectExpr(
        *orders.columns
    )


def listed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's product, category and price without reading the image data."""
    return open_tables(spark, data_dir).goods.select(
        "goods_id", "sort_id", "goods_price"
    )


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting dates and lookback start dates for the run after each order date."""
    day_offsets = {
        "stat_date": 1,
        "pay_day": STANDARD.delivery_lag_days,
        "delivery_filed_from": STANDARD.delivery_filing_days,
        "cohort_paid_from": STANDARD.cohort_days,
        "cohort_filed_from": STANDARD.cohort_filing_days,
    }
    return (
        cohorts.get_order_days(open_tables(spark, data_dir).sales_orders)
        .selectExpr("date_add(stat_date, 1) AS run_date")
        .selectExpr(
            "*",
            *(f"date_sub(run_date, {n}) AS {name}" for name, n in day_offsets.items()),
        )
    )


def report_ids(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return the report row ID for each order date."""
    days = cohorts.get_order_days(open_tables(spark, data_dir).sales_orders)
    return days.selectExpr("stat_date", f"{day_id('stat_date', zone)} AS id")


# Reviews and ratings.


def actively_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visible item reviews for which the buyer gave both scores."""
    return open_tables(spark, data_dir).item_reviews.where(
        f"{VISIBLE} AND {EXPLICITLY_RATED}"
    )


def visible_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visible item reviews, including undated ones, as a control total for the daily counts."""
    return (
        open_tables(spark, data_dir)
        .item_reviews.where(VISIBLE)
        .agg(*named(reviews="count(*)"))
    )


def product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's distinct listings with their category levels."""
    tables = open_tables(spark, data_dir)
    return catalog.goods_categories(tables.goods, tables.categories)


def product_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and top-level category."""
    tables = open_tables(spark, data_dir)
    return catalog.get_top_level_categories(tables.goods, tables.categories)


def listings_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per product and top-level category; reviews are weighted by this count."""
    tables = open_tables(spark, data_dir)
    return catalog.count_listings(tables.goods, tables.categories, ["catalog1"])


def reviews_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join item reviews to their top-level categories, which are null for unknown products."""
    item_reviews = open_tables(spark, data_dir).item_reviews
    return join_summary(
        item_reviews, listings_per_product(spark, data_dir), ["goods_id"], "left"
    )


def leading_categories(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` top-level categories by all-time review count."""
    top_level = category_review_rollup(spark, data_dir).where("depth = 1")
    ranked = top_level.orderBy(["reviews", "catalog1"], ascending=[False, True])
    return ranked.limit(top_n).select("catalog1", "reviews")


def reviews_with_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order reviews of known shops to their segments, with a weight per segment."""
    tables = open_tables(spark, data_dir)
    return ratings.with_segments(tables.order_reviews, tables.shops)


def given_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order review's scores as used in averages, with unrated scores set to null."""
    scores = named(**{score: positive_or_null(score) for score in SCORES})
    return open_tables(spark, data_dir).order_reviews.select(
        "shop_id", "order_id", *scores
    )


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop row with its segment label."""
    shops = open_tables(spark, data_dir).shops
    return shops.selectExpr("*", f"{segment_label('mayjor')} AS segment")


def shop_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's four all-time ratings and overall score."""
    return ratings.compute_shop_ratings(open_tables(spark, data_dir).order_reviews)


# Refunds.


def refund_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all refund requests and payouts, tagged with their reporting period and date."""
    refunds_df = open_tables(spark, data_dir).refunds
    return union_by_name([refunds.requests(refunds_df), refunds.payouts(refunds_df)])


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code suffix and request count for each refund reason in use."""
    by_reason = open_tables(spark, data_dir).refunds.groupBy(REASON_COLUMN)
    return by_reason.agg(*named(code=reason_suffix(), requests="count(*)"))


def refund_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund's cause under both the daily and the 90-day classification rules."""
    causes = named(cause=refund_cause(), cohort_cause=refund_cause(whole_reason=True))
    return open_tables(spark, data_dir).refunds.select("rid", REASON_COLUMN, *causes)


def faults_missed_by_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds whose reason is a seller fault in the daily metrics but not the 90-day ones."""
    fault_codes = [
        code for cause_codes in STANDARD.fault_codes.values() for code in cause_codes
    ]
    return open_tables(spark, data_dir).refunds.where(
        f"{REASON_COLUMN} < {FIRST_NO_FAULT_REASON} AND {is_in(reason_suffix(), fault_codes)}"
        f" AND NOT {is_in(REASON_COLUMN, fault_codes)}"
    )


def refunds_without_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated refunds with a null reason, which stay unclassified unless they are exempt."""
    return open_tables(spark, data_dir).refunds.where(
        f"{REASON_COLUMN} IS NULL AND dt IS NOT NULL"
    )


def refunds_not_exempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-exempt refunds, which can count against a seller."""
    tables = open_tables(spark, data_dir)
    return refunds.exclude_exempt(tables.refunds, tables.exemptions)


def blameless_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-fault refunds with the number of times each is counted in the metrics."""
    tables = open_tables(spark, data_dir)
    return (
        refunds.with_exemptions(tables.refunds, tables.exemptions)
        .where(f"{refund_class()} = {literal(NO_FAULT)}")
        .selectExpr(*tables.refunds.columns, f"{REFUND_MULTIPLICITY} AS times_counted")
    )


def settled_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund's requested, arbitrated and settled amounts."""
    return open_tables(spark, data_dir).refunds.selectExpr(
        "rid",
        "refund_price_apply",
        "refund_price_deal",
        f"{settled_amount()} AS settled",
    )


def money_paid_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the requested and settled amounts of all payouts as a control total."""
    payouts = open_tables(spark, data_dir).refunds.where(PAID_OUT)
    return payouts.agg(
        *named(asked="sum(refund_price_apply)", settled=f"sum({settled_amount()})")
    )


def refunded_cohort_orders(
    spark: SparkSession, data_dir: str, run_date: DateLike | None = RUN_DATE
) -> DataFrame:
    """Return each order's contribution to a run's 90-day refunds, by refund class."""
    tables = open_tables(spark, data_dir)
    day = get_reported_day(run_date)
    cohort_refunds = cohorts.compute_cohort_refunds(
        tables.refunds, tables.exemptions, tables.order_lines, tables.sales_orders, day
    )
    return cohort_refunds.where("refund_class IS NOT NULL").drop("since", "until")


# Shipping.


def _load_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping.paid_orders(open_tables(spark, data_dir).sales_orders)


def payment_times(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return each standard order's payment time, formatted in time zone `zone`."""
    paid_at = f"{format_epoch('pay_time', zone)} AS paid_at"
    return _load_paid_orders(spark, data_dir).selectExpr(
        "order_id", "pay_time", paid_at
    )


def dispatch_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each paid order row was dispatched within the SLA."""
    on_time = f"{meets_shipping_sla('send_time')} AS sent_in_time"
    return _load_paid_orders(spark, data_dir).selectExpr(
        "order_id", "pay_time", "send_time", on_time
    )


def dispatch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to dispatch for each paid order row; null if not dispatched after payment."""
    delay = f"{elapsed_days('pay_time', 'send_time')} AS days_to_send"
    return _load_paid_orders(spark, data_dir).selectExpr("order_id", "shop_id", delay)


def shop_dispatch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's mean days to dispatch over order rows dispatched after payment."""
    by_shop = dispatch_delays(spark, data_dir).groupBy("shop_id")
    return by_shop.agg(*named(send_time_avg="avg(days_to_send)"))


def paid_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all distinct paid standard orders as a control total."""
    return _load_paid_orders(spark, data_dir).agg(
        *named(orders="count(DISTINCT order_id)")
    )


def dispatched_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct paid orders that were dispatched, and those dispatched within the SLA."""
    conditions = {
        "sent_orders": "send_time > pay_time",
        "intime_orders": meets_shipping_sla("send_time"),
    }
    counts = {
        name: f"count(DISTINCT {value_if(cond, 'order_id')})"
        for name, cond in conditions.items()
    }
    return _load_paid_orders(spark, data_dir).agg(*named(**counts))


def order_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's raw and normalized carrier name."""
    orders = open_tables(spark, data_dir).sales_orders
    return tracking.with_carrier(orders.select("order_id", "express_company"))


def scan_times(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return each scan with its time in epoch seconds; null for placeholder or unparseable times."""
    scans = open_tables(spark, data_dir).tracking_scans
    return scans.selectExpr("*", f"{scan_time(zone)} AS scanned_at")


def parcel_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last valid scan time for each parcel."""
    return tracking.parcel_scans(open_tables(spark, data_dir).tracking_scans).drop(
        "valid_scans"
    )


def reported_first_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows read by the shipping reports, with their first scan times."""
    tables = open_tables(spark, data_dir)
    orders = shipping.get_tracked_orders(
        tables.sales_orders, tables.tracking_scans, tables.carriers
    )
    return orders.select("pay_day", "order_id", "express_id", "carrier", "first_scan")


def orders_due_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported order rows that the buyer did not cancel within the dispatch deadline."""
    tables = open_tables(spark, data_dir)
    due_orders = shipping.due_orders(tables.sales_orders, tables.refunds)
    return due_orders.select("pay_day", "order_id", "shop_id", "pay_time", "send_time")
