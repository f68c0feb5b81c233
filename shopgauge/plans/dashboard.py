"""Dashboard overview: report metrics expressed as rates, keyed by the date they describe."""

from functools import reduce

from pyspark.sql import DataFrame

from shopgauge.days import ALL_DAYS
from shopgauge.functions.refunds import NO_FAULT
from shopgauge.functions.sql import literal, named, safe_divide
from shopgauge.operators import cohorts, ratings, reviews, shipping
from shopgauge.rules import STANDARD, Rules
from shopgauge.sources.tables import Tables


def compute_service_rates(tables: Tables, rules: Rules = STANDARD) -> DataFrame:
    """Compute review, rating, refund and shipping rates for each order partition date.

    A rate is null when its denominator is zero or null.
    """
    orders = tables.sales_orders
    lines = tables.order_lines
    fault_refunds = (
        cohorts.sum_refunds_per_day(
            tables.refunds, tables.exemptions, lines, orders, ALL_DAYS, rules
        )
        .where(f"refund_class != {literal(NO_FAULT)}")
        .groupBy("stat_date")
        .agg(*named(fault_units="sum(units)", fault_money="sum(money)"))
    )
    tracked_orders = shipping.get_tracked_orders(
        orders, tables.tracking_scans, tables.carriers, ALL_DAYS, rules
    )
    delivery_stats = shipping.compute_delivery_stats(
        tracked_orders, tables.refunds, ALL_DAYS, rules
    )
    metric_dfs = [
        reviews.count_item_reviews(tables.item_reviews).withColumnRenamed(
            "dt", "stat_date"
        ),
        ratings.compute_site_ratings(tables.order_reviews).withColumnRenamed(
            "dt", "stat_date"
        ),
        fault_refunds,
        cohorts.sum_sales_per_day(orders, lines, ALL_DAYS, rules),
        delivery_stats.withColumnRenamed("pay_day", "stat_date"),
    ]
    daily_metrics = reduce(
        lambda acc, df: acc.join(df, "stat_date", "left"),
        metric_dfs,
        cohorts.get_order_days(orders),
    )
    return daily_metrics.select(
        "stat_date",
        *named(
            positive_rate=safe_divide("reviews_positive", "reviews_total"),
            site_rating="overall",
            fault_units_rate=safe_divide("coalesce(fault_units, 0)", "units"),
            fault_money_rate=safe_divide("coalesce(fault_money, 0)", "money"),
            send_intime_rate=safe_divide("send_intime_orders", "all_orders"),
            express_intime_rate=safe_divide("express_intime_orders", "all_orders"),
        ),
    )
