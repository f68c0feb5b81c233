"""Payments by local day and by sliding window, and the per-shop service scorecard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopgauge.frames import union_by_name
from shopgauge.functions.shipping import PAID_STANDARD_ORDER, PAID, meets_shipping_sla
from shopgauge.functions.sql import literal, money_sum, named
from shopgauge.functions.times import day_id, format_epoch, to_local_date
from shopgauge.operators.joins import join_summary
from shopgauge.operators.ratings import compute_shop_ratings
from shopgauge.operators.refunds import get_fault_refunded_orders
from shopgauge.rules import STANDARD, Rules


def compute_local_day_sales(
    sales_orders: DataFrame, time_zones: Sequence[str]
) -> DataFrame:
    """Compute paid order row counts and sales totals per calendar day in each of `time_zones`.

    Orders are pre-aggregated by their local dates in all time zones in a single pass. Daily totals
    for each time zone are then rolled up from those few partial aggregates.
    """
    pay_day_exprs = {
        f"day_{i}": to_local_date("pay_time", zone) for i, zone in enumerate(time_zones)
    }
    partial_totals = (
        sales_orders.where(PAID)
        .groupBy(*named(**pay_day_exprs))
        .agg(
            *named(
                order_rows="count(*)",
                money="sum(total_price)",
                earliest="min(pay_time)",
                latest="max(pay_time)",
            )
        )
    )
    return union_by_name(
        partial_totals.groupBy(*named(zone=literal(zone), pay_day=day_column)).agg(
            *named(
                id=day_id(day_column, zone),
                order_rows="sum(order_rows)",
                money=money_sum("money"),
                first_paid=format_epoch("min(earliest)", zone),
                last_paid=format_epoch("max(latest)", zone),
            )
        )
        for zone, day_column in zip(time_zones, pay_day_exprs)
    )


def dispatch_windows(
    sales_orders: DataFrame,
    window_hours: int = 24,
    slide_hours: int = 6,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Aggregate sales and on-time dispatches by sliding payment window. Supports streaming."""
    window = f"window(timestamp_seconds(pay_time), '{window_hours} hours', '{slide_hours} hours')"
    return (
        sales_orders.where(PAID_STANDARD_ORDER)
        .selectExpr("*", f"{window} AS paid_in")
        .groupBy(*named(window_start="unix_seconds(paid_in.start)"))
        .agg(
            *named(
                order_rows="count(*)",
                intime_rows=f"count_if({meets_shipping_sla('send_time', rules)})",
                money="sum(total_price)",
            )
        )
    )


def build_shop_scorecards(
    sales_orders: DataFrame,
    refunds: DataFrame,
    exemptions: DataFrame,
    order_reviews: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Summarize all-time orders, on-time dispatches, seller-fault refunds and ratings per shop."""
    orders = (
        sales_orders.where(
            f"{PAID_STANDARD_ORDER} AND order_id IS NOT NULL AND shop_id IS NOT NULL"
        )
        .groupBy("order_id", "shop_id")
        .agg(*named(timely=f"bool_or({meets_shipping_sla('send_time', rules)})"))
    )
    fault_orders = get_fault_refunded_orders(refunds, exemptions, rules)
    count_exprs = {
        "orders": "count(*)",
        "intime_orders": "count_if(timely)",
        "fault_orders": "count_if(fault_refunded)",
    }
    return (
        join_summary(orders, fault_orders, ["order_id"], "left")
        .groupBy("shop_id")
        .agg(*named(**count_exprs))
        .join(compute_shop_ratings(order_reviews), "shop_id", "full")
        .selectExpr(
            "shop_id",
            *(
                f"coalesce({column}, 0) AS {column}"
                for column in (*count_exprs, "reviews")
            ),
            "overall",
        )
    )
