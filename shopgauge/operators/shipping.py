"""Shipping SLA metrics: orders due to ship, dispatch latency and first-scan latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.days import ALL_DAYS, Days
from shopgauge.functions.refunds import BEFORE_DELIVERY
from shopgauge.functions.shipping import (
    PAID_STANDARD_ORDER,
    SCANNED_BEFORE_DISPATCH,
    SENT_WITHOUT_SCAN,
    meets_shipping_sla,
)
from shopgauge.functions.sql import named, value_if, safe_divide
from shopgauge.functions.times import day_id, delay, to_local_date
from shopgauge.operators.joins import join_summary, prefilter
from shopgauge.operators.ranks import median_expr, with_rows_before
from shopgauge.operators.tracking import (
    join_parcels,
    get_official_names,
    parcel_scans,
    get_parcels_for_orders,
    with_carrier,
)
from shopgauge.rules import DAY, HOUR, STANDARD, Rules
from shopgauge.session import materialize

_ORDER_DAY_KEYS = ("order_id", "pay_day")


def paid_orders(
    sales_orders: DataFrame, days: Days = ALL_DAYS, rules: Rules = STANDARD
) -> DataFrame:
    """Return standard order rows paid within `days`, with a `pay_day` column."""
    return sales_orders.where(
        f"{PAID_STANDARD_ORDER} AND {days.holds_epoch('pay_time', rules.zone)}"
    ).selectExpr("*", f"{to_local_date('pay_time', rules.zone)} AS pay_day")


def get_reported_orders(
    sales_orders: DataFrame, days: Days = ALL_DAYS, rules: Rules = STANDARD
) -> DataFrame:
    """Return the `paid_orders` whose `dt` is within the reporting window around `pay_day`."""
    days_before = rules.days_filed_before_payment
    days_after = rules.days_filed_after_payment
    orders_in_window = sales_orders.where(
        days.widened(days_before, days_after).holds("dt")
    )
    return paid_orders(orders_in_window, days, rules).where(
        f"datediff(dt, pay_day) BETWEEN {-days_before} AND {days_after}"
    )


def get_tracked_orders(
    sales_orders: DataFrame,
    scans: DataFrame,
    carriers: DataFrame,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Join the `get_reported_orders` rows to their first scans, regardless of scan date."""
    orders = with_carrier(get_reported_orders(sales_orders, days, rules), rules)
    if days.is_bounded:
        return join_parcels(
            orders, get_parcels_for_orders(orders, scans, carriers, rules), carriers
        )
    return join_parcels(orders, parcel_scans(scans, rules), carriers)


def get_tracked_orders_from_parcels(
    sales_orders: DataFrame,
    parcels: DataFrame,
    carriers: DataFrame,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Build the `get_tracked_orders` result from a table pre-aggregated to one row per parcel."""
    orders = with_carrier(get_reported_orders(sales_orders, days, rules), rules)
    if days.is_bounded:
        parcels = prefilter(parcels, orders, "express_id")
    return join_parcels(orders, parcels, carriers)


def _get_latest_cancellations(
    refunds: DataFrame, days: Days, rules: Rules, refund_filter: str = "TRUE"
) -> DataFrame:
    """Return each order's latest cancellation request visible to each payment date's report.

    `last_request` is null if any request lacks a timestamp, since it may have missed the deadline.
    """
    days_after = rules.days_filed_after_payment
    pay_day_exprs = ", ".join(
        f"date_sub(dt, {offset})" for offset in range(days_after + 1)
    )
    return (
        refunds.where(
            f"{BEFORE_DELIVERY} AND {days.widened(after=days_after).holds('dt')}"
        )
        .selectExpr("*", f"explode(array({pay_day_exprs})) AS pay_day")
        .where(f"{days.holds('pay_day')} AND {refund_filter}")
        .groupBy(*_ORDER_DAY_KEYS)
        .agg(
            *named(
                last_request=value_if(
                    "every(apply_time IS NOT NULL)", "max(apply_time)"
                )
            )
        )
    )


def _is_due_expr(pay_time_column: str, rules: Rules) -> str:
    """Build a predicate for paid orders not cancelled by a final request within the deadline."""
    is_cancelled = (
        f"coalesce(last_request - {pay_time_column} <= {rules.deadline_seconds}, FALSE)"
    )
    return f"({pay_time_column} IS NOT NULL AND NOT {is_cancelled})"


def due_orders(
    sales_orders: DataFrame,
    refunds: DataFrame,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Return the `get_reported_orders` rows not cancelled by the buyer within the deadline."""
    orders = get_reported_orders(sales_orders, days, rules)
    return (
        join_summary(
            orders,
            _get_latest_cancellations(refunds, days, rules),
            _ORDER_DAY_KEYS,
            "left",
        )
        .where(_is_due_expr("pay_time", rules))
        .drop("last_request")
    )


def _aggregate_per_order(tracked_orders: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate to one row per order and payment date, making distinct order counts additive.

    If any row of an order is due, so is its earliest-paid row. The earliest payment among its
    on-time rows is therefore enough to determine whether any due row met the SLA.
    """
    dispatch_delay = delay("pay_time", "send_time")
    scan_delay = delay("pay_time", "first_scan")
    return tracked_orders.groupBy(*_ORDER_DAY_KEYS).agg(
        *named(
            paid="min(pay_time)",
            paid_if_sent_in_time=f"min({value_if(meets_shipping_sla('send_time', rules), 'pay_time')})",
            paid_if_scanned_in_time=f"min({value_if(meets_shipping_sla('first_scan', rules), 'pay_time')})",
            send_seconds=f"sum({dispatch_delay})",
            sent_rows=f"count({dispatch_delay})",
            scan_seconds=f"sum({scan_delay})",
            scanned_rows=f"count({scan_delay})",
            untracked=f"bool_or({SENT_WITHOUT_SCAN})",
            premature=f"bool_or({SCANNED_BEFORE_DISPATCH})",
        )
    )


def _count_orders_expr(condition: str) -> str:
    return f"count({value_if(condition, 'order_id')})"


# Maps each SLA count to the payment time column used to check whether an order is due.
_SLA_PAYMENT_COLUMNS = {
    "all_orders": "paid",
    "send_intime_orders": "paid_if_sent_in_time",
    "express_intime_orders": "paid_if_scanned_in_time",
}
_LATENCY_AGGREGATES = {
    "send_time_avg": f"{safe_divide('sum(send_seconds)', 'sum(sent_rows)')} / {DAY}",
    "express_time_avg": f"{safe_divide('sum(scan_seconds)', 'sum(scanned_rows)')} / {DAY}",
    "non_express_num": _count_orders_expr("untracked"),
    "bad_express_num": _count_orders_expr("premature"),
}
SLA_COUNTS = tuple(_SLA_PAYMENT_COLUMNS)
DELIVERY_METRIC_COLUMNS = (*SLA_COUNTS, *_LATENCY_AGGREGATES)


def compute_latency(tracked_orders: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute mean latencies and counts of orders with missing or early scans per payment date."""
    return (
        _aggregate_per_order(tracked_orders, rules)
        .groupBy("pay_day")
        .agg(*named(**_LATENCY_AGGREGATES))
    )


def compute_delivery_stats(
    tracked_orders: DataFrame,
    refunds: DataFrame,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
    refund_filter: str = "TRUE",
) -> DataFrame:
    """Compute SLA counts and `compute_latency` metrics per payment date from `get_tracked_orders`.

    `refund_filter` is an extra SQL predicate limiting the refunds visible to a `pay_day` report.
    """
    count_exprs = {
        name: _count_orders_expr(_is_due_expr(column, rules))
        for name, column in _SLA_PAYMENT_COLUMNS.items()
    }
    return (
        _aggregate_per_order(tracked_orders, rules)
        .join(
            _get_latest_cancellations(refunds, days, rules, refund_filter),
            list(_ORDER_DAY_KEYS),
            "left",
        )
        .groupBy("pay_day")
        .agg(*named(**count_exprs, **_LATENCY_AGGREGATES))
    )


def find_late_dispatches(orders: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the `due_orders` that missed the dispatch SLA, with the reason in `finding`."""
    min_delay = f"min({delay('pay_time', 'send_time')})"
    return (
        orders.where("order_id IS NOT NULL")
        .groupBy("pay_day", "order_id")
        .agg(
            *named(
                shop_id="min(shop_id)",
                delay_seconds=min_delay,
                finding=f"""CASE
                    WHEN {min_delay} IS NOT NULL THEN 'late'
                    WHEN max(send_time) > 0 THEN 'bad_time'
                    ELSE 'unsent'
                END""",
            )
        )
        .where(f"delay_seconds IS NULL OR delay_seconds > {rules.deadline_seconds}")
    )


def decompose_dispatch_rate_changes(
    orders: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute each shop's contribution to the day-over-day change in the site's on-time rate.

    `rate_effect` reflects the change in the shop's on-time rate, and `mix_effect` the change in its
    order share. A day's effects sum to the site-wide change. Each order from `due_orders` is
    counted once and attributed to the lowest shop ID among its rows.
    """
    per_shop = materialize(
        orders.where("order_id IS NOT NULL")
        .groupBy(*_ORDER_DAY_KEYS)
        .agg(
            *named(
                shop_id="min(shop_id)",
                timely=f"bool_or({meets_shipping_sla('send_time', rules)})",
            )
        )
        .groupBy("pay_day", "shop_id")
        .agg(*named(orders="count(*)", timely="count_if(timely)"))
    )
    count_columns = ("orders", "timely", "orders_before", "timely_before")
    stack_args = (
        "pay_day, orders, timely, 0L, 0L, date_add(pay_day, 1), 0L, 0L, orders, timely"
    )
    stacked_counts = per_shop.selectExpr(
        "shop_id", f"stack(2, {stack_args}) AS (pay_day, {', '.join(count_columns)})"
    )
    shop_totals = stacked_counts.groupBy("pay_day", "shop_id").agg(
        *named(**{c: f"sum({c})" for c in count_columns})
    )
    site_totals = stacked_counts.groupBy("pay_day").agg(
        *named(**{f"site_{c}": f"sum({c})" for c in count_columns})
    )
    rate = safe_divide("timely", "orders")
    previous_rate = safe_divide("timely_before", "orders_before")
    return (
        join_summary(
            shop_totals,
            site_totals.where("site_orders > 0 AND site_orders_before > 0"),
            ["pay_day"],
        )
        .selectExpr(
            "*",
            # Assume an unchanged rate if a shop has no orders on one of the two days.
            f"coalesce({rate}, {previous_rate}) AS rate",
            f"coalesce({previous_rate}, {rate}) AS rate_before",
            "orders / site_orders AS share",
            "orders_before / site_orders_before AS share_before",
            "(site_timely / site_orders + site_timely_before / site_orders_before) / 2 AS usual",
        )
        .selectExpr(
            "pay_day",
            "shop_id",
            "orders",
            "orders_before",
            "(rate - rate_before) * (share + share_before) / 2 AS rate_effect",
            "(share - share_before) * ((rate + rate_before) / 2 - usual) AS mix_effect",
        )
    )


def find_tracking_anomalies(tracked_orders: DataFrame) -> DataFrame:
    """Return one row per order and tracking anomaly, given orders joined to their first scans."""
    anomaly_conditions = {
        "no_scan": SENT_WITHOUT_SCAN,
        "scan_before_dispatch": SCANNED_BEFORE_DISPATCH,
        "scan_before_payment": "first_scan < pay_time",
    }
    anomaly_exprs = ", ".join(
        value_if(condition, f"'{name}'")
        for name, condition in anomaly_conditions.items()
    )
    return (
        tracked_orders.selectExpr("*", f"explode(array({anomaly_exprs})) AS anomaly")
        .where("order_id IS NOT NULL AND anomaly IS NOT NULL")
        .groupBy("order_id", "anomaly")
        .agg(*named(shop_id="min(shop_id)", first_scan="min(first_scan)"))
    )


def tracking_gaps(tracked_orders: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Count dispatched orders per payment date, and those unscanned at report cutoff and now."""
    cutoff = day_id(f"date_add(pay_day, {rules.delivery_lag_days})", rules.zone)
    sent_before_cutoff = "send_time > pay_time AND send_time < cutoff"
    return (
        tracked_orders.selectExpr("*", f"{cutoff} AS cutoff")
        .groupBy(*_ORDER_DAY_KEYS, "cutoff")
        .agg(
            *named(
                sent=f"bool_or({sent_before_cutoff})",
                scan=f"min({value_if(sent_before_cutoff, 'first_scan')})",
            )
        )
        .groupBy("pay_day")
        .agg(
            *named(
                sent_orders=_count_orders_expr("sent"),
                untracked_at_run=_count_orders_expr(
                    "sent AND (scan IS NULL OR scan >= cutoff)"
                ),
                untracked_now=_count_orders_expr("sent AND scan IS NULL"),
            )
        )
    )


def compute_carrier_performance(
    tracked_orders: DataFrame, carriers: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute tracking coverage and pickup times of dispatched orders by month and known carrier.

    The exact median is computed from a histogram of pickup seconds, whose size does not grow
    with the number of orders.
    """
    group_keys = ("month", "carrier")
    per_order = (
        tracked_orders.where("order_id IS NOT NULL AND send_time > pay_time")
        .groupBy(*named(month="trunc(pay_day, 'month')"), "carrier", "order_id")
        .agg(
            *named(
                scanned="bool_or(first_scan IS NOT NULL)",
                timely=f"bool_or({meets_shipping_sla('first_scan', rules)})",
                pickup=f"min({delay('send_time', 'first_scan')})",
            )
        )
    )
    count_exprs = {
        "orders": "count(*)",
        "scanned_orders": "count_if(scanned)",
        "intime_orders": "count_if(timely)",
    }
    histogram = (
        per_order.groupBy(*group_keys, "pickup").agg(
            *named(**count_exprs, value_rows="count(pickup)")
        )
        # A null-safe join avoids an inferred null filter that would normalize each name again.
        .join(get_official_names(carriers), F.expr("carrier <=> official_name"))
    )
    mean_pickup = safe_divide("sum(pickup * value_rows)", "sum(value_rows)")
    return (
        with_rows_before(materialize(histogram), group_keys, "pickup", HOUR)
        .groupBy(*group_keys)
        .agg(
            *named(
                **{column: f"sum({column})" for column in count_exprs},
                mean_pickup_hours=f"{mean_pickup} / {HOUR}",
                median_pickup_hours=f"{median_expr('pickup')} / {HOUR}",
            )
        )
    )
