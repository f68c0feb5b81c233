"""Compute the daily report metrics for one or more run dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shopgauge.days import Days
from shopgauge.frames import create_single_column_df, union_by_name
from shopgauge.functions.ratings import RATINGS, REVIEW_COUNTS
from shopgauge.functions.sql import literal, is_in
from shopgauge.layouts import ReportLayout
from shopgauge.operators import cohorts, ratings, refunds, reviews, shipping
from shopgauge.operators.metrics import (
    name_metrics_by_column,
    build_expected_metrics,
    fill_missing_metrics,
    unpivot_metrics,
)
from shopgauge.rules import STANDARD, Rules
from shopgauge.session import map_concurrently
from shopgauge.sources.tables import Tables


def review_metrics(tables: Tables, days: Days, rules: Rules = STANDARD) -> DataFrame:
    """Compute review counts and seller ratings on `days` for every category and segment present."""
    item_reviews, order_reviews, goods, categories, shops = tables.open_all(
        "item_reviews", "order_reviews", "goods", "categories", "shops"
    )
    counts = reviews.review_counts(item_reviews, order_reviews, days)
    by_category = reviews.count_reviews_by_category(
        item_reviews, goods, categories, days
    )
    site_ratings = ratings.compute_site_ratings(order_reviews, days)
    by_segment = ratings.segment_ratings(order_reviews, shops, days)

    run_date = "date_add(dt, 1)"
    category_metrics = name_metrics_by_column(
        ["reviews", "positive"], prefix="category_"
    )
    return union_by_name(
        [
            unpivot_metrics(counts, run_date, name_metrics_by_column(REVIEW_COUNTS)),
            unpivot_metrics(by_category, run_date, category_metrics, "catalog1").where(
                "value > 0"
            ),
            unpivot_metrics(
                site_ratings, run_date, name_metrics_by_column(RATINGS, prefix="site_")
            ),
            unpivot_metrics(
                by_segment,
                run_date,
                name_metrics_by_column(RATINGS, "segment_"),
                "mayjor",
            ),
        ]
    )


def refund_metrics(tables: Tables, days: Days, rules: Rules = STANDARD) -> DataFrame:
    """Compute refund request and payout metrics for `days`, plus cohort refunds and sales."""
    refunds_df, exemptions, lines, orders = tables.open_all(
        "refunds", "exemptions", "order_lines", "sales_orders"
    )
    refund_totals = cohorts.sum_refunds_per_period(
        refunds_df, exemptions, lines, orders, days, rules
    )
    sales_totals = cohorts.sum_sales_per_day(orders, lines, days, rules)
    window = f"{rules.cohort_days}d"

    def metric_name_expr(measure: str) -> str:
        daily_prefix = f"concat(period, '_{measure}')"
        prefix = f"if(period = {literal(cohorts.COHORT)}, '{measure}_{window}', {daily_prefix})"
        return f"concat({prefix}, '_', refund_class)"

    measures = ("units", "money")
    run_date = "date_add(stat_date, 1)"
    by_class = refunds.fill_missing_classes(
        refund_totals, ["period", "stat_date"], rules
    )
    return union_by_name(
        [
            unpivot_metrics(
                by_class, run_date, {metric_name_expr(name): name for name in measures}
            ),
            unpivot_metrics(
                sales_totals,
                run_date,
                {f"'{name}_{window}_sold'": name for name in measures},
            ),
        ]
    )


def delivery_metrics(tables: Tables, days: Days, rules: Rules = STANDARD) -> DataFrame:
    """Compute shipping metrics for orders paid on `days`."""
    if tables.parcels is None:
        orders, scans, carriers, refunds_df = tables.open_all(
            "sales_orders", "tracking_scans", "carriers", "refunds"
        )
        tracked_orders = shipping.get_tracked_orders(
            orders, scans, carriers, days, rules
        )
    else:
        orders, carriers, refunds_df = tables.open_all(
            "sales_orders", "carriers", "refunds"
        )
        tracked_orders = shipping.get_tracked_orders_from_parcels(
            orders, tables.parcels, carriers, days, rules
        )
    return to_delivery_metrics(
        shipping.compute_delivery_stats(tracked_orders, refunds_df, days, rules), rules
    )


def to_delivery_metrics(
    delivery_stats: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Unpivot `shipping.compute_delivery_stats` output, mapping payment dates to run dates."""
    return unpivot_metrics(
        delivery_stats,
        f"date_add(pay_day, {rules.delivery_lag_days})",
        name_metrics_by_column(shipping.DELIVERY_METRIC_COLUMNS),
    )


_METRIC_BUILDERS = {
    "review": review_metrics,
    "refund": refund_metrics,
    "delivery": delivery_metrics,
}


def select_run_metrics(
    metrics: DataFrame, run_dates: Sequence[date], layouts: Sequence[ReportLayout]
) -> DataFrame:
    """Filter metrics to `run_dates` and fill missing site-wide metrics with their defaults."""
    site_wide_defaults = {
        field.key: field.on_quiet_day
        for layout in layouts
        for field in layout.fields
        if field.is_site_wide
    }
    run_dates_df = create_single_column_df(metrics.sparkSession, "run_date", run_dates)
    return fill_missing_metrics(
        metrics.where(is_in("run_date", run_dates)),
        build_expected_metrics(run_dates_df, site_wide_defaults),
    )


def compute_run_metrics(
    tables: Tables,
    run_dates: Sequence[date],
    layouts: Sequence[ReportLayout],
    rules: Rules = STANDARD,
) -> DataFrame:
    """Compute the metrics for `layouts` on each of `run_dates` from the current source tables.

    All dates share the same scans and joins, which read only the required date range.
    """

    def compute_report_metrics(layout: ReportLayout) -> DataFrame:
        days = Days.spanning(run_dates).earlier(layout.lag_days)
        return _METRIC_BUILDERS[layout.name](tables, days, rules)

    return select_run_metrics(
        union_by_name(map_concurrently(tables.spark, compute_report_metrics, layouts)),
        run_dates,
        layouts,
    )
