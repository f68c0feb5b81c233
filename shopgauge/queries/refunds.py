"""Queries for refunds and the sales totals used to calculate refund rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import ALL_DAYS, DateLike, Days
from shopgauge.operators import cohorts, refund_analysis, refunds, sales
from shopgauge.queries.common import RUN_DATE, open_tables, get_reported_day
from shopgauge.session import new_checkpoint_path
from shopgauge.sinks.tables import overwrite_table
from shopgauge.sources.tables import Tables


def _aggregate_by_class(
    events_df: DataFrame, tables: Tables, date_col: str, days: Days
) -> DataFrame:
    totals_df = refunds.compute_event_totals(
        events_df, tables.exemptions, tables.order_lines, days
    )
    return refunds.fill_missing_classes(
        totals_df.withColumnRenamed("stat_date", date_col), [date_col]
    )


def classify_refunds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return every refund with its cause, exemption, class, units and settled amount."""
    tables = open_tables(spark, data_dir)
    details_df = refunds.refund_details(
        tables.refunds, tables.exemptions, tables.order_lines
    )
    return overwrite_table(
        details_df, f"{target or new_checkpoint_path(spark, 'details')}/refund_details"
    )


def refunds_requested_daily(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Sum requested refund units and amounts by day and refund class."""
    tables = open_tables(spark, data_dir)
    return _aggregate_by_class(
        refunds.requests(tables.refunds, days), tables, "dt", days
    )


def refunds_completed_daily(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Sum refunded units and amounts by payout day and refund class, regardless of request date."""
    tables = open_tables(spark, data_dir)
    return _aggregate_by_class(
        refunds.payouts(tables.refunds, days), tables, "finish_day", days
    )


def refunds_rolling_90d(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Sum refunded units and amounts by day and class for orders paid in the trailing 90 days."""
    tables = open_tables(spark, data_dir)
    return cohorts.compute_rolling_refunds(
        tables.refunds, tables.exemptions, tables.order_lines, tables.sales_orders, days
    )


def sales_rolling_90d(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Return rolling 90-day sales units and amounts per day, the denominators for refund rates."""
    tables = open_tables(spark, data_dir)
    return cohorts.compute_rolling_sales(tables.sales_orders, tables.order_lines, days)


def shop_refund_rates_90d(
    spark: SparkSession, data_dir: str, run_date: DateLike | None = RUN_DATE
) -> DataFrame:
    """Return 90-day sales, refunds and fault rate per shop; totals match the site-wide report."""
    tables = open_tables(spark, data_dir)
    stat_date = get_reported_day(run_date).last
    return cohorts.compute_shop_refund_rates(
        tables.sales_orders, tables.refunds, tables.exemptions, stat_date
    )


def category_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, units refunded and seller-fault rate per month and top-level category."""
    tables = open_tables(spark, data_dir)
    return refund_analysis.compute_category_refund_rates(
        tables.order_lines,
        tables.refunds,
        tables.exemptions,
        tables.goods,
        tables.categories,
    )


def refund_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refund request outcomes, cost and duration by month and reason."""
    tables = open_tables(spark, data_dir)
    return refund_analysis.summarize_by_reason(tables.refunds, tables.exemptions)


def refund_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refund requests open at the end of each day, and count those over a week old."""
    return refund_analysis.compute_backlog(open_tables(spark, data_dir).refunds)


def refund_cohort_curve(
    spark: SparkSession, data_dir: str, weeks: int = 13
) -> DataFrame:
    """Return the cumulative refund rate by weeks since payment for each weekly order cohort."""
    tables = open_tables(spark, data_dir)
    return refund_analysis.compute_cohort_curve(
        tables.sales_orders, tables.refunds, weeks
    )


def over_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total refunded amount exceeds the order price."""
    tables = open_tables(spark, data_dir)
    return refund_analysis.find_over_refunded_orders(
        tables.sales_orders, tables.refunds
    )


def local_day_sales(
    spark: SparkSession,
    data_dir: str,
    zones: Sequence[str] = ("UTC", "Asia/Shanghai", "America/New_York"),
) -> DataFrame:
    """Aggregate paid orders by time zone and local date, with local report IDs and payment times."""
    return sales.compute_local_day_sales(
        open_tables(spark, data_dir).sales_orders, zones
    )
