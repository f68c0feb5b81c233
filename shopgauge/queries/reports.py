"""Queries for the three daily reports, their metric log, and summaries of the same metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import DateLike, Days, parse_run_date
from shopgauge.layouts import (
    ReportLayout,
    delivery_layout,
    refund_layout,
    report_layouts,
    review_layout,
)
from shopgauge.operators.cohorts import get_order_days
from shopgauge.operators.sales import build_shop_scorecards
from shopgauge.plans.dashboard import compute_service_rates
from shopgauge.plans.metrics import compute_run_metrics
from shopgauge.plans.publish import Publisher
from shopgauge.plans.reports import build_report_rows, read_stored_values
from shopgauge.plans.screening import AlertTable, screen_reports
from shopgauge.queries.common import RUN_DATE, open_tables
from shopgauge.session import new_checkpoint_path
from shopgauge.sinks.reports import ReportFolder
from shopgauge.sinks.result_files import write_results
from shopgauge.sources.result_files import read_results
from shopgauge.sources.tables import Tables
from shopgauge.streaming.scans import read_parcels


def _create_publisher(
    spark: SparkSession, data_dir: str, target: str | None
) -> Publisher:
    output_dir = target or new_checkpoint_path(spark, "reports")
    return Publisher(
        Tables.from_folder(spark, data_dir),
        ReportFolder(spark, output_dir),
        f"{output_dir}/logs",
    )


def _publish_and_read_report(
    tables: Tables, layout: ReportLayout, run_date: DateLike | None, target: str | None
) -> DataFrame:
    parsed_date = parse_run_date(run_date)
    store = ReportFolder(
        tables.spark, target or new_checkpoint_path(tables.spark, "reports")
    )
    store.replace_days(layout, build_report_rows(tables, layout, [parsed_date]))
    return store.read(layout).where(
        Days.spanning([layout.stat_date(parsed_date)]).holds("stat_date")
    )


def review_report(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write and return the previous day's review counts and seller ratings as one row."""
    return _publish_and_read_report(
        Tables.from_folder(spark, data_dir), review_layout(), run_date, target
    )


def refund_report(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write and return the previous day's refunds by class and rolling 90-day sales as one row."""
    return _publish_and_read_report(
        Tables.from_folder(spark, data_dir), refund_layout(), run_date, target
    )


def delivery_report(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = RUN_DATE,
    target: str | None = None,
    parcel_job: str | None = None,
) -> DataFrame:
    """Write and return one row of shipping metrics for orders paid four days before `run_date`.

    `parcel_job` is the job directory of `live_parcel_scans`. If given, its parcel table is used
    instead of the raw scans.
    """
    tables = Tables.from_folder(spark, data_dir)
    if parcel_job is not None:
        tables = tables.with_parcels(read_parcels(spark, parcel_job))
    return _publish_and_read_report(tables, delivery_layout(), run_date, target)


def publish_daily_reports(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Run the daily job and return all values stored in the three report tables."""
    publisher = _create_publisher(spark, data_dir, target)
    publisher.publish_daily(run_date)
    return read_stored_values(publisher.store, publisher.layouts)


def publish_latest_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the daily job with the run date set to the day after the latest order date."""
    orders_df = open_tables(spark, data_dir).sales_orders
    run_date = orders_df.selectExpr("date_add(max(dt), 1)").first()[0]
    return publish_daily_reports(spark, data_dir, run_date, target)


def backfill_reports(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[DateLike] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Backfill the reports for `run_dates` in one job and return all stored values.

    `run_dates` defaults to the day after each distinct order date.
    """
    publisher = _create_publisher(spark, data_dir, target)
    if run_dates is None:
        run_dates_df = get_order_days(publisher.tables.sales_orders).selectExpr(
            "date_add(stat_date, 1)"
        )
        run_dates = [row[0] for row in run_dates_df.collect()]
    publisher.backfill(run_dates)
    return read_stored_values(publisher.store, publisher.layouts)


def screen_report_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the reports, check each value for anomalies against prior days, and store alerts."""
    output_dir = target or new_checkpoint_path(spark, "reports")
    backfill_reports(spark, data_dir, target=output_dir)
    alert_table = AlertTable(spark, f"{output_dir}/alerts")
    return screen_reports(
        ReportFolder(spark, output_dir), report_layouts(), alert_table
    )


def daily_metric_log(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Log all metrics for one run without updating reports, and return that date's log entries."""
    return _create_publisher(spark, data_dir, target).log_metrics(run_date)


def export_result_files(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write one run's metrics to a tab-separated result file and read it back as a DataFrame."""
    output_dir = target or new_checkpoint_path(spark, "results")
    layouts = report_layouts()
    metrics_df = compute_run_metrics(
        Tables.from_folder(spark, data_dir), [parse_run_date(run_date)], layouts
    )
    write_results(metrics_df, output_dir, layouts)
    return read_results(spark, output_dir).selectExpr(
        "run_date", "metric_key", "position", "try_cast(text AS DOUBLE) AS value"
    )


def service_dashboard_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily positive-review rate, site rating, 90-day fault rates and shipping compliance."""
    return compute_service_rates(open_tables(spark, data_dir))


def shop_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shop with dispatch timeliness, seller-fault refunds and buyer rating."""
    tables = open_tables(spark, data_dir)
    return build_shop_scorecards(
        tables.sales_orders, tables.refunds, tables.exemptions, tables.order_reviews
    )
