"""Pipeline steps that turn daily metrics into stored reports. Each can run as a standalone job."""

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import ALL_DAYS, DateLike, Days, parse_run_date
from shopgauge.functions.sql import MONEY, named
from shopgauge.functions.times import day_id
from shopgauge.layouts import DAY_KEY, report_layouts, review_layout
from shopgauge.operators import metrics
from shopgauge.operators.refunds import COMPLETED, REQUESTED, payouts, requests
from shopgauge.plans.metrics import review_metrics, compute_run_metrics
from shopgauge.queries import reviews, shipping
from shopgauge.queries.common import RUN_DATE, open_tables, get_reported_day
from shopgauge.rules import STANDARD
from shopgauge.session import materialize, new_checkpoint_path
from shopgauge.sinks.logs import MetricLog
from shopgauge.sinks.tables import KeyedTable


def shipping_sla(
    spark: SparkSession, data_dir: str, run_date: DateLike | None = RUN_DATE
) -> DataFrame:
    """Return the three shipping SLA compliance counts for the payment date a run reports on."""
    pay_day = get_reported_day(run_date, STANDARD.delivery_lag_days)
    return shipping.shipping_sla_daily(spark, data_dir, pay_day)


def shipping_latency(
    spark: SparkSession, data_dir: str, run_date: DateLike | None = RUN_DATE
) -> DataFrame:
    """Return mean shipping delays and tracking anomalies for the payment date a run reports on."""
    pay_day = get_reported_day(run_date, STANDARD.delivery_lag_days)
    return shipping.shipping_latency_daily(spark, data_dir, pay_day)


def _cast_values_to_double(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.selectExpr(*metrics.KEY_COLUMNS, "DOUBLE(value) AS value")


def metrics_of_run(
    spark: SparkSession, data_dir: str, run_date: DateLike | None = RUN_DATE
) -> DataFrame:
    """Return all review, refund and shipping metrics for one run without storing them."""
    tables = open_tables(spark, data_dir)
    return _cast_values_to_double(
        compute_run_metrics(tables, [parse_run_date(run_date)], report_layouts())
    )


def review_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical review counts and ratings, keyed by run date, metric and dimension."""
    return _cast_values_to_double(
        review_metrics(open_tables(spark, data_dir), ALL_DAYS)
    )


def completed_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `review_metric_history`, zero-filling each day's missing report categories and segments."""
    run_dates_df = reviews.review_counts_daily(spark, data_dir).selectExpr(
        "date_add(dt, 1) AS run_date"
    )
    defaults = {
        field.key: 0 for field in review_layout().fields if not field.is_site_wide
    }
    metrics_df = review_metrics(open_tables(spark, data_dir), ALL_DAYS)
    return _cast_values_to_double(
        metrics.fill_missing_metrics(
            metrics_df, metrics.build_expected_metrics(run_dates_df, defaults)
        )
    )


def logged_metrics(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Append all metrics for one run to the log under `target` and return the full log."""
    tables = open_tables(spark, data_dir)
    run_dates = [parse_run_date(run_date)]
    metric_log = MetricLog(
        spark, f"{target or new_checkpoint_path(spark, 'reports')}/logs/metrics"
    )
    metric_log.append(
        compute_run_metrics(tables, run_dates, report_layouts()),
        Days.spanning(run_dates),
    )
    return metric_log.read()


def current_metrics(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Append one run's metrics via `logged_metrics` and return the latest value for each key."""
    return metrics.get_latest_metrics(logged_metrics(spark, data_dir, run_date, target))


def _prepare_history_table(
    daily_df: DataFrame, table_name: str, target: str | None
) -> tuple[DataFrame, KeyedTable]:
    """Return `daily_df` keyed by `id` and `stat_date`, along with its destination table.

    The first column of `daily_df` must be the date.
    """
    date_col, *value_cols = daily_df.columns
    keyed_df = daily_df.selectExpr(
        f"{day_id(date_col, STANDARD.zone)} AS id",
        f"{date_col} AS stat_date",
        *value_cols,
    )
    spark = daily_df.sparkSession
    path = f"{target or new_checkpoint_path(spark, 'history')}/{table_name}"
    return keyed_df, KeyedTable(spark, path, dict(keyed_df.dtypes), monthly=True)


def stored_review_counts(
    spark: SparkSession, data_dir: str, target: str | None = None, days: Days = ALL_DAYS
) -> DataFrame:
    """Recompute and overwrite the stored review counts for `days`, then return the full table."""
    counts_df = reviews.review_counts_daily(spark, data_dir, days)
    keyed_df, table = _prepare_history_table(counts_df, "review_counts", target)
    table.replace_days(keyed_df)
    return table.read()


def first_reported_compliance(
    spark: SparkSession, data_dir: str, target: str | None = None, days: Days = ALL_DAYS
) -> DataFrame:
    """Insert shipping compliance counts for new payment dates, leaving existing rows unchanged."""
    keyed_df, table = _prepare_history_table(
        shipping.shipping_sla_daily(spark, data_dir, days), "compliance", target
    )
    table.insert_missing(keyed_df)
    return table.read()


def refreshed_tracking_gaps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert untracked order counts by payment date, updating only `untracked_now` on a match."""
    gaps_df = materialize(shipping.tracking_gaps_as_of_run(spark, data_dir))
    keyed_df, table = _prepare_history_table(gaps_df, "tracking_gaps", target)
    table.insert_missing(keyed_df)
    table.update(keyed_df, ["untracked_now"])
    return table.read()


def upsert_report_in_stages(
    spark: SparkSession, data_dir: str, target: str | None = None, days: Days = ALL_DAYS
) -> DataFrame:
    """Upsert refund request totals and payout totals separately into one row per day."""
    refunds_df = open_tables(spark, data_dir).refunds
    events_by_stage = {
        REQUESTED: requests(refunds_df, days),
        COMPLETED: payouts(refunds_df, days),
    }
    schema = dict(DAY_KEY)
    for stage in events_by_stage:
        schema |= {stage: "bigint", f"{stage}_money": MONEY}
    path = f"{target or new_checkpoint_path(spark, 'history')}/refund_totals"
    table = KeyedTable(spark, path, schema, monthly=True)

    key_cols = named(id=day_id("stat_date", STANDARD.zone))
    for stage, events_df in events_by_stage.items():
        agg_exprs = {stage: "count(*)", f"{stage}_money": "sum(money)"}
        table.upsert(
            events_df.groupBy("stat_date").agg(*key_cols, *named(**agg_exprs)),
            list(agg_exprs),
        )
    return table.read()
