"""Tests for the 90-day metrics on many days of data skewed on one order or line ID."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from shopgauge.layouts import report_layouts
from shopgauge.operators.cohorts import compute_cohort_refunds
from shopgauge.plans.metrics import compute_run_metrics
from shopgauge.queries import figures, refunds, refunds_sql, reviews
from shopgauge.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    to_epoch_seconds,
    executed_plan,
    sample_tables,
    write_tables,
)

# Lower Spark's thresholds so that small test datasets are planned like large ones.
_LARGE_SCALE_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def _write_skewed_tables(data_dir, skewed_column: str) -> str:
    """Write over a year of orders, lines and refunds, with `skewed_column` 0 in a third of the rows."""
    orders, lines, refund_rows = [], [], []
    for n in range(1, 1800):
        ids = {"order_id": n, "mid": n} | ({skewed_column: 0} if n % 3 == 0 else {})
        order_date = date(2014, 1, 1) + timedelta(n // 4)
        pay_date = order_date + timedelta(n % 17)
        request_date = order_date + timedelta(n % 40)
        orders.append(
            {
                "order_id": ids["order_id"],
                "pay_time": to_epoch_seconds(f"{pay_date}"),
                "dt": order_date,
            }
        )
        lines.append(ids | {"amount": n % 5 or None, "dt": order_date})
        refund_rows.append(
            ids
            | {
                "rid": n,
                "refund_status": 41,
                "select_reason_id": (1, 2, 47, 25, 101)[n % 5],
            }
            | {"refund_price_deal": n, "dt": request_date}
        )
    return write_tables(
        data_dir, sales_orders=orders, order_lines=lines, refunds=refund_rows
    )


def _count_table_scans(df: DataFrame, table: str) -> int:
    return len(re.findall(rf"Location: .*/{table}\.parquet", executed_plan(df)))


@pytest.mark.parametrize("hot", ["order_id", "mid"])
def test_hot_key_triggers_skew_join_with_exact_results(spark, tmp_path, hot):
    data_dir = _write_skewed_tables(tmp_path, hot)
    with configured(spark, _LARGE_SCALE_CONFIG):
        refunds_df = refunds.refunds_rolling_90d(spark, data_dir)
        assert_matches_sql(refunds_df, refunds_sql.REFUNDS_ROLLING_90D, data_dir)
    assert re.search(
        rf"Join\(skew=true\).*\nLeft keys \[1\]: \[{hot}#", executed_plan(refunds_df)
    )
    sales_df = refunds.sales_rolling_90d(spark, data_dir)
    assert_matches_sql(sales_df, refunds_sql.SALES_ROLLING_90D, data_dir)


@pytest.mark.parametrize("payouts", [1000, 1001])
def test_units_per_order_are_independent_of_line_refund_count(tables_of, payouts):
    day, ids = "2015-01-27", range(payouts)
    base_refund = {"mid": 1, "refund_status": 41, "select_reason_id": 1, "dt": day}
    tables = tables_of(
        sales_orders=[
            {"order_id": n, "pay_time": to_epoch_seconds(day), "dt": day} for n in ids
        ],
        order_lines=[{"mid": 1, "amount": 3, "dt": day}],
        refunds=[base_refund | {"rid": n, "order_id": n} for n in ids],
    )
    actual_df = compute_cohort_refunds(
        *tables.open_all("refunds", "exemptions", "order_lines", "sales_orders")
    )
    assert_same_rows(actual_df.select("order_id", "units"), [(n, 3) for n in ids])


def test_planning_rolling_refunds_triggers_no_spark_job(spark):
    sc = spark.sparkContext
    sc.setJobGroup("planning", "")
    try:
        refunds.refunds_rolling_90d(spark, sample_tables("sf0.001"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert not sc.statusTracker().getJobIdsForGroup("planning")


def test_run_classifies_refunds_once(spark, example_tables):
    tables = Tables.from_folder(spark, example_tables)
    metrics_df = compute_run_metrics(tables, [date(2015, 1, 28)], report_layouts())
    assert (
        _count_table_scans(metrics_df, "refunds"),
        _count_table_scans(metrics_df, "exemptions"),
    ) == (3, 1)


@pytest.mark.parametrize("name", [name for name in vars(figures) if "_90d_" in name])
def test_only_unit_metrics_scan_order_lines(spark, example_tables, name):
    series_df = getattr(figures, name)(spark, example_tables)
    assert _count_table_scans(series_df, "order_lines") == name.startswith("units")


@pytest.mark.parametrize(
    "query",
    [
        refunds.refunds_requested_daily,
        refunds.refunds_completed_daily,
        refunds.refunds_rolling_90d,
        refunds.over_refunded_orders,
        reviews.category_reviews_daily,
    ],
)
def test_full_history_query_skips_bitmap_prefilter(spark, example_tables, query):
    assert "bitmap" not in executed_plan(query(spark, example_tables))
