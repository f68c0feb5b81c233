"""Tests comparing approximate aggregations with exact results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame

from shopgauge.days import Days
from shopgauge.operators.sketches import (
    QUANTILES,
    estimate_dispatch_counts,
    find_hot_keys,
)
from shopgauge.queries import estimates
from tests.support import assert_same_rows, fetch_rows, sample_tables

_PAID_ORDERS_SQL = """
    SELECT *, make_timestamp(pay_time * 1000000)::DATE AS pay_day, send_time - pay_time AS delay
    FROM sales_orders WHERE order_type = 1000 AND pay_time > 0
"""


@pytest.fixture(params=["rough", "large"])
def data_dir(request, rough_tables) -> str:
    return rough_tables if request.param == "rough" else sample_tables("sf0.1")


def _assert_close(estimated_df: DataFrame, exact_rows: list[tuple]) -> None:
    """Assert that each row's date and count match exactly and its estimates are within 5% or 2."""
    for actual, expected in zip(
        sorted(estimated_df.collect()), sorted(exact_rows), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_dispatch_counts(spark, data_dir):
    exact_sql = f"""
        SELECT pay_day, count(*), count(DISTINCT order_id),
               count(DISTINCT order_id) FILTER (delay BETWEEN 1 AND 259200), count(DISTINCT shop_id)
        FROM ({_PAID_ORDERS_SQL}) GROUP BY pay_day
    """
    _assert_close(
        estimates.approx_dispatch_counts(spark, data_dir),
        fetch_rows(data_dir, exact_sql),
    )


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    orders_df = spark.range(200_000).selectExpr(
        "id AS order_id",
        "1000 AS order_type",
        "1 AS pay_time",
        "0 AS send_time",
        "id AS shop_id",
    )
    baseline = estimate_dispatch_counts(orders_df.coalesce(1)).first()
    with_duplicates = estimate_dispatch_counts(
        orders_df.union(orders_df).repartition(5)
    ).first()
    assert (baseline.orders, baseline.intime_orders) == (with_duplicates.orders, 0)
    assert baseline.orders == pytest.approx(200_000, rel=0.03)


def test_dispatch_percentiles(spark, data_dir):
    delays_sql = f"SELECT pay_day, list(delay) FROM ({_PAID_ORDERS_SQL}) WHERE delay > 0 GROUP BY pay_day"
    actual = sorted(estimates.approx_dispatch_percentiles(spark, data_dir).collect())
    for row, (day, delays) in zip(
        actual, sorted(fetch_rows(data_dir, delays_sql)), strict=True
    ):
        assert (row.pay_day, row.sent_rows) == (day, len(delays))
        for name, quantile in QUANTILES.items():
            assert row[name] in delays
            assert np.mean(np.less(delays, row[name])) <= quantile + 0.005
            assert np.mean(np.less_equal(delays, row[name])) >= quantile - 0.005


def test_reviewed_products_from_sketches_stored_across_two_runs(
    spark, data_dir, tmp_path
):
    exact_sql = """
        WITH seen AS (FROM item_reviews WHERE status = 0 AND goods_id IS NOT NULL)
        SELECT day, count(*), count(DISTINCT goods_id) FILTER (dt = day), count(DISTINCT goods_id)
        FROM (SELECT DISTINCT dt AS day FROM seen) JOIN seen ON dt BETWEEN day - 89 AND day
        GROUP BY day
    """
    for days in (Days(last=date(2014, 12, 20)), Days(first=date(2014, 12, 10))):
        actual_df = estimates.approx_reviewed_products_90d(
            spark, data_dir, str(tmp_path), days
        )
    _assert_close(actual_df, fetch_rows(data_dir, exact_sql))


def test_hot_keys_are_all_found_and_counted_exactly(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{key_column}', {key_column}::VARCHAR, count(*) AS n, sum(n) OVER () AS total
            FROM {key_column.split(".")[0]} WHERE {key_column} IS NOT NULL
            GROUP BY {key_column} QUALIFY n * 200 >= total"""
        for key_column in estimates.MONITORED_KEYS
    )
    assert_same_rows(
        estimates.approx_hot_keys(spark, data_dir), fetch_rows(data_dir, exact_sql)
    )


def test_hot_key_at_threshold_is_detected_among_unique_keys(spark):
    df = spark.range(100_000, numPartitions=7).selectExpr("if(id < 500, -1, id) AS key")
    assert_same_rows(find_hot_keys(df, "key"), [("-1", 500, 100_000)])
