"""Tests for model labels, accuracy on held-out orders and data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from shopgauge.frames import union_by_name
from shopgauge.models import rating_effects
from shopgauge.models.refund_volume import forecast_refund_requests
from shopgauge.queries.refunds_sql import FAULT_PAYOUTS
from shopgauge.queries.reviews_sql import SHOP_RATINGS
from shopgauge.queries.shipping_sql import ORDER_FIRST_SCANS, PAID_ORDERS
from shopgauge.sources.tables import Tables
from tests.support import assert_same_rows, to_epoch_seconds, fetch_rows, sample_tables

_CUTOFF = date(2015, 1, 1)
_LAST_DAY = date(2015, 1, 28)
_NEW_YEAR = to_epoch_seconds("2015-01-01 00:00:00")


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_tables("sf0.1")


@pytest.fixture(scope="module")
def rough(spark, rough_tables) -> Tables:
    return Tables.from_folder(spark, rough_tables, verify=False)


def _area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def _validate_and_collect_predictions(
    predictions_df: DataFrame, data_dir: str, sql: str
) -> pd.DataFrame:
    """Check all columns except the last (the prediction) against `sql` and return a pandas DataFrame."""
    rows = predictions_df.collect()
    assert_same_rows([row[:-1] for row in rows], fetch_rows(data_dir, sql))
    return pd.DataFrame(rows, columns=predictions_df.columns)


def _dense_ridge_regression(review_rows: list[tuple]) -> list[tuple]:
    reviews = pd.DataFrame(review_rows, columns=["shop", "carrier", "fast"])
    design = pd.get_dummies(reviews[["shop", "carrier"]].astype(str), dtype=float)
    mean = reviews.fast.mean()
    penalty = 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ (reviews.fast - mean)
    )
    return [
        (
            *name.split("_"),
            int(indicator.sum()),
            reviews.fast[indicator == 1].mean(),
            mean + effect,
        )
        for (name, indicator), effect in zip(design.items(), effects)
    ]


def test_rating_effects_match_dense_ridge_with_many_carriers(spark):
    df = spark.range(3000).selectExpr(
        "id AS order_id",
        "pmod(hash(id), 40) AS shop_id",
        "STRING(id % 150) AS express_code",
        "1 + pmod(hash(id, 1), 5) AS fast",
        "0 AS status",
    )
    expected = _dense_ridge_regression(
        df.select("shop_id", "express_code", "fast").collect()
    )
    assert_same_rows(rating_effects.estimate_shipping_score_effects(df, df), expected)


def _later_order_ids(tables: Tables) -> DataFrame:
    first_payments_df = (
        tables.sales_orders.where("pay_time > 0").groupBy("order_id").min("pay_time")
    )
    return first_payments_df.where(f"`min(pay_time)` >= {_NEW_YEAR}").select("order_id")


def _with_later_orders_unsent_and_repeated(tables: Tables) -> DataFrame:
    orders_df = tables.sales_orders
    holdout_ids_df = _later_order_ids(tables)
    unshipped_df = orders_df.join(holdout_ids_df, "order_id").drop(
        "send_time", "express_id", "express_company"
    )
    return union_by_name(
        [
            orders_df.join(holdout_ids_df, "order_id", "left_anti"),
            unshipped_df,
            unshipped_df,
        ]
    )


def _assert_same_predictions(actual_df: DataFrame, expected_df: DataFrame) -> None:
    actual, expected = (
        {row[0]: row[-1] for row in df.collect()} for df in (actual_df, expected_df)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_forecast_does_not_leak_same_day_or_future_data(rough):
    day = date(2015, 1, 20)
    history_dfs = [
        df.where(f"dt < '{day}'") for df in (rough.refunds, rough.sales_orders)
    ]
    _assert_same_predictions(
        forecast_refund_requests(*history_dfs, _CUTOFF, day),
        forecast_refund_requests(rough.refunds, rough.sales_orders, _CUTOFF, day),
    )
