"""Forecast next-day refund request volume for service desk staffing."""

from datetime import date

from pyspark.sql import DataFrame

from shopgauge.days import Days
from shopgauge.frames import create_single_column_df, union_by_name
from shopgauge.functions.sql import literal, named
from shopgauge.models.linear import fit_value, training_mean
from shopgauge.session import materialize

# (metric, min_lag, max_lag): a daily count summed over that inclusive range of days before the forecast.
_LAG_FEATURES = (
    ("orders", 1, 1),
    ("orders", 2, 3),
    ("orders", 4, 7),
    ("orders", 8, 14),
    ("refunds", 1, 7),
)


def forecast_refund_requests(
    refunds: DataFrame, sales_orders: DataFrame, cutoff: date, last_day: date
) -> DataFrame:
    """Return daily `requests` and their one-day-ahead `forecast` from `cutoff` to `last_day`.

    Refunds lag orders by up to about two weeks, so a sales peak is a leading indicator.
    """
    events = union_by_name(
        [
            refunds.selectExpr("dt", "TRUE AS is_refund"),
            sales_orders.selectExpr("dt", "FALSE AS is_refund"),
            create_single_column_df(
                refunds.sparkSession, "dt", Days(cutoff, last_day).dates()
            ),
        ]
    )
    daily_counts = (
        events.where(Days(last=last_day).holds("dt"))
        .groupBy("dt")
        .agg(*named(refunds="count_if(is_refund)", orders="count_if(NOT is_refund)"))
    )
    features = {
        f"{metric}_{min_lag}_to_{max_lag}": f"sum(if(age BETWEEN {min_lag} AND {max_lag}, {metric}, 0))"
        for metric, min_lag, max_lag in _LAG_FEATURES
    }
    examples = materialize(
        daily_counts.selectExpr(
            "*",
            f"explode(sequence(0, {max(max_lag for *_, max_lag in _LAG_FEATURES)})) AS age",
        )
        .groupBy(*named(dt="date_add(dt, age)"))
        .agg(*named(requests="sum(if(age = 0, refunds, 0))", **features))
        .selectExpr("*", f"dt < {literal(cutoff)} AS training")
    )
    forecast_expr = literal(0.0)
    if training_mean(examples, "requests"):
        forecast_expr = fit_value(examples, "requests", list(features), intercept=False)
    return examples.where(Days(cutoff, last_day).holds("dt")).selectExpr(
        "dt", "requests", f"greatest({forecast_expr}, 0) AS forecast"
    )
