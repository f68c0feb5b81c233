"""Streaming daily metrics, computed with the same operators as the batch reports.

Running totals take only a few rows per calendar day, so state needs no eviction. Each micro-batch
compares them with the stored table and overwrites the monthly partitions that changed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shopgauge.frames import create_empty_df
from shopgauge.functions.times import to_local_date
from shopgauge.operators.joins import prefilter
from shopgauge.operators.ratings import totals_to_ratings, segment_totals
from shopgauge.operators.refunds import count_payouts
from shopgauge.operators.reviews import count_item_reviews
from shopgauge.operators.sales import dispatch_windows
from shopgauge.rules import STANDARD, Rules
from shopgauge.sinks.tables import KeyedTable
from shopgauge.streaming.jobs import StreamJob, state_partitions_config
from shopgauge.streaming.tables import MergeOnReadTable, Transform, aggregate_by_key

# Only each task's daily totals are shuffled, regardless of cluster size.
_SMALL_STATE_CONFIG = state_partitions_config(2)


def _create_metrics_table(
    metrics_df: DataFrame, folder: str, keys: Sequence[str], day: str
) -> KeyedTable:
    schema = dict(metrics_df.dtypes)
    return KeyedTable(
        metrics_df.sparkSession, f"{folder}/table", schema, keys, day, monthly=True
    )


def _build_stateful_aggregation_job(
    metrics_df: DataFrame, folder: str, key: str, day: str
) -> StreamJob:
    table = _create_metrics_table(metrics_df, folder, [key], day)
    return StreamJob(
        metrics_df,
        folder,
        lambda batch_df, _: table.sync(batch_df),
        table.read,
        "complete",
        _SMALL_STATE_CONFIG,
    )


def _build_batch_aggregation_job(
    stream_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    compute_totals: Transform,
    compute_metrics: Transform = lambda totals_df: totals_df,
) -> StreamJob:
    """Build a job that accumulates per-batch totals outside Spark's state store.

    The first key must be the date column. Use this for metrics that join a lookup table, since
    only a stateless query can split a skewed join key.
    """
    spark = stream_df.sparkSession
    empty_totals_df = compute_totals(create_empty_df(spark, dict(stream_df.dtypes)))
    schema = dict(empty_totals_df.dtypes)
    sum_exprs = {
        name: f"CAST(sum({name}) AS {schema[name]})"
        for name in schema
        if name not in keys
    }
    totals_table = MergeOnReadTable(
        spark, f"{folder}/totals", schema, aggregate_by_key(keys, **sum_exprs)
    )
    metrics_table = _create_metrics_table(
        compute_metrics(empty_totals_df), folder, keys, day=keys[0]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.merge(compute_totals(batch_df), batch_id)
        metrics_table.sync(compute_metrics(totals_table.read()))

    return StreamJob(stream_df, folder, process_batch, metrics_table.read)


def live_review_counts(item_reviews: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains daily item review counts."""
    return _build_stateful_aggregation_job(
        count_item_reviews(item_reviews), folder, key="dt", day="dt"
    )


def live_dispatch_windows(
    sales_orders: DataFrame, folder: str, rules: Rules = STANDARD
) -> StreamJob:
    """Build a job that aggregates payments and on-time dispatches over sliding windows."""
    windows_df = dispatch_windows(sales_orders, rules=rules)
    return _build_stateful_aggregation_job(
        windows_df, folder, "window_start", to_local_date("window_start", "UTC")
    )


def live_segment_ratings(
    order_reviews: DataFrame, shops: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains daily seller ratings per segment. `shops` is a static table."""
    keys = ("dt", "mayjor")
    compute_totals = partial(segment_totals, shops=shops)
    return _build_batch_aggregation_job(
        order_reviews,
        folder,
        keys,
        compute_totals,
        lambda totals_df: totals_to_ratings(totals_df, *keys),
    )


def live_refund_payouts(
    refunds: DataFrame, exemptions: DataFrame, folder: str, rules: Rules = STANDARD
) -> StreamJob:
    """Build a job that maintains daily payouts per fault class. `exemptions` is a static table."""

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        batch_exemptions_df = prefilter(
            exemptions, batch_df.selectExpr("rid AS refund_id"), "refund_id"
        )
        return count_payouts(batch_df, batch_exemptions_df, rules)

    return _build_batch_aggregation_job(
        refunds, folder, ("finish_day", "refund_class"), compute_totals
    )
