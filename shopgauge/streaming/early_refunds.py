"""Stream-stream join that finds orders with a refund requested within the shipping deadline."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shopgauge.functions.refunds import BEFORE_DELIVERY
from shopgauge.functions.shipping import PAID_STANDARD_ORDER
from shopgauge.rules import STANDARD, Rules
from shopgauge.streaming.jobs import StreamJob, large_state_config
from shopgauge.streaming.tables import BatchAppendTable


def _deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate within each task first, since a streaming `distinct` shuffles every duplicate."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduplicated = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from deduplicated.to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).distinct()


def early_refunds(
    sales_orders: DataFrame, refunds: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return distinct pairs of payments and refund requests made within the shipping deadline.

    Both sides are grouped into time buckets as wide as the deadline. A request joins only payments
    in the same or previous bucket, which reduces skew from order IDs with many rows.
    """
    deadline_seconds = rules.deadline_seconds
    payments_df = (
        sales_orders.where(f"{PAID_STANDARD_ORDER} AND order_id IS NOT NULL")
        .select("order_id", "pay_time")
        .transform(_deduplicate_stream)
        .selectExpr("*", f"pay_time DIV {deadline_seconds} AS slot")
    )
    bucket_expr = f"apply_time DIV {deadline_seconds}"
    requests_df = (
        refunds.where(f"{BEFORE_DELIVERY} AND apply_time > 0")
        .select("order_id", "rid", "apply_time")
        .dropna()
        .transform(_deduplicate_stream)
        .selectExpr("*", f"explode(array({bucket_expr}, {bucket_expr} - 1)) AS slot")
    )
    return (
        payments_df.join(requests_df, ["order_id", "slot"])
        .select("order_id", "rid", "pay_time", "apply_time")
        .selectExpr("*", "apply_time - pay_time AS wait_seconds")
        .where(f"wait_seconds BETWEEN 0 AND {deadline_seconds}")
    )


def live_early_refunds(
    sales_orders: DataFrame, refunds: DataFrame, folder: str, rules: Rules = STANDARD
) -> StreamJob:
    """Build a job that appends each `early_refunds` match once, whichever side arrives first."""
    spark = refunds.sparkSession
    matches_df = early_refunds(sales_orders, refunds, rules)
    sink = BatchAppendTable(spark, f"{folder}/matches", dict(matches_df.dtypes))
    return StreamJob(
        matches_df, folder, sink.append, sink.read, "append", large_state_config(spark)
    )
