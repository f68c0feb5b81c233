"""Maintain the order table used by the reports with upserts from the order feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopgauge import files
from shopgauge.frames import create_empty_df, union_by_name
from shopgauge.functions.sql import named, is_in
from shopgauge.session import run_concurrently
from shopgauge.sources.schemas import SCHEMAS
from shopgauge.sources.tables import read_if_exists
from shopgauge.streaming.jobs import StreamJob
from shopgauge.streaming.tables import BatchAppendTable, MergeOnReadTable

_ORDER_FEED_SCHEMA = SCHEMAS["order_feed"]
# Deduplication keeps each order's highest-ranked row by these columns, with nulls ranked lowest.
_DEDUP_SORT_COLUMNS = (
    "send_time, arrival_time, pay_time, dt, order_type, total_price, shop_id, express_id,"
    " express_company"
)
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def most_advanced(rows: DataFrame) -> DataFrame:
    """Deduplicate to one complete row per order. Late pre-dispatch rows never revert a dispatch."""
    latest_df = rows.groupBy("order_id").agg(
        *named(best=f"max(struct({_DEDUP_SORT_COLUMNS}))")
    )
    return latest_df.select("order_id", "best.*").select(*_ORDER_FEED_SCHEMA)


def _collect_partition_dates(rows: DataFrame) -> set[date | None]:
    return {row.dt for row in rows.select("dt").distinct().collect()}


class CurrentOrdersTable:
    """Maintains `<folder>/sales_orders.parquet`, partitioned by `dt`, with one row per order.

    An index on order ID tracks each order's partition, so a batch rewrites only the old and new
    partitions of its changed orders. Rows with a null ID are quarantined in `set_aside`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._path = f"{folder}/sales_orders.parquet"
        self._index = MergeOnReadTable(
            spark, f"{folder}/index", _ORDER_FEED_SCHEMA, most_advanced, "order_id"
        )
        self.set_aside = BatchAppendTable(
            spark, f"{folder}/set_aside", _ORDER_FEED_SCHEMA
        )

    def job(self, order_feed: DataFrame) -> StreamJob:
        return StreamJob(order_feed, self._folder, self.store_batch, self.read)

    def read(self) -> DataFrame:
        return read_if_exists(self._spark, self._path, _ORDER_FEED_SCHEMA).select(
            *_ORDER_FEED_SCHEMA
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.where("order_id IS NOT NULL")
        existing_df = self._index.look_up(incoming_df, before=batch_id)
        updates_df = most_advanced(union_by_name([incoming_df, existing_df])).exceptAll(
            existing_df.select(*_ORDER_FEED_SCHEMA)
        )
        changed_df, _ = run_concurrently(
            self._spark,
            lambda: self._index.merge(updates_df, batch_id),
            lambda: self.set_aside.append(batch_df.where("order_id IS NULL"), batch_id),
        )
        if days := _collect_partition_dates(
            union_by_name(
                [changed_df, self._index.look_up(changed_df, before=batch_id)]
            )
        ):
            self._replace_days(days, self._staged(days, changed_df, batch_id))

    def _staged(
        self, days: set[date | None], changed_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Stage the new data for `days`. Replays reuse it, as the table may be partly rewritten."""
        staging_path = f"{self._folder}/staged"
        marker_path = f"{staging_path}/_batch-{batch_id}"
        if not files.exists(self._spark, marker_path):
            partition_filter = (
                f"{is_in('dt', days - {None})} OR (dt IS NULL AND {None in days})"
            )
            unchanged_df = (
                self.read()
                .where(partition_filter)
                .join(changed_df, "order_id", "left_anti")
            )
            union_by_name([unchanged_df, changed_df]).hint(
                "rebalance", "dt"
            ).write.mode("overwrite").parquet(staging_path)
            files.write_text(self._spark, marker_path, "")
        return read_if_exists(self._spark, staging_path, _ORDER_FEED_SCHEMA)

    def _replace_days(self, days: set[date | None], rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("dt").parquet(self._path)
        for empty_day in days - _collect_partition_dates(rows):
            empty_df = create_empty_df(self._spark, _ORDER_FEED_SCHEMA).drop("dt")
            empty_df.write.mode("overwrite").parquet(
                f"{self._path}/dt={empty_day or _NULL_PARTITION}"
            )
