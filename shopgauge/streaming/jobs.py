"""Read feeds and run streaming jobs, either continuously or until available data is processed."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopgauge.frames import to_ddl, union_by_name
from shopgauge.functions.sql import literal
from shopgauge.sources.schemas import SCHEMAS
from shopgauge.sources.tables import Tables

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def large_state_config(spark: SparkSession) -> Mapping[str, str]:
    """Return RocksDB settings for unbounded state, unless a state store provider is already set.

    These keep state on disk instead of the heap, enable changelog checkpointing, disable row
    counting on writes, and use one store per join partition instead of four.
    """
    return {} if spark.conf.get(_STATE_PROVIDER_KEY, None) else _ROCKSDB_STATE_CONFIG


def state_partitions_config(num_partitions: int) -> Mapping[str, str]:
    """Return the config for a job's state partition count, which is fixed after its first run."""
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def read_feed(
    spark: SparkSession, folder: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the source `table` as a stream from the Parquet files arriving under `folder`."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def read_feed_tables(
    spark: SparkSession, root: str, max_bytes_per_batch: int | None = None
) -> Tables:
    """Read each source table as a stream from `<root>/<name>`."""
    return Tables(
        spark,
        lambda name: read_feed(spark, f"{root}/{name}", name, max_bytes_per_batch),
    )


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union several feeds into one stream so that they share a single checkpoint."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS feed", "*") for name, df in feeds.items()
    )


def extract_table_rows(batch_df: DataFrame, table: str) -> DataFrame:
    """Select one table's rows from a micro-batch of unioned feeds."""
    return batch_df.where(f"feed = {literal(table)}").selectExpr(*SCHEMAS[table])


def _with_isolated_session(
    stream_df: DataFrame, settings: Mapping[str, str]
) -> DataFrame:
    """Bind the stream to a new session so that `settings` do not affect other queries."""
    if not settings:
        return stream_df
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    initial_conf = isolated_session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(name) != value:
            isolated_session.conf.set(name, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and result reader.

    On restart, Spark replays the unfinished batch with the same ID, so `store_batch` must be
    idempotent. `settings` apply only to this job's queries.
    """

    stream: DataFrame
    folder: str
    store_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with `every` as its processing-time trigger interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        return (
            _with_isolated_session(self.stream, self.settings)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store_batch)
            .trigger(**trigger)
            .start()
        )
