"""Streaming jobs that deduplicate tracking scans and track each parcel's first and last scan."""

from pyspark.sql import DataFrame, SparkSession

from shopgauge import files
from shopgauge.functions.sql import named
from shopgauge.operators.tracking import PARCEL, parcel_scans
from shopgauge.rules import STANDARD, Rules
from shopgauge.streaming.jobs import StreamJob, large_state_config
from shopgauge.streaming.tables import (
    BatchAppendTable,
    CompactionConfig,
    MergeOnReadTable,
    aggregate_by_key,
)

_PARCEL_SCANS_SCHEMA = dict.fromkeys(PARCEL, "string") | {
    "first_scan": "bigint",
    "last_scan": "bigint",
}


def ingest_distinct_scans(scans: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each distinct row once, however late its duplicates arrive.

    A row is new if all its occurrences are in the current batch. Unlike `dropDuplicates`, this
    aggregation combines duplicates before the shuffle, so a hot key does not overload one task.
    """
    new_scans = (
        scans.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*scans.columns)
        .agg(*named(is_new="min(batch_time) = max(batch_time)"))
        .where("is_new")
    )
    spark = scans.sparkSession
    sink = BatchAppendTable(spark, f"{folder}/scans", dict(scans.dtypes))
    return StreamJob(
        new_scans, folder, sink.append, sink.read, "update", large_state_config(spark)
    )


def parcel_table(
    spark: SparkSession, folder: str, compaction: CompactionConfig = CompactionConfig()
) -> MergeOnReadTable:
    """Return a job's table of first and last scans per parcel, the sink for `parcel_scans`."""
    combine_scans = aggregate_by_key(
        PARCEL, first_scan="min(first_scan)", last_scan="max(last_scan)"
    )
    path = f"{folder}/parcels"
    return MergeOnReadTable(
        spark, path, _PARCEL_SCANS_SCHEMA, combine_scans, "express_id", compaction
    )


def read_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Read a job's parcels for reporting. Raise if missing, so a wrong path does not look empty."""
    if not files.exists(spark, f"{folder}/parcels"):
        raise FileNotFoundError(f"no stream has stored parcels in {folder}")
    return parcel_table(spark, folder).read()


def live_parcel_scans(
    scans: DataFrame, folder: str, rules: Rules = STANDARD
) -> StreamJob:
    """Build a job tracking each parcel's first and last valid scan, regardless of arrival order."""
    parcels = parcel_table(scans.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        parcels.merge(parcel_scans(batch_df, rules), batch_id)

    return StreamJob(scans, folder, merge_batch, parcels.read)
