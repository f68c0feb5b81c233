"""Shared query defaults and helpers."""

from datetime import date

from pyspark.sql import SparkSession

from shopgauge.days import DateLike, Days, parse_run_date
from shopgauge.sources.tables import Tables

# Queries default to fixed dates so that their results are reproducible. Scheduled runs go
# through `plans.publish` or the command line, which default to today.
RUN_DATE = date(2015, 1, 28)
TRAINING_CUTOFF = date(2015, 1, 1)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables with their declared schemas, skipping the validation that publish jobs run."""
    return Tables.from_folder(spark, data_dir, verify=False)


def get_reported_day(run_date: DateLike | None, lag_days: int = 1) -> Days:
    """Return the single-day range that a run reports on."""
    return Days.spanning([parse_run_date(run_date)]).earlier(lag_days)
