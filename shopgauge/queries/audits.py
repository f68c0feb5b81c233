"""Audit source table data quality and its impact on the reports."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import DateLike
from shopgauge.operators.audits import compute_lookback_coverage, reconcile_refunds
from shopgauge.plans.audits import audit_keys, audit_joins, audit_windows
from shopgauge.queries.common import RUN_DATE, open_tables, get_reported_day
from shopgauge.session import new_checkpoint_path
from shopgauge.sinks.warehouse import load_warehouse
from shopgauge.sources.tables import Tables


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table for null keys, duplicate rows, conflicting versions and key skew."""
    return audit_keys(open_tables(spark, data_dir))


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched rows and rows with multiple matches for each foreign key."""
    return audit_joins(open_tables(spark, data_dir))


def refund_class_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's fault and no-fault refund amounts with the total amount requested."""
    tables = open_tables(spark, data_dir)
    return reconcile_refunds(tables.refunds, tables.exemptions)


def lookback_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid orders the shipping report misses because `dt` is outside its lookback window."""
    return compute_lookback_coverage(open_tables(spark, data_dir).sales_orders)


def load_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    run_date: DateLike | None = RUN_DATE,
    windows: Sequence[int] = (1, 4, 10, 90, 100),
) -> DataFrame:
    """Load the sources into date-partitioned catalog tables and count rows per lookback window.

    If `namespace` is omitted, a new one is created under the shared directory.
    """
    location = None if namespace else new_checkpoint_path(spark, "warehouse")
    namespace = namespace or f"marketplace_{uuid.uuid4().hex}"
    warehouse = load_warehouse(Tables.from_folder(spark, data_dir), namespace, location)
    return audit_windows(warehouse, get_reported_day(run_date).last, windows)
