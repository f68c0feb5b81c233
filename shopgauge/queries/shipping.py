"""Queries for dispatch, tracking and carriers."""

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import ALL_DAYS, Days
from shopgauge.operators import rings, shipping, tracking
from shopgauge.queries.common import open_tables
from shopgauge.session import new_checkpoint_path
from shopgauge.sinks.quarantine import ScanQuarantineSink
from shopgauge.sources.tables import Tables


def _get_reported_orders(tables: Tables, days: Days = ALL_DAYS) -> DataFrame:
    return shipping.get_tracked_orders(
        tables.sales_orders, tables.tracking_scans, tables.carriers, days
    )


def _get_all_paid_orders(tables: Tables) -> DataFrame:
    orders = shipping.paid_orders(tables.sales_orders)
    return tracking.attach_first_scan(orders, tables.tracking_scans, tables.carriers)


def normalize_carrier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map seller-entered carrier names to their normalized form and flag known carriers."""
    tables = open_tables(spark, data_dir)
    return tracking.audit_carrier_spellings(tables.sales_orders, tables.carriers)


def waybill_first_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid scan and the valid scan count per waybill and carrier code."""
    return tracking.parcel_scans(open_tables(spark, data_dir).tracking_scans).drop(
        "last_scan"
    )


def order_first_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order row with its first scan, joined on waybill and carrier."""
    tables = open_tables(spark, data_dir)
    orders = tracking.attach_first_scan(
        tables.sales_orders, tables.tracking_scans, tables.carriers
    )
    order_columns = ("order_id", "order_type", "shop_id", "dt", "pay_time", "send_time")
    return orders.selectExpr(
        *order_columns, "express_id", "carrier", "express_code", "first_scan"
    )


def shipping_sla_daily(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count orders due and those meeting each 72-hour SLA (dispatch, scan) per payment date."""
    tables = open_tables(spark, data_dir)
    stats = shipping.compute_delivery_stats(
        _get_reported_orders(tables, days), tables.refunds, days
    )
    return stats.select("pay_day", *shipping.SLA_COUNTS)


def shipping_latency_daily(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Compute mean delays and count orders with missing or premature scans per payment date."""
    return shipping.compute_latency(
        _get_reported_orders(open_tables(spark, data_dir), days)
    )


def late_dispatch_orders(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """List each day's orders that missed the dispatch SLA, for follow-up with their sellers."""
    tables = open_tables(spark, data_dir)
    return shipping.find_late_dispatches(
        shipping.due_orders(tables.sales_orders, tables.refunds, days)
    )


def explain_dispatch_rate_change(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Decompose day-over-day changes in the on-time rate into per-shop rate and mix effects."""
    tables = open_tables(spark, data_dir)
    due_orders = shipping.due_orders(
        tables.sales_orders, tables.refunds, days.widened(before=1)
    )
    return shipping.decompose_dispatch_rate_changes(due_orders)


def tracking_anomaly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders dispatched without a scan, or scanned before dispatch or before payment."""
    return shipping.find_tracking_anomalies(
        _get_all_paid_orders(open_tables(spark, data_dir))
    )


def tracking_gaps_as_of_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count untracked orders per payment date, both as of its run date and in the latest data."""
    return shipping.tracking_gaps(_get_reported_orders(open_tables(spark, data_dir)))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly scan coverage, on-time first scans and time to pickup per carrier."""
    tables = open_tables(spark, data_dir)
    return shipping.compute_carrier_performance(
        _get_all_paid_orders(tables), tables.carriers
    )


def stalled_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels with a gap of more than 72 hours between consecutive scans."""
    return tracking.find_stalled_parcels(open_tables(spark, data_dir).tracking_scans)


def shared_waybill_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of shops linked by shared waybill numbers."""
    return rings.find_waybill_rings(open_tables(spark, data_dir).sales_orders)


def quarantine_bad_scans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid scans, quarantine the rest with a reason, and count both per carrier code."""
    tables = open_tables(spark, data_dir)
    sink = ScanQuarantineSink(spark, output_dir or new_checkpoint_path(spark, "intake"))
    sink.write(tracking.validate_scans(tables.tracking_scans, tables.carriers))
    return sink.counts()
