"""Streaming alerts for paid orders whose parcel missed the pickup SLA."""

from functools import partial

from pyspark.sql import DataFrame

from shopgauge.frames import union_by_name
from shopgauge.functions.shipping import PAID_STANDARD_ORDER, meets_shipping_sla
from shopgauge.functions.sql import named
from shopgauge.operators.tracking import (
    PARCEL,
    join_parcels,
    parcel_scans,
    with_carrier,
)
from shopgauge.rules import STANDARD, Rules
from shopgauge.session import cached, run_concurrently
from shopgauge.streaming.jobs import StreamJob, union_feeds, extract_table_rows
from shopgauge.streaming.scans import parcel_table
from shopgauge.streaming.tables import (
    CompactionConfig,
    MergeOnReadTable,
    aggregate_by_key,
)

_ORDER_SCHEMA = {
    "order_id": "bigint",
    "pay_time": "bigint",
    "express_id": "string",
    "carrier": "string",
}
_ALERT_SCHEMA = {"order_id": "bigint", "deadline": "bigint", "first_scan": "bigint"}


def _net_alert_changes(changes: DataFrame) -> DataFrame:
    """Sum `sign` per alert (1 to raise, -1 to retract) and drop alerts that net to zero."""
    return aggregate_by_key(list(_ALERT_SCHEMA), sign="sum(sign)")(changes).where(
        "sign != 0"
    )


class PickupAlerts:
    """Tracks orders without an on-time scan, re-evaluating those affected by each micro-batch.

    A late-arriving scan that meets the SLA retracts an alert, and a scan dated before the payment
    can raise it again. An append-only stream join supports neither, and would produce a Cartesian
    product of the orders and scans that share a placeholder waybill.
    """

    def __init__(
        self,
        carriers: DataFrame,
        folder: str,
        rules: Rules = STANDARD,
        compaction: CompactionConfig = CompactionConfig(),
    ) -> None:
        self._spark = spark = carriers.sparkSession
        self._carriers = carriers
        self._folder = folder
        self._rules = rules
        make_table = partial(MergeOnReadTable, spark, compaction=compaction)
        self._orders = make_table(f"{folder}/orders", _ORDER_SCHEMA, key="order_id")
        waybill_schema = {
            column: _ORDER_SCHEMA[column] for column in ("express_id", "order_id")
        }
        self._waybills = make_table(
            f"{folder}/waybills", waybill_schema, key="express_id"
        )
        self._parcels = parcel_table(spark, folder, compaction)
        self._alerts = make_table(
            f"{folder}/alerts",
            _ALERT_SCHEMA | {"sign": "bigint"},
            _net_alert_changes,
            "order_id",
        )

    def job(self, sales_orders: DataFrame, tracking_scans: DataFrame) -> StreamJob:
        """Build the job over both streams. Its result is the active alerts from `standing`."""
        feeds = union_feeds(sales_orders=sales_orders, tracking_scans=tracking_scans)
        return StreamJob(feeds, self._folder, self.store_batch, self.standing)

    def standing(self, clock: int | None = None) -> DataFrame:
        """Return orders with no on-time scan and a deadline before `clock` (default: now)."""
        as_of = "unix_timestamp()" if clock is None else clock
        return self._alerts.read().where(f"deadline < {as_of}").select(*_ALERT_SCHEMA)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch of both feeds and evaluate orders that are new or have a new first scan."""
        paid_orders = extract_table_rows(batch_df, "sales_orders").where(
            f"{PAID_STANDARD_ORDER} AND order_id IS NOT NULL"
        )
        new_orders, changed_parcels, _ = run_concurrently(
            self._spark,
            lambda: self._orders.merge(
                with_carrier(paid_orders, self._rules), batch_id
            ),
            lambda: self._merge_first_scans(
                extract_table_rows(batch_df, "tracking_scans"), batch_id
            ),
            lambda: self._waybills.merge(
                paid_orders.where("express_id IS NOT NULL"), batch_id
            ),
        )
        rescanned_orders = self._waybills.look_up(changed_parcels, before=batch_id)
        with (
            cached(
                union_by_name([new_orders, rescanned_orders]).select("order_id")
            ) as affected_ids,
            cached(self._orders.look_up(affected_ids)) as orders,
        ):
            previous_alerts = self._alerts.look_up(affected_ids, before=batch_id)
            changes = [
                self._raised(orders),
                previous_alerts.selectExpr(*_ALERT_SCHEMA, "-sign AS sign"),
            ]
            self._alerts.merge(_net_alert_changes(union_by_name(changes)), batch_id)

    def _merge_first_scans(self, scans: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the parcels whose first scan is new or earlier than the stored one."""
        existing_parcels = self._parcels.look_up(scans, before=batch_id)
        changed_parcels = (
            parcel_scans(scans, self._rules)
            .join(
                existing_parcels.selectExpr(*PARCEL, "first_scan AS known_scan"),
                list(PARCEL),
                "left",
            )
            .where("known_scan IS NULL OR first_scan < known_scan")
        )
        return self._parcels.merge(changed_parcels, batch_id)

    def _raised(self, orders: DataFrame) -> DataFrame:
        return (
            join_parcels(orders, self._parcels.look_up(orders), self._carriers)
            .groupBy("order_id")
            .agg(
                *named(
                    deadline=f"min(pay_time) + {self._rules.deadline_seconds}",
                    first_scan="min(first_scan)",
                    timely=f"count_if({meets_shipping_sla('first_scan', self._rules)}) > 0",
                )
            )
            .where("NOT timely")
            .selectExpr(*_ALERT_SCHEMA, "1L AS sign")
        )
