"""Streaming shipping report that publishes each payment date once, after its cutoff."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row

from shopgauge.days import Days
from shopgauge.frames import union_by_name
from shopgauge.functions.refunds import BEFORE_DELIVERY
from shopgauge.functions.shipping import PAID_STANDARD_ORDER, scan_time
from shopgauge.functions.sql import literal, named
from shopgauge.functions.times import to_local_date
from shopgauge.layouts import delivery_layout
from shopgauge.operators.joins import prefilter
from shopgauge.operators.shipping import compute_delivery_stats, get_reported_orders
from shopgauge.operators.tracking import (
    PARCEL,
    join_parcels,
    parcel_scans,
    with_carrier,
)
from shopgauge.plans.metrics import to_delivery_metrics
from shopgauge.plans.reports import assemble_report
from shopgauge.rules import STANDARD, Rules
from shopgauge.session import run_concurrently
from shopgauge.sources.schemas import FEEDS, SCHEMAS
from shopgauge.streaming.jobs import StreamJob, union_feeds, extract_table_rows
from shopgauge.streaming.scans import parcel_table
from shopgauge.streaming.tables import (
    BatchAppendTable,
    MergeOnReadTable,
    aggregate_by_key,
)

_COMBINED_FEED_SCHEMA = {"feed": "string"} | {
    name: dtype for feed in FEEDS for name, dtype in SCHEMAS[feed].items()
}
_ARRIVALS_SCHEMA = {
    "feed": "string",
    "day": "date",
    "earliest": "bigint",
    "latest": "bigint",
}
_merge_arrival_ranges = aggregate_by_key(
    ["feed", "day"], earliest="min(earliest)", latest="max(latest)"
)


@dataclass(frozen=True)
class _Closings:
    """The arrival-time cutoff of each finalized run, starting at `first_run`."""

    first_run: date | None = None
    instants: tuple[int, ...] = ()

    @classmethod
    def of(cls, arrivals: list[Row]) -> "_Closings":
        arrivals_by_feed = [
            [row for row in arrivals if row.feed == feed] for feed in FEEDS
        ]
        if not all(arrivals_by_feed):
            return cls()
        first_run = min(row.day for row in arrivals) + timedelta(1)
        min_progress = min(
            max((row.latest, row.day) for row in feed_rows)
            for feed_rows in arrivals_by_feed
        )
        cutoffs, run_date = [], first_run
        while run_date <= min_progress[1]:
            cutoffs.append(
                max(
                    min(r.earliest for r in feed_rows if r.day >= run_date)
                    for feed_rows in arrivals_by_feed
                )
            )
            run_date += timedelta(1)
        # Compare strictly: more rows may still arrive with a feed's latest timestamp.
        return cls(
            first_run, tuple(cutoff for cutoff in cutoffs if cutoff < min_progress[0])
        )

    @property
    def next_run(self) -> date:
        """The date of the first run that has not been finalized."""
        return (
            self.first_run + timedelta(len(self.instants))
            if self.first_run
            else date.min
        )

    @property
    def last_instant(self) -> int:
        return max(self.instants, default=-1)

    def has_seen(self, run_date_expr: str) -> str:
        """Return a SQL predicate for rows that arrived by the given finalized run's cutoff."""
        cutoffs_sql = ", ".join(f"{cutoff}L" for cutoff in self.instants)
        cutoff_expr = f"get(array({cutoffs_sql}), datediff({run_date_expr}, {literal(self.first_run)}))"
        return f"coalesce(arrival_time <= {cutoff_expr}, FALSE)"


class DeliveryReportFinalizer:
    """Finalizes payment dates based on platform arrival times and never reopens them.

    A payment date's cutoff is the time by which all three feeds have delivered a row on or after
    the run date. An idle feed therefore delays the report, and event times, valid or not, never
    trigger finalization. The report includes rows that arrived by the cutoff, with scans further
    limited to those made before the run date, so results do not depend on micro-batch boundaries.
    Only dates with orders get a report row.

    `late_rows` stores orders that arrive after their payment date's cutoff, and scans and refunds
    that arrive after a report that should have included them. These still count for open dates.
    """

    def __init__(
        self, carriers: DataFrame, folder: str, rules: Rules = STANDARD
    ) -> None:
        self._spark = spark = carriers.sparkSession
        self._carriers = carriers
        self._folder = folder
        self._rules = rules
        self._layout = delivery_layout(rules)
        self._inbox = MergeOnReadTable(
            spark, f"{folder}/inbox", _COMBINED_FEED_SCHEMA | {"due": "date"}
        )
        self._parcels = parcel_table(spark, folder)
        self._arrivals = MergeOnReadTable(
            spark, f"{folder}/arrivals", _ARRIVALS_SCHEMA, _merge_arrival_ranges
        )
        self.late_rows = BatchAppendTable(
            spark, f"{folder}/late_rows", _COMBINED_FEED_SCHEMA
        )
        self.report = BatchAppendTable(
            spark, f"{folder}/{self._layout.table}", self._layout.schema
        )

    def job(
        self, order_feed: DataFrame, scan_feed: DataFrame, refund_feed: DataFrame
    ) -> StreamJob:
        """Build a job over the three feeds whose result is the report for finalized dates."""
        feeds_df = union_feeds(
            order_feed=order_feed, scan_feed=scan_feed, refund_feed=refund_feed
        )
        return StreamJob(feeds_df, self._folder, self.store_batch, self.report.read)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and publish the report for any payment dates it finalizes."""
        previous_cutoffs = _Closings.of(self._arrivals.read(before=batch_id).collect())
        new_df, cutoffs = run_concurrently(
            self._spark,
            lambda: self._land(batch_df, batch_id, previous_cutoffs),
            lambda: self._advance(batch_df, batch_id),
        )
        pending_df = self._inbox.read(before=batch_id).where(
            f"arrival_time > {previous_cutoffs.last_instant}"
        )
        unchecked_df = union_by_name(
            [new_df, pending_df.where(f"due >= {literal(previous_cutoffs.next_run)}")]
        )
        late_df = unchecked_df.where(
            f"due < {literal(cutoffs.next_run)} AND NOT {cutoffs.has_seen('due')}"
        )
        # Merge a scan into the parcel table only once it is sure to meet every open run's cutoff.
        scans_df = extract_table_rows(union_by_name([new_df, pending_df]), "scan_feed")
        finalized_scans_df = parcel_scans(
            scans_df.where(f"arrival_time <= {cutoffs.last_instant}"), self._rules
        )
        run_concurrently(
            self._spark,
            lambda: self.late_rows.append(late_df, batch_id),
            lambda: self._parcels.merge(finalized_scans_df, batch_id),
        )
        if finalized_count := len(cutoffs.instants) - len(previous_cutoffs.instants):
            run_dates = Days(
                cutoffs.next_run - timedelta(finalized_count),
                cutoffs.next_run - timedelta(1),
            )
            self.report.append(
                self._report_rows(run_dates, cutoffs, scans_df, batch_id), batch_id
            )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> _Closings:
        arrival_date_expr = to_local_date("arrival_time", self._rules.zone)
        arrival_columns = named(
            day=arrival_date_expr, earliest="arrival_time", latest="arrival_time"
        )
        self._arrivals.merge(
            _merge_arrival_ranges(batch_df.select("feed", *arrival_columns).dropna()),
            batch_id,
        )
        return _Closings.of(self._arrivals.read().collect())

    def _land(
        self, batch_df: DataFrame, batch_id: int, cutoffs: _Closings
    ) -> DataFrame:
        """Stage report input rows, setting `due` to the first run date that should include each."""
        zone = self._rules.zone
        lag_days = self._rules.delivery_lag_days
        due_expr = f"""CASE
            WHEN {PAID_STANDARD_ORDER} THEN date_add({to_local_date("pay_time", zone)}, {lag_days})
            WHEN {BEFORE_DELIVERY} THEN date_add(dt, 1)
            ELSE date_add({to_local_date(scan_time(zone), zone)}, 1)
        END AS due"""
        retention_filter = f"""arrival_time > {cutoffs.last_instant}
            OR feed != 'scan_feed' AND date_add(due, {lag_days}) > {literal(cutoffs.next_run)}"""
        return self._inbox.merge(
            batch_df.selectExpr("*", due_expr).dropna(subset="due"),
            batch_id,
            retention_filter,
        )

    def _report_rows(
        self,
        run_dates: Days,
        cutoffs: _Closings,
        recent_scans_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        rules, staged_df = self._rules, self._inbox.read()
        pay_days = run_dates.earlier(rules.delivery_lag_days)
        run_date_expr = f"date_add(pay_day, {rules.delivery_lag_days})"
        cutoff_filter = cutoffs.has_seen(run_date_expr)
        orders_df = get_reported_orders(
            extract_table_rows(staged_df, "order_feed"), pay_days, rules
        ).where(cutoff_filter)

        finalized_scans_df = self._parcels.look_up(orders_df, before=batch_id)
        filtered_scans_df = prefilter(recent_scans_df, orders_df, "express_id")
        scan_dfs = [
            finalized_scans_df.selectExpr(*PARCEL, "first_scan", "0L AS arrival_time"),
            filtered_scans_df.selectExpr(
                *PARCEL, f"{scan_time(rules.zone)} AS first_scan", "arrival_time"
            ),
        ]
        pay_days_expr = f"sequence({literal(pay_days.first)}, {literal(pay_days.last)})"
        parcels_df = (
            union_by_name(scan_dfs)
            .selectExpr("*", f"explode({pay_days_expr}) AS pay_day")
            .where(
                f"{cutoff_filter} AND {to_local_date('first_scan', rules.zone)} < {run_date_expr}"
            )
            .groupBy(*PARCEL, "pay_day")
            .agg(*named(first_scan="min(first_scan)"))
        )
        tracked_orders_df = join_parcels(
            with_carrier(orders_df, rules), parcels_df, self._carriers, "pay_day"
        )
        stats_df = compute_delivery_stats(
            tracked_orders_df,
            extract_table_rows(staged_df, "refund_feed"),
            pay_days,
            rules,
            cutoff_filter,
        )
        return assemble_report(
            to_delivery_metrics(stats_df, rules), self._layout, rules
        )
