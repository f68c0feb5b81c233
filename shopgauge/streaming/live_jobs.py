"""Registry of streaming jobs by name, with each job's input streams and static lookup tables."""

from collections.abc import Callable

from shopgauge.rules import Rules
from shopgauge.sources.tables import Tables
from shopgauge.streaming import figures, scans
from shopgauge.streaming.current_orders import CurrentOrdersTable
from shopgauge.streaming.delivery_close import DeliveryReportFinalizer
from shopgauge.streaming.early_refunds import live_early_refunds
from shopgauge.streaming.jobs import StreamJob
from shopgauge.streaming.pickup_alerts import PickupAlerts

# Each factory takes the input streams, the lookup tables, the job's folder and the business rules.
LIVE_JOBS: dict[str, Callable[[Tables, Tables, str, Rules], StreamJob]] = {
    "review-counts": lambda feeds, lookups, folder, rules: figures.live_review_counts(
        feeds.item_reviews, folder
    ),
    "segment-ratings": lambda feeds, lookups, folder, rules: figures.live_segment_ratings(
        feeds.order_reviews, lookups.shops, folder
    ),
    "refund-payouts": lambda feeds, lookups, folder, rules: figures.live_refund_payouts(
        feeds.refunds, lookups.exemptions, folder, rules
    ),
    "dispatch-windows": lambda feeds, lookups, folder, rules: figures.live_dispatch_windows(
        feeds.sales_orders, folder, rules
    ),
    "distinct-scans": lambda feeds, lookups, folder, rules: scans.ingest_distinct_scans(
        feeds.tracking_scans, folder
    ),
    "parcel-scans": lambda feeds, lookups, folder, rules: scans.live_parcel_scans(
        feeds.tracking_scans, folder, rules
    ),
    "early-refunds": lambda feeds, lookups, folder, rules: live_early_refunds(
        feeds.sales_orders, feeds.refunds, folder, rules
    ),
    "current-orders": lambda feeds, lookups, folder, rules: CurrentOrdersTable(
        feeds.spark, folder
    ).job(feeds.order_feed),
    "pickup-alerts": lambda feeds, lookups, folder, rules: PickupAlerts(
        lookups.carriers, folder, rules
    ).job(feeds.sales_orders, feeds.tracking_scans),
    "delivery-report": lambda feeds, lookups, folder, rules: DeliveryReportFinalizer(
        lookups.carriers, folder, rules
    ).job(feeds.order_feed, feeds.scan_feed, feeds.refund_feed),
}
