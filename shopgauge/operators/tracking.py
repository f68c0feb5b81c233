"""Aggregate and validate carrier tracking scans, and join them to orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.shipping import (
    PLACEHOLDER_WAYBILL,
    VALID_SCAN_TIME,
    normalize_carrier,
    scan_time,
)
from shopgauge.functions.sql import literal, named, value_if
from shopgauge.operators.joins import join_summary, semi_join_summary, prefilter
from shopgauge.rules import STANDARD, Rules

# Composite parcel key: a waybill number is unique only within a carrier.
PARCEL = ("express_id", "express_code")
USABLE = "ok"
# Number of hash buckets used to detect hot waybills, which bounds the broadcast size.
WAYBILL_BUCKETS = 1 << 16


def _parse_scan_times(scans: DataFrame, rules: Rules) -> DataFrame:
    """Parse `scanned_at` for scans with a complete parcel key, using null for unparseable times.

    Callers rely on aggregates to skip nulls. Filtering them here would parse each timestamp twice.
    """
    is_valid = (
        f"express_id IS NOT NULL AND express_code IS NOT NULL AND {VALID_SCAN_TIME}"
    )
    return scans.where(is_valid).selectExpr(
        *PARCEL, f"{scan_time(rules.zone)} AS scanned_at"
    )


def parcel_scans(scans: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return `first_scan`, `last_scan` and the `valid_scans` count per parcel with a valid scan."""
    return (
        _parse_scan_times(scans, rules)
        .groupBy(*PARCEL)
        .agg(
            *named(
                first_scan="min(scanned_at)",
                last_scan="max(scanned_at)",
                valid_scans="count(scanned_at)",
            )
        )
        .where("first_scan IS NOT NULL")
    )


def with_carrier(orders: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Add `carrier`, the normalized form of the seller-entered carrier name."""
    carrier = normalize_carrier("express_company", rules.carrier_rules)
    return orders.selectExpr("*", f"{carrier} AS carrier")


def get_parcels_for_orders(
    orders: DataFrame, scans: DataFrame, carriers: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return `parcel_scans` from a long history for a few days of `orders` with a `carrier`."""
    shipments = orders.select("express_id", "carrier")
    # A null-safe join avoids an inferred null filter that would normalize each name again.
    parcel_keys = shipments.join(carriers, F.expr("carrier <=> express_company"))
    return semi_join_summary(
        parcel_scans(prefilter(scans, shipments, "express_id"), rules),
        parcel_keys,
        PARCEL,
    )


def join_parcels(
    orders: DataFrame, parcels: DataFrame, carriers: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Add `express_code` and `first_scan` (null if untracked) to orders with a `carrier` column.

    An order row is repeated for each `carriers` row that matches its carrier name and whose code
    has a scan for its waybill.
    """
    carrier_names = carriers.selectExpr("express_code", "express_company AS carrier")
    tracked_parcels = parcels.select(*PARCEL, "first_scan", *extra_join_keys).join(
        carrier_names, "express_code"
    )
    return orders.join(
        tracked_parcels, ["express_id", "carrier", *extra_join_keys], "left"
    )


def attach_first_scan(
    orders: DataFrame, scans: DataFrame, carriers: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Add `carrier`, `express_code` and `first_scan` to raw orders using raw scans."""
    return join_parcels(
        with_carrier(orders, rules), parcel_scans(scans, rules), carriers
    )


def get_official_names(carriers: DataFrame) -> DataFrame:
    """Return distinct non-null carrier names as `official_name`."""
    named_carriers = carriers.where("express_company IS NOT NULL")
    return named_carriers.selectExpr("express_company AS official_name").distinct()


def audit_carrier_spellings(
    sales_orders: DataFrame, carriers: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return each raw carrier name, its normalized form and whether it matches a known carrier."""
    spellings = sales_orders.groupBy("express_company").agg(
        *named(order_rows="count(*)")
    )
    return (
        with_carrier(spellings, rules)
        .join(get_official_names(carriers), F.expr("carrier = official_name"), "left")
        .selectExpr(
            "express_company",
            "carrier",
            "isnotnull(official_name) AS known",
            "order_rows",
        )
    )


def _collect_sorted_scan_times(scans: DataFrame, rules: Rules) -> DataFrame:
    """Collect sorted, distinct scan `times` per parcel, split by time `slot` for hot buckets.

    Scans are first counted per waybill hash bucket. If a bucket's count exceeds `deadline_seconds`,
    its parcels are split into time slots of that duration. This caps every array at
    `deadline_seconds` elements, regardless of waybill skew.
    """
    deadline_seconds = rules.deadline_seconds
    bucket_expr = f"pmod(xxhash64(express_id), {WAYBILL_BUCKETS})"
    hot_buckets = (
        scans.groupBy(*named(crowded_bucket=bucket_expr))
        .count()
        .where(f"count > {deadline_seconds}")
    )
    slot_expr = value_if(
        "crowded_bucket IS NOT NULL", f"scanned_at DIV {deadline_seconds}"
    )
    return (
        _parse_scan_times(scans, rules)
        .join(
            F.broadcast(hot_buckets), F.expr(f"crowded_bucket = {bucket_expr}"), "left"
        )
        .groupBy(*PARCEL, *named(slot=slot_expr))
        .agg(*named(times="sort_array(collect_set(scanned_at))"))
    )


def find_stalled_parcels(scans: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return parcels with a gap between consecutive scans that exceeds the shipping deadline.

    Parcels whose scan times fit in one row are checked in place and reshuffled only if stalled.
    For parcels split into slots, such a gap must cross a slot boundary, so only the first and
    last scan of each slot need to be shuffled.
    """
    deadline_seconds = rules.deadline_seconds
    scan_gaps_expr = (
        "transform(slice(times, 2, size(times)), (later, i) -> later - times[i])"
    )
    segment_columns = named(
        earliest="array_min(times)",
        latest="array_max(times)",
        scans="size(times)",
        inner_gap="array_max(waits)",
        inner_start="element_at(times, INT(array_position(waits, array_max(waits))))",
    )
    segments = (
        _collect_sorted_scan_times(
            scans.where(f"express_id != {literal(PLACEHOLDER_WAYBILL)}"), rules
        )
        .selectExpr("*", f"{value_if('slot IS NULL', scan_gaps_expr)} AS waits")
        .where(f"slot IS NOT NULL OR array_max(waits) > {deadline_seconds}")
        .select(*PARCEL, "slot", *segment_columns)
    )
    ordered_window = f"PARTITION BY {', '.join(PARCEL)} ORDER BY slot"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    gap_expr = f"coalesce(inner_gap, lead(earliest) OVER ({ordered_window}) - latest)"
    return (
        segments.selectExpr(
            "*", f"{gap_expr} AS gap", "coalesce(inner_start, latest) AS gap_start"
        )
        .selectExpr("*", f"max(gap) OVER ({unbounded_window}) AS longest")
        .where(f"longest > {deadline_seconds}")
        .groupBy(*PARCEL)
        .agg(
            *named(
                scans="sum(scans)",
                transit_seconds="max(latest) - min(earliest)",
                longest_gap="max(gap)",
                gap_start="min(if(gap = longest, gap_start, NULL))",
            )
        )
    )


def validate_scans(
    scans: DataFrame, carriers: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Add `scanned_at` and `verdict`, which is `ok` or the first failed validation check."""
    carrier_codes = carriers.selectExpr("express_code", "TRUE AS known").distinct()
    parsed_scans = scans.selectExpr("*", f"{scan_time(rules.zone)} AS scanned_at")
    return join_summary(
        parsed_scans, carrier_codes, ["express_code"], "left"
    ).selectExpr(
        *scans.columns,
        "scanned_at",
        f"""CASE
            WHEN express_id IS NULL THEN 'no_waybill'
            WHEN express_time IS NULL THEN 'no_time'
            WHEN NOT {VALID_SCAN_TIME} THEN 'too_early'
            WHEN scanned_at IS NULL THEN 'bad_time'
            WHEN known IS NULL THEN 'unknown_carrier'
            ELSE {literal(USABLE)}
        END AS verdict""",
    )
