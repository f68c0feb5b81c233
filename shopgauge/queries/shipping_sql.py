"""DuckDB SQL equivalents of the queries in `queries.shipping`."""

from functools import reduce

from shopgauge.queries.refunds_sql import utc_day
from shopgauge.rules import CARRIER_RULES

NORMALIZED_CARRIER = reduce(
    lambda expr, rule: f"regexp_replace({expr}, '{rule.pattern}', '{rule.official}', 'g')",
    CARRIER_RULES,
    "express_company",
)

# A timestamp is valid only if it round-trips through parsing and formatting unchanged.
_PARSED_SCAN_TIME = "try_strptime(express_time[:19], '%Y-%m-%d %H:%M:%S')"
SCAN_EPOCH_SECONDS = f"if({_PARSED_SCAN_TIME}::VARCHAR = express_time[:19], epoch({_PARSED_SCAN_TIME})::BIGINT, NULL)"

VALID_SCANS = f"""(
    SELECT express_id, express_code, {SCAN_EPOCH_SECONDS} AS scanned_at FROM tracking_scans
    WHERE express_time > '2000-01-01 00:00:00' AND scanned_at IS NOT NULL
      AND express_id IS NOT NULL AND express_code IS NOT NULL
)"""

CARRIER_SPELLINGS = f"""
    SELECT express_company, carrier,
           EXISTS (FROM carriers c WHERE c.express_company = carrier) AS known, order_rows
    FROM (SELECT express_company, {NORMALIZED_CARRIER} AS carrier, count(*) AS order_rows
          FROM sales_orders GROUP BY express_company)
"""

WAYBILL_FIRST_SCANS = f"""
    SELECT express_id, express_code, min(scanned_at) AS first_scan, count(*) AS valid_scans
    FROM {VALID_SCANS} GROUP BY ALL
"""

ORDER_FIRST_SCANS = f"""
    SELECT order_id, order_type, shop_id, dt, pay_time, send_time, express_id, carrier,
           express_code, first_scan
    FROM (SELECT *, {NORMALIZED_CARRIER} AS carrier FROM sales_orders)
    LEFT JOIN (SELECT express_id, express_code, first_scan, express_company AS carrier
               FROM ({WAYBILL_FIRST_SCANS}) JOIN carriers USING (express_code))
        USING (express_id, carrier)
"""

PAID_ORDERS = f"""(
    SELECT *, {utc_day("pay_time")} AS pay_day,
           send_time - pay_time AS to_send, first_scan - pay_time AS to_scan
    FROM ({ORDER_FIRST_SCANS}) WHERE order_type = 1000 AND pay_time > 0
)"""

_CANCELLATIONS = """
    FROM refunds r WHERE r.order_id = o.order_id AND refund_type = 1
    AND r.dt BETWEEN pay_day AND pay_day + 3
"""
DUE_FOR_DISPATCH = f"""(
    NOT EXISTS ({_CANCELLATIONS})
    OR EXISTS ({_CANCELLATIONS} AND (apply_time > pay_time + 259200) IS NOT FALSE)
)"""
IN_LOOKBACK_WINDOW = "dt BETWEEN pay_day - 6 AND pay_day + 3"

REPORTED_ORDERS = f"(SELECT *, {DUE_FOR_DISPATCH} AS due FROM {PAID_ORDERS} o WHERE {IN_LOOKBACK_WINDOW})"

SHIPPING_SLA_DAILY = f"""
    SELECT pay_day, count(DISTINCT order_id) FILTER (due) AS all_orders,
           count(DISTINCT order_id) FILTER (due AND to_send BETWEEN 1 AND 259200)
               AS send_intime_orders,
           count(DISTINCT order_id) FILTER (due AND to_scan BETWEEN 1 AND 259200)
               AS express_intime_orders
    FROM {REPORTED_ORDERS} GROUP BY pay_day
"""

SHIPPING_LATENCY_DAILY = f"""
    SELECT pay_day, avg(to_send / 86400) FILTER (to_send > 0) AS send_time_avg,
           avg(to_scan / 86400) FILTER (to_scan > 0) AS express_time_avg,
           count(DISTINCT order_id) FILTER (to_send > 0 AND first_scan IS NULL) AS non_express_num,
           count(DISTINCT order_id) FILTER (first_scan <= send_time) AS bad_express_num
    FROM {REPORTED_ORDERS} GROUP BY pay_day
"""

EXPLAIN_DISPATCH_RATE_CHANGE = f"""
    WITH due_orders AS MATERIALIZED (
        SELECT pay_day, min(shop_id) AS shop_id,
               (count(*) FILTER (to_send BETWEEN 1 AND 259200) > 0)::INT AS timely
        FROM {REPORTED_ORDERS} WHERE due AND order_id IS NOT NULL GROUP BY pay_day, order_id),
    site AS (SELECT pay_day, count(*) AS total, avg(timely) AS rate FROM due_orders GROUP BY ALL),
    shops AS (
        SELECT pay_day, shop_id, count(*) AS orders, count(*) / min(total) AS share,
               avg(timely) AS rate
        FROM due_orders JOIN site USING (pay_day) GROUP BY ALL),
    pairs AS (
        SELECT coalesce(a.pay_day, b.pay_day + 1) AS day, coalesce(a.shop_id, b.shop_id) AS shop_id,
               coalesce(a.orders, 0) AS orders, coalesce(b.orders, 0) AS orders_before,
               coalesce(a.rate, b.rate) AS r1, coalesce(b.rate, a.rate) AS r0,
               coalesce(a.share, 0) AS s1, coalesce(b.share, 0) AS s0
        FROM shops a FULL JOIN shops b
            ON a.pay_day = b.pay_day + 1 AND a.shop_id IS NOT DISTINCT FROM b.shop_id)
    SELECT day AS pay_day, shop_id, orders, orders_before, (r1 - r0) * (s1 + s0) / 2 AS rate_effect,
           (s1 - s0) * (r1 + r0 - later.rate - earlier.rate) / 2 AS mix_effect
    FROM pairs JOIN site later ON later.pay_day = day JOIN site earlier ON earlier.pay_day = day - 1
"""

LATE_DISPATCH_ORDERS = f"""
    SELECT pay_day, order_id, min(shop_id) AS shop_id,
           min(to_send) FILTER (to_send > 0) AS delay_seconds,
           CASE WHEN bool_or(to_send > 0) THEN 'late' WHEN bool_or(send_time > 0) THEN 'bad_time'
                ELSE 'unsent' END AS finding
    FROM {REPORTED_ORDERS} WHERE due AND order_id IS NOT NULL
    GROUP BY pay_day, order_id HAVING count(*) FILTER (to_send BETWEEN 1 AND 259200) = 0
"""

TRACKING_ANOMALY_ORDERS = f"""
    WITH paid AS {PAID_ORDERS}
    SELECT order_id, anomaly, min(shop_id) AS shop_id, min(first_scan) AS first_scan FROM (
        SELECT *, 'no_scan' AS anomaly FROM paid WHERE to_send > 0 AND first_scan IS NULL
        UNION ALL SELECT *, 'scan_before_dispatch' FROM paid WHERE first_scan <= send_time
        UNION ALL SELECT *, 'scan_before_payment' FROM paid WHERE to_scan < 0)
    WHERE order_id IS NOT NULL GROUP BY order_id, anomaly
"""

TRACKING_GAPS_AS_OF_RUN = f"""
    WITH reported AS (SELECT *, epoch(pay_day + 4)::BIGINT AS cutoff FROM {REPORTED_ORDERS})
    SELECT pay_day, count(order_id) AS sent_orders,
           count(order_id) FILTER (scan IS NULL OR scan >= cutoff) AS untracked_at_run,
           count(order_id) FILTER (scan IS NULL) AS untracked_now
    FROM (SELECT DISTINCT pay_day FROM reported)
    LEFT JOIN (SELECT pay_day, cutoff, order_id, min(first_scan) AS scan FROM reported
               WHERE to_send > 0 AND send_time < cutoff GROUP BY ALL) USING (pay_day)
    GROUP BY pay_day
"""

CARRIER_PERFORMANCE = f"""
    SELECT month, carrier, count(*) AS orders, count(*) FILTER (scans > 0) AS scanned_orders,
           count(*) FILTER (timely) AS intime_orders,
           avg(pickup) AS mean_pickup_hours, median(pickup) AS median_pickup_hours
    FROM (SELECT date_trunc('month', pay_day)::DATE AS month, carrier, order_id,
                 count(first_scan) AS scans, bool_or(to_scan BETWEEN 1 AND 259200) AS timely,
                 min((first_scan - send_time) / 3600) FILTER (first_scan > send_time) AS pickup
          FROM {PAID_ORDERS}
          WHERE order_id IS NOT NULL AND to_send > 0
            AND carrier IN (SELECT express_company FROM carriers)
          GROUP BY ALL)
    GROUP BY month, carrier
"""

STALLED_PARCELS = f"""
    SELECT express_id, express_code, count(*) AS scans,
           max(scanned_at) - min(scanned_at) AS transit_seconds, max(gap) AS longest_gap,
           first(scanned_at ORDER BY gap DESC NULLS LAST, scanned_at) AS gap_start
    FROM (SELECT *, lead(scanned_at) OVER parcel - scanned_at AS gap
          FROM (SELECT DISTINCT * FROM {VALID_SCANS} WHERE express_id <> '000000000000')
          WINDOW parcel AS (PARTITION BY express_id, express_code ORDER BY scanned_at))
    GROUP BY express_id, express_code HAVING max(gap) > 259200
"""

SHARED_WAYBILL_RINGS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.shop_id, b.shop_id AS other, express_id
        FROM (FROM sales_orders WHERE express_id NOT IN ('', '000000000000')) a
        JOIN sales_orders b USING (express_id) WHERE a.shop_id <> b.shop_id),
    reach AS (
        SELECT shop_id, shop_id AS other FROM links
        UNION
        SELECT reach.shop_id, links.other FROM reach JOIN links ON links.shop_id = reach.other)
    SELECT shop_id, min(other) AS ring_id, count(*) AS ring_size,
           (SELECT count(DISTINCT express_id) FROM links WHERE links.shop_id = reach.shop_id)
               AS shared_waybills
    FROM reach GROUP BY shop_id
"""

SCAN_VERDICT_COUNTS = f"""
    SELECT express_code, verdict, count(*) AS scans FROM (
        SELECT express_code,
               CASE WHEN express_id IS NULL THEN 'no_waybill'
                    WHEN express_time IS NULL THEN 'no_time'
                    WHEN express_time <= '2000-01-01 00:00:00' THEN 'too_early'
                    WHEN {SCAN_EPOCH_SECONDS} IS NULL THEN 'bad_time'
                    WHEN express_code IN (SELECT express_code FROM carriers) THEN 'ok'
                    ELSE 'unknown_carrier' END AS verdict
        FROM tracking_scans)
    GROUP BY ALL
"""
