"""DuckDB reference SQL for `queries.drilldowns`."""

from shopgauge.queries import reviews_sql, shipping_sql
from shopgauge.queries.refunds_sql import (
    IS_SELLER_FAULT,
    IS_EXEMPT,
    ORDER_DAYS,
    RECENT_PAYOUT,
    REPORTED_COHORT,
    VALID_EXEMPTIONS,
    SETTLED_AMOUNT,
    refund_cause_sql,
    classified_refunds_sql,
    utc_day,
)

RATINGS_OF_DAY = "SELECT * FROM order_reviews WHERE dt = '2015-01-27'"
LINES_IN_LOOKBACK = (
    "SELECT * FROM order_lines WHERE dt BETWEEN '2014-10-20' AND '2015-01-27'"
)
ORDERS_IN_COHORT = f"SELECT * FROM {REPORTED_COHORT}"
LISTED_PRICES = "SELECT goods_id, sort_id, goods_price FROM goods"
RUN_CALENDAR = f"""
    SELECT stat_date + 1 AS run_date, stat_date, stat_date - 3 AS pay_day,
           stat_date - 9 AS delivery_filed_from, stat_date - 89 AS cohort_paid_from,
           stat_date - 99 AS cohort_filed_from
    FROM {ORDER_DAYS}
"""
REPORT_IDS = f"SELECT stat_date, epoch(stat_date)::BIGINT AS id FROM {ORDER_DAYS}"

ACTIVELY_RATED_REVIEWS = (
    "SELECT * FROM item_reviews WHERE status = 0 AND 0 NOT IN (level, quality)"
)
VISIBLE_REVIEW_COUNT = "SELECT count(*) AS reviews FROM item_reviews WHERE status = 0"
PRODUCT_LISTINGS = reviews_sql.GOODS_CATEGORY_DIMENSION
PRODUCT_TOP_CATEGORIES = f"SELECT DISTINCT goods_id, catalog1 FROM ({PRODUCT_LISTINGS})"
LISTINGS_PER_PRODUCT = f"""
    SELECT goods_id, catalog1, count(*) AS listings FROM ({PRODUCT_LISTINGS}) GROUP BY ALL
"""
REVIEWS_WITH_CATEGORIES = f"""
    SELECT * FROM item_reviews LEFT JOIN ({LISTINGS_PER_PRODUCT}) USING (goods_id)
"""
LEADING_CATEGORIES = f"""
    SELECT catalog1, count(*) AS reviews
    FROM item_reviews LEFT JOIN ({PRODUCT_LISTINGS}) USING (goods_id) WHERE status = 0
    GROUP BY catalog1 ORDER BY reviews DESC, catalog1 NULLS FIRST LIMIT 20
"""
REVIEWS_WITH_SEGMENTS = """
    SELECT * FROM order_reviews
    JOIN (SELECT shop_id, mayjor, count(*) AS shop_rows FROM shops GROUP BY ALL) USING (shop_id)
"""
GIVEN_SCORES = """
    SELECT shop_id, order_id, nullif(greatest(COLUMNS('fast|accord|quality|attitude'), 0), 0)
    FROM order_reviews
"""
SHOP_SEGMENTS = f"SELECT *, {reviews_sql.SEGMENT_LABEL} AS segment FROM shops"
SHOP_RATINGS = reviews_sql.SHOP_RATINGS

REFUND_EVENTS = f"""
    SELECT 'requested' AS period, dt AS stat_date, rid, mid, select_reason_id,
           refund_price_apply AS money
    FROM refunds WHERE dt IS NOT NULL
    UNION ALL
    SELECT 'completed', {utc_day("finish_time")}, rid, mid, select_reason_id, {SETTLED_AMOUNT}
    FROM refunds WHERE refund_status = 41 AND finish_time > 0
"""
REASON_CODES = """
    SELECT select_reason_id, select_reason_id % 100 AS code, count(*) AS requests
    FROM refunds GROUP BY ALL
"""
REFUND_CAUSES = f"""
    SELECT rid, select_reason_id, {refund_cause_sql("select_reason_id % 100")} AS cause,
           {refund_cause_sql("select_reason_id")} AS cohort_cause
    FROM refunds
"""
FAULTS_MISSED_BY_COHORTS = (
    f"SELECT * FROM refunds WHERE {IS_SELLER_FAULT} AND select_reason_id > 100"
)
REFUNDS_WITHOUT_REASON = (
    "SELECT * FROM refunds WHERE select_reason_id IS NULL AND dt IS NOT NULL"
)
REFUNDS_NOT_EXEMPT = f"SELECT * FROM refunds WHERE NOT {IS_EXEMPT}"
BLAMELESS_REFUNDS = f"""
    SELECT *, greatest((SELECT count(*) FROM {VALID_EXEMPTIONS} WHERE refund_id = rid), 1) AS times_counted
    FROM refunds WHERE {IS_EXEMPT} OR NOT {IS_SELLER_FAULT}
"""
SETTLED_REFUNDS = f"""
    SELECT rid, refund_price_apply, refund_price_deal, {SETTLED_AMOUNT} AS settled FROM refunds
"""
MONEY_PAID_BACK = f"""
    SELECT sum(refund_price_apply)::DECIMAL(28,2) AS asked, sum({SETTLED_AMOUNT})::DECIMAL(28,2) AS settled
    FROM refunds WHERE refund_status = 41
"""
REFUNDED_COHORT_ORDERS = f"""
    SELECT order_id, refund_class,
           sum((SELECT sum(amount) FROM ({LINES_IN_LOOKBACK}) l WHERE l.mid = r.mid))::BIGINT
               AS units,
           sum({SETTLED_AMOUNT}) AS money
    FROM {REPORTED_COHORT} JOIN {classified_refunds_sql("select_reason_id")} r USING (order_id)
    WHERE {RECENT_PAYOUT} AND refund_class <> 'fault' GROUP BY order_id, refund_class
"""

_PAID_ORDERS = """(
    SELECT *, send_time - pay_time AS to_send FROM sales_orders
    WHERE order_type = 1000 AND pay_time > 0
)"""

PAYMENT_TIMES = f"""
    SELECT order_id, pay_time, make_timestamp(pay_time * 1000000)::VARCHAR AS paid_at FROM {_PAID_ORDERS}
"""
DISPATCH_TIMELINESS = f"""
    SELECT order_id, pay_time, send_time, to_send BETWEEN 1 AND 259200 AS sent_in_time FROM {_PAID_ORDERS}
"""
DISPATCH_DELAYS = f"""
    SELECT order_id, shop_id, if(to_send > 0, to_send / 86400, NULL) AS days_to_send FROM {_PAID_ORDERS}
"""
SHOP_DISPATCH_DELAYS = f"""
    SELECT shop_id, avg(to_send) FILTER (to_send > 0) / 86400 AS send_time_avg
    FROM {_PAID_ORDERS} GROUP BY shop_id
"""
PAID_ORDER_COUNT = f"SELECT count(DISTINCT order_id) AS orders FROM {_PAID_ORDERS}"
DISPATCHED_ORDER_COUNTS = f"""
    SELECT count(DISTINCT order_id) FILTER (to_send > 0) AS sent_orders,
           count(DISTINCT order_id) FILTER (to_send BETWEEN 1 AND 259200) AS intime_orders
    FROM {_PAID_ORDERS}
"""
ORDER_CARRIERS = f"""
    SELECT order_id, express_company, {shipping_sql.NORMALIZED_CARRIER} AS carrier FROM sales_orders
"""
SCAN_TIMES = f"""
    SELECT *, if(express_time > '2000-01-01 00:00:00', {shipping_sql.SCAN_EPOCH_SECONDS}, NULL)
                  AS scanned_at
    FROM tracking_scans
"""
PARCEL_SCANS = f"""
    SELECT express_id, express_code, min(scanned_at) AS first_scan, max(scanned_at) AS last_scan
    FROM {shipping_sql.VALID_SCANS} GROUP BY ALL
"""
REPORTED_FIRST_SCANS = f"""
    SELECT pay_day, order_id, express_id, carrier, first_scan FROM {shipping_sql.REPORTED_ORDERS}
"""
ORDERS_DUE_TO_SHIP = f"""
    SELECT pay_day, order_id, shop_id, pay_time, send_time
    FROM (SELECT *, {utc_day("pay_time")} AS pay_day FROM {_PAID_ORDERS}) o
    WHERE {shipping_sql.IN_LOOKBACK_WINDOW} AND {shipping_sql.DUE_FOR_DISPATCH}
"""
