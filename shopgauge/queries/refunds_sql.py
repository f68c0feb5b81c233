"""DuckDB SQL equivalents of the queries in `queries.refunds`."""

# Seller-fault refund reason codes, grouped by cause.
REASON_CODES_BY_CAUSE = {
    "shipping": "1, 3, 22, 24, 42, 46",
    "description": "47",
    "quality": "25, 43, 48, 49",
}
FAULT_CODES = ", ".join(REASON_CODES_BY_CAUSE.values())

VALID_EXEMPTIONS = "(SELECT refund_id FROM exemptions WHERE type = 1 AND is_valid = 1)"
IS_EXEMPT = f"EXISTS (FROM {VALID_EXEMPTIONS} WHERE refund_id = rid)"
IS_SELLER_FAULT = (
    f"(select_reason_id < 200 AND select_reason_id % 100 IN ({FAULT_CODES}))"
)
SETTLED_AMOUNT = (
    "CASE refund_price_deal WHEN 0 THEN refund_price_apply ELSE refund_price_deal END"
)


def utc_day(epoch_seconds: str) -> str:
    return f"make_timestamp({epoch_seconds} * 1000000)::DATE"


def refund_cause_sql(code_expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN {code_expr} IN ({codes}) THEN '{cause}'"
        for cause, codes in REASON_CODES_BY_CAUSE.items()
    )
    return f"if(select_reason_id < 200, CASE {when_clauses} END, NULL)"


def classified_refunds_sql(code_expr: str = "select_reason_id % 100") -> str:
    """Build a subquery with one row per refund and reported class.

    Exempt refunds appear once per valid exemption row.
    """
    return f"""(
        SELECT *, unnest([{refund_cause_sql(code_expr)}, 'fault']) AS refund_class FROM refunds
        WHERE {refund_cause_sql(code_expr)} IS NOT NULL AND NOT {IS_EXEMPT}
        UNION ALL
        SELECT refunds.*, 'nofault' FROM refunds JOIN {VALID_EXEMPTIONS} ON refund_id = rid
        UNION ALL
        SELECT *, 'nofault' FROM refunds WHERE NOT {IS_SELLER_FAULT} AND NOT {IS_EXEMPT}
    )"""


_UNNEST_CLASSES = (
    "unnest(['fault', 'shipping', 'description', 'quality', 'nofault']) AS refund_class"
)
_LINE_UNITS = "(SELECT sum(amount) FROM order_lines l WHERE l.mid = r.mid)"


def _daily_class_totals_sql(
    date_alias: str, date_expr: str, predicate: str, money_expr: str
) -> str:
    return f"""
        SELECT {date_alias}, refund_class, sum(units)::BIGINT AS units, sum(money)::DECIMAL(28,2) AS money
        FROM (SELECT DISTINCT {date_expr} AS {date_alias}, {_UNNEST_CLASSES} FROM refunds WHERE {predicate})
        LEFT JOIN (
            SELECT {date_expr} AS {date_alias}, refund_class, {_LINE_UNITS} AS units, {money_expr} AS money
            FROM {classified_refunds_sql()} r WHERE {predicate}) USING ({date_alias}, refund_class)
        GROUP BY ALL
    """


REFUNDS_REQUESTED_DAILY = _daily_class_totals_sql(
    "dt", "dt", "dt IS NOT NULL", "refund_price_apply"
)

REFUNDS_COMPLETED_DAILY = _daily_class_totals_sql(
    "finish_day",
    utc_day("finish_time"),
    "refund_status = 41 AND finish_time > 0",
    SETTLED_AMOUNT,
)

REFUND_DETAILS = f"""
    SELECT rid, mid, order_id, dt, refund_status, {refund_cause_sql("select_reason_id % 100")} AS cause,
           (SELECT count(*) FROM {VALID_EXEMPTIONS} WHERE refund_id = rid) AS exemption_rows,
           CASE WHEN {IS_EXEMPT} THEN 'nofault' WHEN {IS_SELLER_FAULT} THEN 'fault'
                WHEN select_reason_id IS NOT NULL THEN 'nofault' END AS refund_class,
           {_LINE_UNITS}::BIGINT AS units, {SETTLED_AMOUNT} AS settled
    FROM refunds r
"""

ORDER_DAYS = "(SELECT DISTINCT dt AS stat_date FROM sales_orders WHERE dt IS NOT NULL)"


def _cohorts_sql(dates_relation: str) -> str:
    return f"""(
        SELECT stat_date, order_id, total_price FROM {dates_relation} JOIN sales_orders
        ON dt BETWEEN stat_date - 99 AND stat_date
           AND {utc_day("pay_time")} BETWEEN stat_date - 89 AND stat_date
    )"""


def cohort_refunds_sql(dates_relation: str) -> str:
    """Build SQL for the rolling 90-day refund totals of each `stat_date` in `dates_relation`."""
    return f"""
        WITH paid_back AS (
            SELECT stat_date, refund_class, mid, {SETTLED_AMOUNT} AS money
            FROM {_cohorts_sql(dates_relation)} JOIN {classified_refunds_sql("select_reason_id")} USING (order_id)
            WHERE refund_status = 41 AND dt BETWEEN stat_date - 89 AND stat_date)
        SELECT * FROM (SELECT stat_date, {_UNNEST_CLASSES} FROM {dates_relation})
        LEFT JOIN (
            SELECT stat_date, refund_class, sum(amount)::BIGINT AS units
            FROM paid_back JOIN order_lines USING (mid)
            WHERE dt BETWEEN stat_date - 99 AND stat_date
            GROUP BY ALL) USING (stat_date, refund_class)
        LEFT JOIN (
            SELECT stat_date, refund_class, sum(money)::DECIMAL(28,2) AS money
            FROM paid_back GROUP BY ALL) USING (stat_date, refund_class)
    """


def cohort_sales_sql(dates_relation: str) -> str:
    """Build SQL for the rolling 90-day sales totals of each `stat_date` in `dates_relation`."""
    return f"""
        SELECT stat_date, coalesce(order_rows, 0) AS order_rows, units, money FROM {dates_relation}
        LEFT JOIN (
            SELECT stat_date, count(*) AS order_rows, sum(total_price)::DECIMAL(28,2) AS money
            FROM {_cohorts_sql(dates_relation)} GROUP BY ALL) USING (stat_date)
        LEFT JOIN (
            SELECT stat_date, sum(amount)::BIGINT AS units
            FROM {_cohorts_sql(dates_relation)} JOIN order_lines USING (order_id)
            WHERE dt BETWEEN stat_date - 99 AND stat_date GROUP BY ALL) USING (stat_date)
    """


REFUNDS_ROLLING_90D = cohort_refunds_sql(ORDER_DAYS)
SALES_ROLLING_90D = cohort_sales_sql(ORDER_DAYS)

REPORTED_COHORT = f"""(
    SELECT * FROM sales_orders WHERE dt BETWEEN '2014-10-20' AND '2015-01-27'
    AND {utc_day("pay_time")} BETWEEN '2014-10-30' AND '2015-01-27'
)"""
RECENT_PAYOUT = "refund_status = 41 AND r.dt BETWEEN '2014-10-30' AND '2015-01-27'"

SHOP_REFUND_RATES_90D = f"""
    SELECT *, refunded::DOUBLE / nullif(sold, 0) AS refund_rate,
           fault_refunded::DOUBLE / nullif(sold, 0) AS fault_rate
    FROM (
        SELECT shop_id, coalesce(sum(total_price), 0)::DECIMAL(28,2) AS sold,
               coalesce(sum(settled), 0)::DECIMAL(28,2) AS refunded,
               coalesce(sum(settled) FILTER (at_fault), 0)::DECIMAL(28,2) AS fault_refunded
        FROM (SELECT shop_id, total_price FROM {REPORTED_COHORT}
              UNION ALL BY NAME
              SELECT shop_id, {SETTLED_AMOUNT} AS settled,
                     select_reason_id IN ({FAULT_CODES}) AND NOT {IS_EXEMPT} AS at_fault
              FROM {REPORTED_COHORT} JOIN refunds r USING (order_id) WHERE {RECENT_PAYOUT})
        GROUP BY shop_id)
"""

FAULT_PAYOUTS = (
    f"(FROM refunds WHERE refund_status = 41 AND {IS_SELLER_FAULT} AND NOT {IS_EXEMPT})"
)

CATEGORY_REFUND_RATES = f"""
    SELECT *, fault_units / nullif(units, 0) AS fault_rate FROM (
        SELECT date_trunc('month', dt)::DATE AS month, catalog1,
               coalesce(sum(amount), 0)::BIGINT AS units,
               coalesce(sum(amount) FILTER (
                   mid IN (SELECT mid FROM refunds WHERE refund_status = 41)), 0)::BIGINT
                   AS refunded_units,
               coalesce(sum(amount) FILTER (mid IN (SELECT mid FROM {FAULT_PAYOUTS})), 0)::BIGINT
                   AS fault_units
        FROM order_lines LEFT JOIN (
            SELECT DISTINCT goods_id, catalog1
            FROM goods LEFT JOIN categories ON sort_id = goods_catalog) USING (goods_id)
        WHERE dt IS NOT NULL GROUP BY 1, 2)
"""

REFUND_REASON_BREAKDOWN = f"""
    SELECT date_trunc('month', dt)::DATE AS month, select_reason_id, count(*) AS requests,
           count(*) FILTER (is_exempt) AS exempt, count(*) FILTER (paid) AS succeeded,
           count(*) FILTER (paid AND refund_price_deal <> 0) AS arbitrated,
           (sum(refund_price_apply) FILTER (paid))::DECIMAL(28,2) AS asked,
           (sum({SETTLED_AMOUNT}) FILTER (paid))::DECIMAL(28,2) AS settled,
           avg((finish_time - apply_time) / 86400)
               FILTER (paid AND apply_time > 0 AND finish_time > apply_time) AS mean_days
    FROM (SELECT *, refund_status = 41 AS paid, {IS_EXEMPT} AS is_exempt FROM refunds)
    WHERE dt IS NOT NULL GROUP BY 1, 2
"""

REFUND_BACKLOG_DAILY = """
    SELECT stat_date, count(rid) AS open_requests,
           coalesce(sum(asked), 0)::DECIMAL(28,2) AS open_money,
           count(*) FILTER (day_end - opened > 604800) AS over_7_days
    FROM (SELECT DISTINCT dt AS stat_date, epoch(dt + 1)::BIGINT AS day_end
          FROM refunds WHERE dt IS NOT NULL)
    LEFT JOIN (
        SELECT rid, min(apply_time) FILTER (apply_time > 0) AS opened,
               max(finish_time) FILTER (finish_time > 0) AS closed, max(refund_price_apply) AS asked
        FROM refunds WHERE rid IS NOT NULL GROUP BY rid)
    ON opened < day_end AND (closed IS NULL OR closed >= day_end)
    GROUP BY stat_date
"""

REFUND_COHORT_CURVE = f"""
    WITH paid_orders AS (
        SELECT order_id, min(pay_time) AS paid FROM sales_orders
        WHERE order_id IS NOT NULL AND pay_time > 0 GROUP BY order_id),
    waits AS (
        SELECT date_trunc('week', {utc_day("paid")})::DATE AS pay_week,
               (SELECT min(finish_time) FROM refunds r WHERE r.order_id = o.order_id
                AND refund_status = 41 AND finish_time >= paid) - paid AS waited
        FROM paid_orders o)
    SELECT *, refunded_orders / orders AS refunded_share FROM (
        SELECT pay_week, weeks::INT AS weeks, count(*) AS orders,
               count(*) FILTER (waited < weeks * 604800) AS refunded_orders
        FROM (SELECT *, unnest(range(1, 14)) AS weeks FROM waits) GROUP BY 1, 2)
"""

OVER_REFUNDED_ORDERS = f"""
    SELECT order_id, count(*) AS payouts, total_price, sum(settled)::DECIMAL(28,2) AS refunded,
           (sum(settled) - total_price)::DECIMAL(28,2) AS excess
    FROM (SELECT order_id, rid, max({SETTLED_AMOUNT}) AS settled FROM refunds
          WHERE refund_status = 41 AND rid IS NOT NULL GROUP BY ALL HAVING settled IS NOT NULL)
    JOIN (SELECT order_id, max(total_price) AS total_price FROM sales_orders GROUP BY ALL)
        USING (order_id)
    GROUP BY order_id, total_price HAVING sum(settled) > total_price
"""

LOCAL_DAY_SALES = """
    SELECT zone, pay_day, epoch(timezone(zone, pay_day::TIMESTAMP))::BIGINT AS id,
           count(*) AS order_rows, sum(total_price)::DECIMAL(28,2) AS money,
           arg_min(clock, pay_time)::VARCHAR AS first_paid,
           arg_max(clock, pay_time)::VARCHAR AS last_paid
    FROM (SELECT *, timezone(zone, to_timestamp(pay_time)) AS clock, clock::DATE AS pay_day
          FROM (SELECT *, unnest(['UTC', 'Asia/Shanghai', 'America/New_York']) AS zone
                FROM sales_orders WHERE pay_time > 0))
    GROUP BY zone, pay_day
"""
