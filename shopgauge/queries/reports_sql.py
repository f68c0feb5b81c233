"""DuckDB SQL equivalents of the queries in `queries.reports`."""

from shopgauge.queries import refunds_sql, reviews_sql, shipping_sql
from shopgauge.rules import REPORT_CATEGORIES, REPORT_SEGMENTS

RUN_DATE_QUERY = "SELECT DATE '2015-01-28'"

_DAILY_METRICS_CTES = f"""
    counts AS MATERIALIZED ({reviews_sql.REVIEW_COUNTS_DAILY}),
    by_category AS MATERIALIZED ({reviews_sql.CATEGORY_REVIEWS_DAILY}),
    ratings AS MATERIALIZED ({reviews_sql.SEGMENT_RATINGS_DAILY}),
    requested(day) AS MATERIALIZED ({refunds_sql.REFUNDS_REQUESTED_DAILY}),
    completed(day) AS MATERIALIZED ({refunds_sql.REFUNDS_COMPLETED_DAILY}),
    refunded(day) AS MATERIALIZED ({refunds_sql.cohort_refunds_sql("yesterdays")}),
    sold(day) AS MATERIALIZED ({refunds_sql.cohort_sales_sql("yesterdays")}),
    shipped AS MATERIALIZED (
        FROM ({shipping_sql.SHIPPING_SLA_DAILY}) JOIN ({shipping_sql.SHIPPING_LATENCY_DAILY})
        USING (pay_day))
"""

_RATINGS = ("fast", "accord", "quality", "attitude", "overall")
_REVIEW_COUNTS = {
    metric: f"coalesce((SELECT {metric} FROM counts WHERE dt = stat_date), 0)"
    for metric in (
        "reviews_rated",
        "reviews_total",
        "order_reviews_total",
        "reviews_positive",
    )
}
_CATEGORY_COUNTS = {
    f"{metric}_{suffix}": f"""coalesce(
        (SELECT {metric} FROM by_category WHERE dt = stat_date AND catalog1 = '{category}'), 0)"""
    for metric in ("reviews", "positive")
    for suffix, category in REPORT_CATEGORIES.items()
}
_SEGMENT_RATINGS = {
    f"{prefix}_{rating}": f"""(SELECT if(count(*) = 0, 0, max({rating})) FROM ratings
        WHERE dt = stat_date AND mayjor = {code})"""
    for prefix, code in REPORT_SEGMENTS.items()
    for rating in _RATINGS
}
_SITE_RATINGS = {
    f"site_{rating}": f"(SELECT {rating} FROM ratings WHERE dt = stat_date AND segment = '全站')"
    for rating in _RATINGS
}

_REFUND_COLUMNS = """
    requested_units_fault requested_units_nofault completed_units_fault completed_units_nofault
    requested_money_fault requested_money_nofault completed_money_fault completed_money_nofault
    units_90d_fault units_90d_nofault units_90d_sold
    money_90d_fault money_90d_nofault money_90d_sold
    requested_units_shipping requested_units_description requested_units_quality
    completed_units_shipping completed_units_description completed_units_quality
    requested_money_shipping requested_money_description requested_money_quality
    completed_money_shipping completed_money_description completed_money_quality
    units_90d_shipping units_90d_description units_90d_quality
    money_90d_shipping money_90d_description money_90d_quality
""".split()


def _refund_column_sql(column: str) -> str:
    first, second, refund_class = column.split("_")
    if refund_class == "sold":
        return f"(SELECT {first} FROM sold WHERE day = stat_date)"
    cte, measure = ("refunded", first) if second == "90d" else (first, second)
    return f"(SELECT {measure} FROM {cte} WHERE day = stat_date AND refund_class = '{refund_class}')"


_DELIVERY_COLUMNS = """
    all_orders send_intime_orders express_intime_orders
    send_time_avg express_time_avg non_express_num bad_express_num
""".split()


def _delivery_column_sql(column: str) -> str:
    subquery = f"(SELECT {column} FROM shipped WHERE pay_day = stat_date)"
    return subquery if column.endswith("_avg") else f"coalesce({subquery}, 0)"


# Report name -> (reporting lag in days, metric column expressions in output order).
_REPORTS = {
    "review": (1, _REVIEW_COUNTS | _CATEGORY_COUNTS | _SEGMENT_RATINGS | _SITE_RATINGS),
    "refund": (1, {name: _refund_column_sql(name) for name in _REFUND_COLUMNS}),
    "delivery": (4, {name: _delivery_column_sql(name) for name in _DELIVERY_COLUMNS}),
}


def build_report_sql(report: str, run_dates_sql: str) -> str:
    """Build the SQL for a wide-format report, given a single-column query of run dates."""
    lag_days, columns = _REPORTS[report]
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"""
        WITH runs(run_date) AS ({run_dates_sql}),
        yesterdays AS (SELECT run_date - 1 AS stat_date FROM runs), {_DAILY_METRICS_CTES}
        SELECT epoch(stat_date)::BIGINT AS id, stat_date, {select_list}
        FROM (SELECT run_date - {lag_days} AS stat_date FROM runs)
    """


def build_report_values_sql(run_dates_sql: str) -> str:
    """Build the SQL that unpivots all reports into one row per metric value."""

    def build_unpivot_sql(report: str) -> str:
        _, columns = _REPORTS[report]
        structs = ", ".join(
            f"{{'position': {position}, 'metric': '{name}', 'value': {name}::DOUBLE}}"
            for position, name in enumerate(columns, start=1)
        )
        return f"""SELECT '{report}' AS report, id, stat_date, unnest([{structs}], recursive := true)
            FROM ({build_report_sql(report, run_dates_sql)})"""

    return " UNION ALL ".join(map(build_unpivot_sql, _REPORTS))


REVIEW_REPORT = build_report_sql("review", RUN_DATE_QUERY)
REFUND_REPORT = build_report_sql("refund", RUN_DATE_QUERY)
DELIVERY_REPORT = build_report_sql("delivery", RUN_DATE_QUERY)
PUBLISHED_VALUES = build_report_values_sql(RUN_DATE_QUERY)
LATEST_PUBLISHED_VALUES = build_report_values_sql(
    "SELECT coalesce(max(dt) + 1, timezone('UTC', now())::DATE) FROM sales_orders"
)
BACKFILLED_VALUES = build_report_values_sql(
    f"SELECT stat_date + 1 FROM {refunds_sql.ORDER_DAYS}"
)

SCREEN_REPORT_HISTORY = f"""
    WITH stored AS MATERIALIZED ({BACKFILLED_VALUES}),
    pasts AS (
        SELECT now.report, now.stat_date, now.metric, now.value, past.value AS earlier,
               median(earlier) OVER (PARTITION BY now.report, now.stat_date, now.metric) AS baseline
        FROM stored now LEFT JOIN stored past
            ON past.report = now.report AND past.metric = now.metric
            AND past.stat_date BETWEEN now.stat_date - 28 AND now.stat_date - 1)
    SELECT report, stat_date, metric, value, count(earlier)::INT AS history_days, baseline,
           CASE WHEN count(earlier) < 7 THEN 'unjudged'
                WHEN value IS NULL THEN 'missing'
                WHEN value = 0 AND NOT bool_or(earlier = 0) THEN 'zero'
                WHEN abs(value - baseline) <= 0.000001 + 5 * median(abs(earlier - baseline))
                    THEN 'ok'
                ELSE if(value > baseline, 'high', 'low') END AS finding
    FROM pasts GROUP BY report, stat_date, metric, value, baseline
"""

RUN_METRICS = f"""
    SELECT ({RUN_DATE_QUERY}) AS run_date, metric, dimension, value::DOUBLE AS value FROM (
        SELECT metric, NULL AS dimension, value FROM ({PUBLISHED_VALUES})
        WHERE metric NOT IN {tuple(_CATEGORY_COUNTS | _SEGMENT_RATINGS)}
        UNION ALL
        SELECT 'category_' || name, catalog1, value
        FROM ({reviews_sql.CATEGORY_REVIEWS_DAILY}) UNPIVOT (value FOR name IN (reviews, positive))
        WHERE dt = '2015-01-27' AND value > 0
        UNION ALL
        SELECT 'segment_' || name, mayjor::VARCHAR, value
        FROM ({reviews_sql.SEGMENT_RATINGS_DAILY})
            UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(_RATINGS)}))
        WHERE dt = '2015-01-27' AND segment <> '全站')
"""

DAILY_METRIC_LOG = f"""
    SELECT run_date, 1::BIGINT AS run_seq, metric, dimension, value FROM ({RUN_METRICS})
"""

SERVICE_DASHBOARD_RATES = f"""
    WITH yesterdays AS {refunds_sql.ORDER_DAYS}, {_DAILY_METRICS_CTES}
    SELECT stat_date, reviews_positive / nullif(reviews_total, 0) AS positive_rate,
           overall AS site_rating,
           coalesce(refunded.units, 0) / nullif(sold.units, 0) AS fault_units_rate,
           coalesce(refunded.money, 0)::DOUBLE / nullif(sold.money, 0) AS fault_money_rate,
           send_intime_orders / nullif(all_orders, 0) AS send_intime_rate,
           express_intime_orders / nullif(all_orders, 0) AS express_intime_rate
    FROM yesterdays
    LEFT JOIN counts ON counts.dt = stat_date
    LEFT JOIN ratings ON ratings.dt = stat_date AND segment = '全站'
    LEFT JOIN refunded ON refunded.day = stat_date AND refund_class = 'fault'
    LEFT JOIN sold ON sold.day = stat_date
    LEFT JOIN shipped ON pay_day = stat_date
"""

SHOP_SERVICE_SCORECARD = f"""
    SELECT shop_id, coalesce(orders, 0) AS orders, coalesce(intime_orders, 0) AS intime_orders,
           coalesce(fault_orders, 0) AS fault_orders, coalesce(reviews, 0) AS reviews, overall
    FROM (SELECT shop_id, count(DISTINCT order_id) AS orders,
                 count(DISTINCT order_id) FILTER (send_time - pay_time BETWEEN 1 AND 259200)
                     AS intime_orders,
                 count(DISTINCT order_id)
                     FILTER (order_id IN (SELECT order_id FROM {refunds_sql.FAULT_PAYOUTS}))
                     AS fault_orders
          FROM sales_orders
          WHERE order_id IS NOT NULL AND shop_id IS NOT NULL AND order_type = 1000 AND pay_time > 0
          GROUP BY shop_id)
    FULL JOIN ({reviews_sql.SHOP_RATINGS}) USING (shop_id)
"""
