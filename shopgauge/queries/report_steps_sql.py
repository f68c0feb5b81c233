"""DuckDB SQL equivalents of the queries in `queries.report_steps`."""

from shopgauge.queries import refunds_sql, reports_sql, shipping_sql
from shopgauge.queries.reviews_sql import (
    CATEGORY_REVIEWS_DAILY,
    REVIEW_COUNTS_DAILY,
    SEGMENT_RATINGS_DAILY,
)
from shopgauge.rules import REPORT_CATEGORIES, REPORT_SEGMENTS

SHIPPING_SLA = (
    f"SELECT * FROM ({shipping_sql.SHIPPING_SLA_DAILY}) WHERE pay_day = '2015-01-24'"
)
SHIPPING_LATENCY = f"""
    SELECT * FROM ({shipping_sql.SHIPPING_LATENCY_DAILY}) WHERE pay_day = '2015-01-24'
"""

METRICS_OF_RUN = reports_sql.RUN_METRICS

_COUNT_COLUMNS = ["reviews", "positive"]
_RATING_COLUMNS = ["fast", "accord", "quality", "attitude", "overall"]

REVIEW_METRIC_HISTORY = f"""
    SELECT dt + 1 AS run_date, metric, NULL AS dimension, value::DOUBLE AS value
    FROM ({REVIEW_COUNTS_DAILY}) UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE dt)))
    UNION ALL
    SELECT dt + 1, 'category_' || name, catalog1, value
    FROM ({CATEGORY_REVIEWS_DAILY}) UNPIVOT (value FOR name IN (reviews, positive)) WHERE value > 0
    UNION ALL
    SELECT dt + 1, if(segment = '全站', 'site_', 'segment_') || name, mayjor::VARCHAR, value
    FROM ({SEGMENT_RATINGS_DAILY}) UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(_RATING_COLUMNS)}))
"""

_ZERO_FILLED_KEYS = [
    *(
        [f"category_{count_col}", category]
        for count_col in _COUNT_COLUMNS
        for category in REPORT_CATEGORIES.values()
    ),
    *(
        [f"segment_{rating_col}", str(code)]
        for rating_col in _RATING_COLUMNS
        for code in REPORT_SEGMENTS.values()
    ),
]

COMPLETED_REVIEW_METRICS = f"""
    WITH computed AS MATERIALIZED ({REVIEW_METRIC_HISTORY})
    SELECT * FROM computed
    UNION ALL
    SELECT *, 0 FROM (
        SELECT run_date, expected[1], expected[2]
        FROM (SELECT dt + 1 AS run_date, unnest({_ZERO_FILLED_KEYS}) AS expected
              FROM ({REVIEW_COUNTS_DAILY}))
        EXCEPT SELECT run_date, metric, dimension FROM computed)
"""

LOGGED_METRICS = reports_sql.DAILY_METRIC_LOG
CURRENT_METRICS = (
    f"SELECT run_date, metric, dimension, value, run_seq FROM ({LOGGED_METRICS})"
)


def _keyed_by_day_sql(daily_sql: str, date_col: str) -> str:
    return f"""
        SELECT epoch({date_col})::BIGINT AS id, {date_col} AS stat_date, * EXCLUDE {date_col} FROM ({daily_sql})
    """


STORED_REVIEW_COUNTS = _keyed_by_day_sql(REVIEW_COUNTS_DAILY, "dt")
FIRST_REPORTED_COMPLIANCE = _keyed_by_day_sql(
    shipping_sql.SHIPPING_SLA_DAILY, "pay_day"
)
REFRESHED_TRACKING_GAPS = _keyed_by_day_sql(
    shipping_sql.TRACKING_GAPS_AS_OF_RUN, "pay_day"
)

REFUND_TOTALS = f"""
    SELECT epoch(stat_date)::BIGINT AS id, * FROM (
        SELECT dt AS stat_date, count(*) AS requested,
               sum(refund_price_apply)::DECIMAL(28,2) AS requested_money
        FROM refunds WHERE dt IS NOT NULL GROUP BY ALL)
    FULL JOIN (
        SELECT {refunds_sql.utc_day("finish_time")} AS stat_date, count(*) AS completed,
               sum({refunds_sql.SETTLED_AMOUNT})::DECIMAL(28,2) AS completed_money
        FROM refunds WHERE refund_status = 41 AND finish_time > 0 GROUP BY ALL) USING (stat_date)
"""
