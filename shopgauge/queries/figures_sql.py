"""DuckDB SQL equivalents of the queries in `queries.figures`."""

from functools import partial

from shopgauge.queries import refunds_sql
from shopgauge.queries.reviews_sql import CATEGORY_REVIEWS_DAILY, SEGMENT_RATINGS_DAILY


def _daily_count_sql(table: str, alias: str, predicate: str) -> str:
    return f"""
        SELECT dt, count(*) FILTER ({predicate}) AS {alias}
        FROM {table} WHERE status = 0 AND dt IS NOT NULL GROUP BY dt
    """


REVIEWS_RATED = _daily_count_sql(
    "item_reviews", "reviews_rated", "level <> 0 AND quality <> 0"
)
REVIEWS_TOTAL = _daily_count_sql("item_reviews", "reviews_total", "true")
REVIEWS_POSITIVE = _daily_count_sql("item_reviews", "reviews_positive", "level >= 4")
ORDER_REVIEWS_TOTAL = _daily_count_sql(
    "order_reviews", "order_reviews_total", "fast <> 0"
)

REVIEWS_BY_CATEGORY = f"SELECT dt, catalog1, reviews FROM ({CATEGORY_REVIEWS_DAILY})"
REVIEWS_POSITIVE_BY_CATEGORY = f"""
    SELECT dt, catalog1, positive FROM ({CATEGORY_REVIEWS_DAILY}) WHERE positive > 0
"""
RATINGS_SITEWIDE = f"""
    SELECT * EXCLUDE (segment, mayjor, reviews) FROM ({SEGMENT_RATINGS_DAILY})
    WHERE segment = '全站'
"""
RATINGS_BY_SEGMENT = f"""
    SELECT * EXCLUDE reviews FROM ({SEGMENT_RATINGS_DAILY}) WHERE segment <> '全站'
"""

UNITS_90D_SOLD = f"SELECT stat_date, units FROM ({refunds_sql.SALES_ROLLING_90D})"
MONEY_90D_SOLD = f"SELECT stat_date, money FROM ({refunds_sql.SALES_ROLLING_90D})"


def _refund_series_sql(by_class: str, day: str, measure: str, refund_class: str) -> str:
    return f"SELECT {day}, {measure} FROM ({by_class}) WHERE refund_class = '{refund_class}'"


_requested_sql = partial(_refund_series_sql, refunds_sql.REFUNDS_REQUESTED_DAILY, "dt")
_completed_sql = partial(
    _refund_series_sql, refunds_sql.REFUNDS_COMPLETED_DAILY, "finish_day"
)
_rolling_sql = partial(_refund_series_sql, refunds_sql.REFUNDS_ROLLING_90D, "stat_date")

REQUESTED_UNITS_FAULT = _requested_sql("units", "fault")
REQUESTED_UNITS_SHIPPING = _requested_sql("units", "shipping")
REQUESTED_UNITS_DESCRIPTION = _requested_sql("units", "description")
REQUESTED_UNITS_QUALITY = _requested_sql("units", "quality")
REQUESTED_UNITS_NOFAULT = _requested_sql("units", "nofault")

REQUESTED_MONEY_FAULT = _requested_sql("money", "fault")
REQUESTED_MONEY_SHIPPING = _requested_sql("money", "shipping")
REQUESTED_MONEY_DESCRIPTION = _requested_sql("money", "description")
REQUESTED_MONEY_QUALITY = _requested_sql("money", "quality")
REQUESTED_MONEY_NOFAULT = _requested_sql("money", "nofault")

COMPLETED_UNITS_FAULT = _completed_sql("units", "fault")
COMPLETED_UNITS_SHIPPING = _completed_sql("units", "shipping")
COMPLETED_UNITS_DESCRIPTION = _completed_sql("units", "description")
COMPLETED_UNITS_QUALITY = _completed_sql("units", "quality")
COMPLETED_UNITS_NOFAULT = _completed_sql("units", "nofault")

COMPLETED_MONEY_FAULT = _completed_sql("money", "fault")
COMPLETED_MONEY_SHIPPING = _completed_sql("money", "shipping")
COMPLETED_MONEY_DESCRIPTION = _completed_sql("money", "description")
COMPLETED_MONEY_QUALITY = _completed_sql("money", "quality")
COMPLETED_MONEY_NOFAULT = _completed_sql("money", "nofault")

UNITS_90D_FAULT = _rolling_sql("units", "fault")
UNITS_90D_SHIPPING = _rolling_sql("units", "shipping")
UNITS_90D_DESCRIPTION = _rolling_sql("units", "description")
UNITS_90D_QUALITY = _rolling_sql("units", "quality")
UNITS_90D_NOFAULT = _rolling_sql("units", "nofault")

MONEY_90D_FAULT = _rolling_sql("money", "fault")
MONEY_90D_SHIPPING = _rolling_sql("money", "shipping")
MONEY_90D_DESCRIPTION = _rolling_sql("money", "description")
MONEY_90D_QUALITY = _rolling_sql("money", "quality")
MONEY_90D_NOFAULT = _rolling_sql("money", "nofault")
