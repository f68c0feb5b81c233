"""DuckDB reference SQL for `queries.audits`."""

from shopgauge.plans.audits import FOREIGN_KEYS
from shopgauge.queries.refunds_sql import IS_SELLER_FAULT, VALID_EXEMPTIONS, utc_day
from shopgauge.sources.schemas import REPORT_SOURCES


def _key_profile_sql(table: str) -> str:
    key = next(iter(REPORT_SOURCES[table]))
    distinct_rows = f"(SELECT DISTINCT * FROM {table})"
    group_by_key = f"WHERE {key} IS NOT NULL GROUP BY {key}"
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count,
               count(*) - count({key}) AS null_key_rows, count(DISTINCT {key}) AS distinct_keys,
               count(*) - (SELECT count(*) FROM {distinct_rows}) AS repeated_rows,
               (SELECT count(*) FROM (SELECT 1 FROM {distinct_rows} {group_by_key} HAVING count(*) > 1))
                   AS conflicting_keys,
               (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} {group_by_key}))
                   AS largest_key_rows
        FROM {table}
    """


def _join_profile_sql(link: str) -> str:
    referenced_key = FOREIGN_KEYS[link]
    match_count = f"SELECT count(*) FROM {referenced_key.split('.')[0]} WHERE {referenced_key} = {link}"
    return f"""
        SELECT '{link}' AS link, count(*) - count(value) AS null_rows,
               count(value) FILTER (partners = 0) AS orphan_rows,
               count(*) FILTER (partners = 1) AS single_rows,
               count(*) FILTER (partners > 1) AS multiplied_rows,
               coalesce(sum(partners), 0)::BIGINT AS joined_rows
        FROM (SELECT {link} AS value, ({match_count}) AS partners FROM {link.split(".")[0]})
    """


def _window_size_sql(table: str, window_days: int) -> str:
    day_count = (
        "count(DISTINCT dt)" if "dt" in REPORT_SOURCES[table] else "NULL::BIGINT"
    )
    date_filter = (
        f"DATE '2015-01-27' - dt BETWEEN 0 AND {window_days - 1}"
        if window_days
        else "true"
    )
    return f"""
        SELECT '{table}' AS table_name, {window_days} AS window_days, count(*) AS row_count,
               {day_count} AS day_count
        FROM {table} WHERE {date_filter}
    """


SOURCE_KEY_AUDIT = " UNION ALL ".join(map(_key_profile_sql, REPORT_SOURCES))

JOIN_LOSS_AUDIT = " UNION ALL ".join(map(_join_profile_sql, FOREIGN_KEYS))

WINDOW_SIZES = " UNION ALL ".join(
    _window_size_sql(table, window_days)
    for table, schema in REPORT_SOURCES.items()
    for window_days in ((0, 1, 4, 10, 90, 100) if "dt" in schema else (0,))
)

REFUND_CLASS_RECONCILIATION = f"""
    SELECT dt, coalesce(COLUMNS(* EXCLUDE dt), 0)::DECIMAL(28,2) FROM (
        SELECT dt, sum(asked) AS total,
               sum(asked) FILTER (rulings = 0 AND {IS_SELLER_FAULT}) AS fault,
               sum(asked) FILTER (rulings = 0 AND {IS_SELLER_FAULT} AND select_reason_id > 100)
                   AS fault_above_100,
               sum(asked) FILTER (rulings = 0 AND select_reason_id IS NULL) AS unclassified,
               sum(asked) FILTER (rulings > 0 OR NOT {IS_SELLER_FAULT}) AS nofault,
               sum(asked * (rulings - 1)) FILTER (rulings > 1) AS overcounted
        FROM (SELECT *, refund_price_apply AS asked,
                     (SELECT count(*) FROM {VALID_EXEMPTIONS} WHERE refund_id = rid) AS rulings
              FROM refunds WHERE dt IS NOT NULL)
        GROUP BY dt)
"""

LOOKBACK_LOSS_AUDIT = f"""
    SELECT pay_day, count(*) FILTER (lag BETWEEN -6 AND 3) AS seen_rows,
           count(*) FILTER (lag < -6) AS early_rows, count(*) FILTER (lag > 3) AS late_rows,
           count(*) - count(lag) AS undated_rows,
           (early_rows + late_rows + undated_rows) / count(*) AS missed_share,
           min(lag)::INT AS min_offset, max(lag)::INT AS max_offset
    FROM (SELECT {utc_day("pay_time")} AS pay_day, dt - pay_day AS lag
          FROM sales_orders WHERE order_type = 1000 AND pay_time > 0)
    GROUP BY pay_day
"""
