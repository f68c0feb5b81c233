"""Detect anomalies in stored reports by comparing each metric with its recent history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import ALL_DAYS, Days
from shopgauge.functions.sql import literal, named, is_in, value_if
from shopgauge.layouts import ReportLayout
from shopgauge.plans.reports import read_stored_values
from shopgauge.session import materialize
from shopgauge.sinks.reports import ReportStore
from shopgauge.sinks.tables import KeyedTable

HISTORY_DAYS = 28
ALERT_FINDINGS = ("missing", "zero", "high", "low")

_MIN_HISTORY_DAYS = 7
# Outlier threshold in median absolute deviations (MAD) from the baseline, plus a rounding tolerance.
_SPREADS, _ROUNDING = 5, 1e-6
_ALERT_SCHEMA = {
    "metric": "string",
    "value": "double",
    "baseline": "double",
    "finding": "string",
}


def _median_expr(sorted_array: str) -> str:
    middle_values = (
        f"get({sorted_array}, (size({sorted_array}) - {offset}) DIV 2)"
        for offset in (1, 0)
    )
    return f"(({' + '.join(middle_values)}) / 2)"


def detect_anomalies(values: DataFrame) -> DataFrame:
    """Classify each value using its metric's trailing median and median absolute deviation."""
    history_window = f"""PARTITION BY report, metric ORDER BY unix_date(stat_date)
        RANGE BETWEEN {HISTORY_DAYS} PRECEDING AND 1 PRECEDING"""
    threshold = f"{literal(_ROUNDING)} + {_SPREADS} * {_median_expr('distances')}"
    return (
        values.selectExpr(
            "*", f"sort_array(collect_list(value) OVER ({history_window})) AS history"
        )
        .selectExpr("*", f"{_median_expr('history')} AS baseline")
        .selectExpr(
            "*",
            "sort_array(transform(history, day -> abs(day - baseline))) AS distances",
        )
        .selectExpr(
            "report",
            "stat_date",
            "metric",
            "value",
            "size(history) AS history_days",
            "baseline",
            f"""CASE
                WHEN size(history) < {_MIN_HISTORY_DAYS} THEN 'unjudged'
                WHEN value IS NULL THEN 'missing'
                WHEN value = 0 AND NOT array_contains(history, 0D) THEN 'zero'
                WHEN value - baseline > {threshold} THEN 'high'
                WHEN baseline - value > {threshold} THEN 'low'
                ELSE 'ok'
            END AS finding""",
        )
    )


class AlertTable:
    """Alerts stored as one row per checked report and day, so an anomaly-free rerun clears them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        alert_fields = ",".join(
            f"{name}:{data_type}" for name, data_type in _ALERT_SCHEMA.items()
        )
        schema = {
            "report": "string",
            "stat_date": "date",
            "alerts": f"array<struct<{alert_fields}>>",
        }
        self._days = KeyedTable(
            spark, path, schema, ("report", "stat_date"), monthly=True
        )

    def read(self) -> DataFrame:
        return self._days.read().selectExpr("report", "stat_date", "inline(alerts)")

    def replace_days(self, findings: DataFrame) -> None:
        alert_expr = value_if(
            is_in("finding", ALERT_FINDINGS), f"struct({', '.join(_ALERT_SCHEMA)})"
        )
        daily_alerts = findings.groupBy(*self._days.keys).agg(
            *named(alerts=f"collect_list({alert_expr})")
        )
        self._days.replace_days(daily_alerts)


def screen_reports(
    store: ReportStore,
    layouts: Sequence[ReportLayout],
    alerts: AlertTable,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Run `detect_anomalies` on reports for `days`, overwrite their alerts and return the findings."""
    values = read_stored_values(store, layouts).where(
        days.widened(HISTORY_DAYS).holds("stat_date")
    )
    findings = materialize(detect_anomalies(values).where(days.holds("stat_date")))
    alerts.replace_days(findings)
    return findings
