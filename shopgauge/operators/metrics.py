"""Metrics in long format: `run_date`, `metric`, `dimension` and `value`."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from shopgauge.frames import union_by_name
from shopgauge.functions.sql import literal, named, value_if

KEY_COLUMNS = ("run_date", "metric", "dimension")
# Stores counts and monetary amounts exactly, and means at double precision.
VALUE_TYPE = "DECIMAL(38,18)"
# Concatenates a metric and its dimension into a single string key.
KEY_STRING_EXPR = "concat_ws('+', metric, dimension)"

MetricKey = tuple[str, str | None]


def format_key(key: MetricKey) -> str:
    """Format a metric and dimension the same way as `KEY_STRING_EXPR`."""
    return "+".join(part for part in key if part is not None)


def unpivot_metrics(
    df: DataFrame, run_date: str, values: Mapping[str, str], dimension: str = "NULL"
) -> DataFrame:
    """Unpivot each row of `df` into one row per metric.

    The other arguments are SQL expressions over its columns; `values` maps each metric's name
    expression to its value expression.
    """
    pairs = ", ".join(
        f"{name}, CAST({value} AS {VALUE_TYPE})" for name, value in values.items()
    )
    return df.selectExpr(
        f"{run_date} AS run_date",
        f"CAST({dimension} AS STRING) AS dimension",
        f"stack({len(values)}, {pairs}) AS (metric, value)",
    )


def name_metrics_by_column(columns: Iterable[str], prefix: str = "") -> dict[str, str]:
    """Build the `values` mapping for `unpivot_metrics`, naming each metric after its column."""
    return {literal(prefix + column): column for column in columns}


def build_expected_metrics(
    runs: DataFrame, defaults: Mapping[MetricKey, int | None]
) -> DataFrame:
    """Build one row per `run_date` in `runs` and metric key, with that key's default value."""
    entries = ", ".join(
        f"{literal(metric)}, CAST({literal(dimension)} AS STRING), "
        f"CAST({literal(value)} AS {VALUE_TYPE})"
        for (metric, dimension), value in defaults.items()
    )
    return runs.selectExpr(
        "run_date", f"stack({len(defaults)}, {entries}) AS (metric, dimension, value)"
    )


def _union_with_found_flag(actual: DataFrame, expected: DataFrame) -> DataFrame:
    return union_by_name(
        [
            actual.selectExpr("*", "TRUE AS found"),
            expected.selectExpr("*", "FALSE AS found"),
        ]
    )


def fill_missing_metrics(metrics: DataFrame, expected: DataFrame) -> DataFrame:
    """Add the `expected` metrics whose keys are missing. Computed nulls are preserved."""
    return (
        _union_with_found_flag(metrics, expected)
        .groupBy(*KEY_COLUMNS)
        .agg(*named(value="max_by(value, found)"))
    )


def compare_keys(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys present on only one side, with `finding` set to `unexpected` or `missing`."""
    finding = value_if(
        "bool_and(found) = bool_or(found)", "if(any(found), 'unexpected', 'missing')"
    )
    return (
        _union_with_found_flag(actual, expected)
        .groupBy(*keys)
        .agg(*named(finding=finding))
        .where("finding IS NOT NULL")
    )


def get_latest_metrics(
    metric_log: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return each key's value from the latest run that logged it, even if the value is null."""
    return metric_log.groupBy(*keys).agg(
        *named(value="max_by(value, run_seq)", run_seq="max(run_seq)")
    )
