"""Data quality checks on the source tables that explain discrepancies in reports."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from shopgauge.days import Days
from shopgauge.frames import create_single_column_df, union_by_name
from shopgauge.functions.refunds import (
    NO_FAULT,
    REASON_COLUMN,
    REASON_BLOCK_SIZE,
    refund_class,
    seller_at_fault,
)
from shopgauge.functions.sql import literal, money_sum_or_zero, named, value_if
from shopgauge.operators.joins import prefilter
from shopgauge.operators.refunds import with_exemptions
from shopgauge.operators.shipping import paid_orders
from shopgauge.rules import STANDARD, Rules


def _coalesce_to_zero(aggregates: Mapping[str, str]) -> dict[str, str]:
    return {name: f"coalesce({aggregate}, 0)" for name, aggregate in aggregates.items()}


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(*named(copies="count(*)"))


def _count_versions_per_key(df: DataFrame, key: str) -> DataFrame:
    """Count the total rows (`key_rows`) and distinct rows (`versions`) for each key.

    Grouping by all columns spreads each key across tasks, so only duplicates are regrouped by key.
    """
    keys = df.selectExpr(key, "1 AS key_rows", "0 AS repeats")
    duplicates = _deduplicate_with_counts(df).where("copies > 1")
    return (
        union_by_name(
            [keys, duplicates.selectExpr(key, "0 AS key_rows", "copies - 1 AS repeats")]
        )
        .groupBy(key)
        .agg(*named(key_rows="sum(key_rows)", versions="sum(key_rows) - sum(repeats)"))
    )


def _count_versions_mostly_unique(df: DataFrame, key: str) -> DataFrame:
    """Like `_count_versions_per_key`, but skip the row comparison for keys that occur once."""
    key_counts = df.groupBy(key).agg(*named(key_rows="count(*)"))
    unique_keys = key_counts.where("key_rows = 1").selectExpr("*", "1 AS versions")
    # Null out the unique keys, as a filter would make Spark count all keys a second time.
    duplicate_keys = key_counts.selectExpr(f"{value_if('key_rows > 1', key)} AS {key}")
    version_counts = (
        _deduplicate_with_counts(prefilter(df, duplicate_keys, key))
        .groupBy(key)
        .agg(*named(key_rows="sum(copies)", versions="count(*)"))
    )
    return union_by_name([unique_keys, version_counts.where("key_rows > 1")])


def profile_key(df: DataFrame, key: str, mostly_unique: bool = False) -> DataFrame:
    """Return one row of exact counts: null keys, duplicates, conflicting keys and max rows per key.

    The key column is read twice. Setting `mostly_unique` keeps the rows of keys that occur once
    out of the shuffle; it is only a performance hint and does not affect the counts.
    """
    per_key = (
        _count_versions_mostly_unique(df, key)
        if mostly_unique
        else _count_versions_per_key(df, key)
    )
    aggregates = {
        "row_count": "sum(key_rows)",
        "null_key_rows": f"sum({value_if(f'{key} IS NULL', 'key_rows')})",
        "distinct_keys": f"count({key})",
        "repeated_rows": "sum(key_rows - versions)",
        "conflicting_keys": f"count({value_if('versions > 1', key)})",
        "largest_key_rows": f"max({value_if(f'{key} IS NOT NULL', 'key_rows')})",
    }
    return per_key.agg(*named(**_coalesce_to_zero(aggregates)))


def profile_join(
    source: DataFrame, foreign_key: str, target: DataFrame, key: str
) -> DataFrame:
    """Return one row counting the source rows that a join would drop, match once or fan out.

    The join is not run: both sides are counted per join key value in one shuffle.
    """
    sides = [
        source.selectExpr(f"{foreign_key} AS value", "TRUE AS refers"),
        target.where(f"{key} IS NOT NULL").selectExpr(
            f"{key} AS value", "FALSE AS refers"
        ),
    ]
    per_value = (
        union_by_name(sides)
        .groupBy("value")
        .agg(*named(referring="count_if(refers)", partners="count_if(NOT refers)"))
    )
    conditions = {
        "null_rows": "value IS NULL",
        "orphan_rows": "value IS NOT NULL AND partners = 0",
        "single_rows": "partners = 1",
        "multiplied_rows": "partners > 1",
    }
    aggregates = {
        name: f"sum({value_if(condition, 'referring')})"
        for name, condition in conditions.items()
    }
    return per_value.agg(
        *named(
            **_coalesce_to_zero(
                aggregates | {"joined_rows": "sum(referring * partners)"}
            )
        )
    )


def count_rows_per_window(
    df: DataFrame, last_day: date, windows: Sequence[int]
) -> DataFrame:
    """Count rows and days in the whole table (`window_days` 0) and each window up to `last_day`.

    Each window is scanned separately so that partition pruning applies to a table partitioned by
    `dt`. A table without that column gets only the overall row count and a null day count.
    """
    if "dt" not in df.columns:
        return df.agg(
            *named(window_days="0", row_count="count(*)", day_count="BIGINT(NULL)")
        )
    predicates = {0: "TRUE"} | {
        n: Days(last_day, last_day).trailing(n).holds("dt") for n in windows
    }
    scans = [
        df.where(predicate).selectExpr(
            f"{window_days} AS window_days", "dt", "TRUE AS stored"
        )
        for window_days, predicate in predicates.items()
    ]
    return (
        union_by_name(
            [
                *scans,
                create_single_column_df(df.sparkSession, "window_days", predicates),
            ]
        )
        .groupBy("window_days")
        .agg(*named(row_count="count(stored)", day_count="count(DISTINCT dt)"))
    )


def reconcile_refunds(
    refunds: DataFrame, exemptions: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Break down daily requested amounts by how reports classify, omit or overcount them."""
    requested_totals = (
        with_exemptions(refunds.where("dt IS NOT NULL"), exemptions)
        .groupBy("dt", REASON_COLUMN, "exemption_rows")
        .agg(*named(asked="sum(refund_price_apply)"))
    )
    conditions = {
        "fault": seller_at_fault(rules),
        "fault_above_100": f"{seller_at_fault(rules)} AND {REASON_COLUMN} >= {REASON_BLOCK_SIZE}",
        "unclassified": f"{refund_class(rules)} IS NULL",
        "nofault": f"{refund_class(rules)} = {literal(NO_FAULT)}",
    }
    return requested_totals.groupBy("dt").agg(
        *named(
            total=money_sum_or_zero("asked"),
            **{
                name: money_sum_or_zero(value_if(condition, "asked"))
                for name, condition in conditions.items()
            },
            overcounted=money_sum_or_zero("asked * (exemption_rows - 1)"),
        )
    )


def compute_lookback_coverage(
    sales_orders: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Count paid order rows filed inside and outside the shipping report's lookback, by pay day."""
    offset = "datediff(dt, pay_day)"
    earliest = -rules.days_filed_before_payment
    latest = rules.days_filed_after_payment
    covered_count = f"count_if({offset} BETWEEN {earliest} AND {latest})"
    return (
        paid_orders(sales_orders, rules=rules)
        .groupBy("pay_day")
        .agg(
            *named(
                seen_rows=covered_count,
                early_rows=f"count_if({offset} < {earliest})",
                late_rows=f"count_if({offset} > {latest})",
                undated_rows="count_if(dt IS NULL)",
                missed_share=f"(count(*) - {covered_count}) / count(*)",
                min_offset=f"min({offset})",
                max_offset=f"max({offset})",
            )
        )
    )
