"""Pivot metrics into wide report rows, and unpivot stored reports back to long format."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shopgauge.frames import repartition_across_cores, union_by_name
from shopgauge.functions.ratings import SEGMENT_LABELS, UNKNOWN_SEGMENT, segment_label
from shopgauge.functions.sql import literal, named, is_in, value_if
from shopgauge.functions.times import day_id
from shopgauge.layouts import ReportLayout
from shopgauge.operators import ratings, reviews
from shopgauge.operators.metrics import KEY_STRING_EXPR, compare_keys, format_key
from shopgauge.plans.metrics import compute_run_metrics
from shopgauge.rules import STANDARD, Rules
from shopgauge.session import map_concurrently
from shopgauge.sinks.reports import ReportStore
from shopgauge.sources.tables import Tables


def assemble_report(
    metrics: DataFrame, layout: ReportLayout, rules: Rules = STANDARD
) -> DataFrame:
    """Pivot `metrics` into one report row per run date.

    Missing category or segment metrics default to 0; explicit nulls are preserved.
    """
    keys = {field: format_key(field.key) for field in layout.fields}
    entry_expr = value_if(
        is_in(KEY_STRING_EXPR, keys.values()), f"struct({KEY_STRING_EXPR}, value)"
    )
    dated_metrics = metrics.selectExpr(
        "*", f"date_sub(run_date, {layout.lag_days}) AS stat_date"
    )
    value_exprs = (
        f"CAST(if(map_contains_key(found, {literal(key)}), found[{literal(key)}], 0) "
        f"AS {field.type}) AS {field.name}"
        for field, key in keys.items()
    )
    return (
        repartition_across_cores(dated_metrics, "stat_date")
        .groupBy("stat_date")
        .agg(*named(found=f"map_from_entries(collect_list({entry_expr}))"))
        .selectExpr(
            f"{day_id('stat_date', rules.zone)} AS id", "stat_date", *value_exprs
        )
    )


def build_report_rows(
    tables: Tables,
    layout: ReportLayout,
    run_dates: Sequence[date],
    rules: Rules = STANDARD,
) -> DataFrame:
    """Build one report row for each of `run_dates` from the source tables."""
    return assemble_report(
        compute_run_metrics(tables, run_dates, [layout], rules), layout, rules
    )


def unexpected_keys(metrics: DataFrame, layouts: Sequence[ReportLayout]) -> DataFrame:
    """Return each distinct `metric_key` in `metrics` that maps to no report column."""
    expected = [format_key(field.key) for layout in layouts for field in layout.fields]
    keys = metrics.selectExpr(f"{KEY_STRING_EXPR} AS metric_key")
    return keys.where(f"NOT {is_in('metric_key', expected)}").distinct()


def read_stored_values(
    store: ReportStore, layouts: Sequence[ReportLayout]
) -> DataFrame:
    """Read stored reports in long format, with each value's 1-based column `position`."""

    def unpivot_report(layout: ReportLayout) -> DataFrame:
        map_args = ", ".join(
            f"'{field.name}', DOUBLE({field.name})" for field in layout.fields
        )
        return (
            store.read(layout)
            .selectExpr(
                "id",
                "stat_date",
                f"posexplode(map({map_args})) AS (offset, metric, value)",
            )
            .selectExpr(
                f"'{layout.name}' AS report",
                "id",
                "stat_date",
                "offset + 1 AS position",
                "metric",
                "value",
            )
        )

    return union_by_name(map_concurrently(store.spark, unpivot_report, layouts))


def find_layout_mismatches(tables: Tables, rules: Rules = STANDARD) -> DataFrame:
    """For each day with reviews, flag categories and segments as `unexpected` (no column in
    the review report) or `missing` (no data, so the report fills them with zeros)."""
    item_reviews = tables.item_reviews
    order_reviews = tables.order_reviews
    categories = reviews.count_reviews_by_category(
        item_reviews, tables.goods, tables.categories
    )
    segments = ratings.segment_ratings(order_reviews, tables.shops)
    label = segment_label("mayjor")
    actual = union_by_name(
        [
            categories.selectExpr("dt", "'category' AS kind", "catalog1 AS dimension"),
            segments.selectExpr("dt", "'segment' AS kind", f"{label} AS dimension"),
        ]
    )
    report_dimensions = [
        ("category", name) for name in rules.report_categories.values()
    ] + [
        ("segment", SEGMENT_LABELS.get(code, UNKNOWN_SEGMENT))
        for code in rules.report_segments.values()
    ]
    stack_args = ", ".join(
        f"{literal(kind)}, {literal(name)}" for kind, name in report_dimensions
    )
    expected = reviews.review_counts(item_reviews, order_reviews).selectExpr(
        "dt", f"stack({len(report_dimensions)}, {stack_args}) AS (kind, dimension)"
    )
    return compare_keys(actual, expected, ["dt", "kind", "dimension"])
