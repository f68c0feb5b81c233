"""Load externally computed metrics from result files into the report tables."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shopgauge.frames import create_literal_df
from shopgauge.functions.sql import literal
from shopgauge.layouts import ReportField, ReportLayout
from shopgauge.operators.metrics import VALUE_TYPE
from shopgauge.plans.reports import assemble_report
from shopgauge.rules import STANDARD, Rules
from shopgauge.session import map_concurrently, materialize, new_checkpoint_path
from shopgauge.sinks.logs import log_unexpected_keys
from shopgauge.sinks.reports import ReportStore
from shopgauge.sources.result_files import NULL_TEXT, read_results

logger = logging.getLogger(__name__)


def _results_to_metrics(results: DataFrame, fields: Sequence[ReportField]) -> DataFrame:
    """Parse each result value and map it to its metric; `metric` is null for unexpected keys."""
    values_per_key = Counter(field.cell.key for field in fields)
    metric_lookup = create_literal_df(
        results.sparkSession,
        "metric_key, position, width, metric, dimension",
        [
            (
                field.cell.key,
                field.cell.position,
                values_per_key[field.cell.key],
                *field.key,
            )
            for field in fields
        ],
    )
    parsed_value = f"try_cast(text AS {VALUE_TYPE})"
    is_valid = (
        f"values = width AND (text = '{NULL_TEXT}' OR {parsed_value} IS NOT NULL)"
    )
    error_message = (
        "concat('unreadable result for ', metric_key, ' on ', run_date, ': ', text)"
    )
    return results.join(metric_lookup, ["metric_key", "position"], "left").selectExpr(
        "run_date",
        "metric_key",
        "metric",
        "STRING(dimension) AS dimension",
        f"if(metric IS NULL OR {is_valid}, {parsed_value}, raise_error({error_message})) AS value",
    )


def load_results(
    folder: str,
    store: ReportStore,
    layouts: Sequence[ReportLayout],
    rules: Rules = STANDARD,
    aliases: Mapping[str, str] | None = None,
    log_folder: str | None = None,
) -> DataFrame:
    """Overwrite the report rows for each run date with result files and return unexpected keys.

    Duplicate keys use the last line. Missing keys are stored as 0 and `NULL` as null. An expected
    key with the wrong number of values or a non-numeric value fails the load before any write.
    Unexpected keys are also written under `log_folder`, or the shared directory by default.
    """
    fields = [field for layout in layouts for field in layout.fields]
    metrics = materialize(
        _results_to_metrics(read_results(store.spark, folder, aliases), fields)
    )
    map_concurrently(
        store.spark,
        lambda layout: store.replace_days(
            layout, assemble_report(metrics, layout, rules)
        ),
        layouts,
    )
    unexpected_keys = metrics.where("metric IS NULL").select("metric_key").distinct()
    log_path = log_folder or new_checkpoint_path(store.spark, "logs")
    log_unexpected_keys(unexpected_keys, f"{log_path}/unexpected_keys", logger.warning)
    return unexpected_keys


def read_values_by_file_key(store: ReportStore, layout: ReportLayout) -> DataFrame:
    """Unpivot a stored report to result file form: `stat_date`, `metric_key`, `position`, `value`."""
    stack_args = ", ".join(
        f"{literal(field.cell.key)}, {field.cell.position}, DOUBLE({field.name})"
        for field in layout.fields
    )
    return store.read(layout).selectExpr(
        "stat_date",
        f"stack({len(layout.fields)}, {stack_args}) AS (metric_key, position, value)",
    )
