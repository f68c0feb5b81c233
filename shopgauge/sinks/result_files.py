"""Write metrics as tab-separated result files in the format described in `sources.result_files`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopgauge.frames import repartition_across_cores, create_literal_df
from shopgauge.functions.ratings import SEGMENT_LABELS, WHOLE_SITE, segment_label
from shopgauge.functions.sql import literal, named, is_in
from shopgauge.layouts import ReportField, ReportLayout
from shopgauge.sources.result_files import NULL_TEXT


def _format_metric_cells(
    metrics: DataFrame, fields: Sequence[ReportField]
) -> DataFrame:
    """Add each metric's `line`, `label` and `position`, and its formatted value as `text`."""
    cell_positions = create_literal_df(
        metrics.sparkSession,
        "metric, line, position, type",
        sorted(
            {
                (field.metric, field.cell.line, field.cell.position, field.type)
                for field in fields
            }
        ),
    )
    # Unknown segment codes share a label, so append the code to disambiguate them.
    segment = segment_label("BIGINT(dimension)")
    is_known = is_in("BIGINT(dimension)", SEGMENT_LABELS)
    segment_with_code = f"concat({segment}, ':', coalesce(dimension, '{NULL_TEXT}'))"
    label = rf"""CASE split_part(metric, '_', 1)
        WHEN 'site' THEN {literal(WHOLE_SITE)}
        WHEN 'segment' THEN if({is_known}, {segment}, {segment_with_code})
        WHEN 'category' THEN coalesce(translate(dimension, '\t\r\n', '   '), '{NULL_TEXT}')
    END"""
    dtypes = sorted({field.type for field in fields})
    cast_cases = " ".join(
        f"WHEN '{dtype}' THEN STRING(CAST(value AS {dtype}))" for dtype in dtypes
    )
    return metrics.join(cell_positions, "metric").selectExpr(
        "*",
        f"{label} AS label",
        f"coalesce(CASE type {cast_cases} END, '{NULL_TEXT}') AS text",
    )


def write_results(
    metrics: DataFrame, output_dir: str, layouts: Sequence[ReportLayout]
) -> None:
    """Append one file per run date, including categories and segments that the reports omit."""
    cells = _format_metric_cells(
        metrics, [field for layout in layouts for field in layout.fields]
    )
    lines = (
        repartition_across_cores(cells, "run_date")
        .groupBy("run_date", "line", "label", "dimension")
        .agg(*named(cells="array_sort(collect_list(struct(position, text)))"))
        .sortWithinPartitions("run_date", "line", "label", "dimension")
        .selectExpr("run_date", r"concat_ws('\t', line, label, cells.text)")
    )
    lines.write.mode("append").partitionBy("run_date").text(output_dir)
