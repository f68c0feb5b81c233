"""Exact ranks and medians within groups too large for one task to sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopgauge.functions.sql import named, value_if


def with_rows_before(
    histogram: DataFrame, group_keys: Sequence[str], value: str, band_width: float
) -> DataFrame:
    """Add `rows_before`, the count of rows in the group with a smaller value, and `group_rows`.

    `histogram` has one row per group and value, with its frequency in `value_rows`. Values are
    bucketed into bands that are sorted independently; only band totals are combined per group.
    """
    group_keys_sql = ", ".join(group_keys)
    banded = histogram.selectExpr(
        "*",
        f"struct({group_keys_sql}, floor({value} / {band_width}) AS position) AS band",
    )
    partition_by = f"PARTITION BY {', '.join(f'band.{name}' for name in group_keys)}"
    bands = (
        banded.groupBy("band")
        .agg(*named(band_rows="sum(value_rows)"))
        .selectExpr(
            "band",
            f"sum(band_rows) OVER ({partition_by} ORDER BY band.position) - band_rows AS band_start",
            f"sum(band_rows) OVER ({partition_by}) AS group_rows",
        )
    )
    offset_in_band = (
        f"sum(value_rows) OVER (PARTITION BY band ORDER BY {value}) - value_rows"
    )
    return banded.join(bands, "band").selectExpr(
        *histogram.columns,
        f"band_start + {offset_in_band} AS rows_before",
        "group_rows",
    )


def median_expr(value: str) -> str:
    """Build an aggregate expression for the exact median over the output of `with_rows_before`."""

    def value_at(position: str) -> str:
        contains_position = (
            f"{position} >= rows_before AND {position} < rows_before + value_rows"
        )
        return f"max({value_if(contains_position, value)})"

    return (
        f"(({value_at('(group_rows - 1) DIV 2')} + {value_at('group_rows DIV 2')}) / 2)"
    )
