"""Read the tab-separated result files that metric jobs write for the report loader.

Files are stored in `<folder>/run_date=YYYY-MM-DD/`. Each line has one or two key fields followed
by its values. Reruns append to an existing file or add a new one.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopgauge.frames import create_empty_df
from shopgauge.functions.sql import literal, named

NULL_TEXT = "NULL"

# Maps a line's field count to its number of key fields. Lines with other counts are not results.
_KEY_FIELD_COUNTS = {2: 1, 3: 2, 4: 1, 5: 1, 7: 2}

_RESULT_SCHEMA = {
    "run_date": "date",
    "metric_key": "string",
    "position": "int",
    "text": "string",
    "values": "int",
}


def read_results(
    spark: SparkSession, folder: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the latest line for each `run_date` and `metric_key`, exploded to one row per value.

    Each row has the value's 1-based `position`, its `text`, and the line's value count (`values`).
    Each file holds one day's results and is read whole to preserve line order.
    `aliases` maps alternative metric names in the first field to their canonical names.
    """
    raw_df = spark.read.text(folder, wholetext=True)
    if "run_date" not in raw_df.columns:
        if raw_df.inputFiles():
            raise FileNotFoundError(
                f"the files of {folder} are not in run_date=YYYY-MM-DD folders"
            )
        return create_empty_df(spark, _RESULT_SCHEMA)
    key_counts_sql = ", ".join(
        f"{field_count}, {key_count}"
        for field_count, key_count in _KEY_FIELD_COUNTS.items()
    )
    aliases_sql = ", ".join(
        literal(name) for pair in (aliases or {}).items() for name in pair
    )
    name_expr = f"coalesce(try_element_at(map({aliases_sql}), fields[0]), fields[0])"
    key_expr = f"concat_ws('+', {name_expr}, slice(fields, 2, key_fields - 1))"
    values_expr = "slice(fields, key_fields + 1, size(fields))"
    return (
        raw_df.selectExpr(
            "DATE(run_date) AS run_date",
            "struct(_metadata.file_modification_time, _metadata.file_name) AS file",
            r"posexplode(split(value, '\r?\n')) AS (line_number, line)",
        )
        .selectExpr("*", r"split(line, '\t') AS fields")
        .selectExpr(
            "*", f"try_element_at(map({key_counts_sql}), size(fields)) AS key_fields"
        )
        .where("key_fields IS NOT NULL")
        .groupBy("run_date", *named(metric_key=key_expr))
        .agg(*named(last=f"max_by({values_expr}, struct(file, line_number))"))
        .selectExpr("*", "posexplode(last) AS (n, text)")
        .selectExpr(
            "run_date",
            "metric_key",
            "n + 1 AS position",
            "text",
            "size(last) AS values",
        )
    )
