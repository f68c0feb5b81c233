"""Helpers for building small test tables and comparing results with expected rows or SQL."""

import math
import os
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopgauge.sources.schemas import REPORT_SOURCES, SCHEMAS
from tests.edge_rows import generate_edge_rows

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_SPARK_TYPES = {"integer": "int", "varchar": "string"}


def local_session() -> SparkSession:
    """Return a local SparkSession in a DST time zone, which must not affect any result."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="warehouse-"))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Tests sum stage metrics, and above this limit Spark evicts even recently skipped stages.
        .config("spark.ui.retainedStages", "100000")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sample_tables(scale_factor: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(folder, scale_factor)


def copy_with_dirty_data(data_dir: str, folder: Path) -> str:
    """Copy the tables, adding nulls, duplicates, key conflicts and edge cases to report sources."""
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name in REPORT_SOURCES:
            columns_with_nulls = [
                pc.if_else(rng.random(len(table)) < 0.03, None, column)
                for column in table
            ]
            table = pa.table(columns_with_nulls, schema=table.schema)
            duplicates, key_rows, value_rows = (
                table.take(rng.integers(len(table), size=len(table) // 20 + 1))
                for _ in range(3)
            )
            conflicts = value_rows.set_column(0, table.field(0), key_rows.column(0))
            table = pa.concat_tables(
                [
                    table,
                    duplicates,
                    conflicts,
                    _to_arrow_table(name, generate_edge_rows(name)),
                ]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def executed_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is final once the DataFrame has been collected."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def rows_per_shuffle(df: DataFrame) -> list[int]:
    """Run the query and return the number of rows written by each shuffle, largest first."""

    def iter_shuffle_row_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_row_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(index))

    df.collect()
    return sorted(
        iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan().executedPlan()),
        reverse=True,
    )


def to_epoch_seconds(timestamp: str) -> int:
    return int(datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp())


def format_timestamp(epoch_seconds: int) -> str:
    return f"{datetime.fromtimestamp(epoch_seconds, UTC):%Y-%m-%d %H:%M:%S}"


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    def cast_value(value, dtype: str):
        if dtype == "date" and isinstance(value, str):
            return date.fromisoformat(value)
        return (
            Decimal(str(value))
            if dtype.startswith("decimal") and value is not None
            else value
        )

    schema = SCHEMAS[table_name]
    records = [
        {name: cast_value(value, schema[name]) for name, value in row.items()}
        for row in rows
    ]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write source table rows to a single Parquet file. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(cell) for cell in row if not isinstance(cell, float)]
    return exact_values, [round(cell, 7) for cell in row if isinstance(cell, float)]


def _cells_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_cells_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the DuckDB result for the same tables."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual, expected.fetchall())
