"""Helpers to create, union and repartition DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopgauge.functions.sql import Value, literal

# Ordered mapping of column names to SQL types.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE FALSE")


def create_single_column_df(
    spark: SparkSession, column: str, values: Iterable[Value]
) -> DataFrame:
    """Create a single-column DataFrame from a few literals. Scanning it needs no Python worker."""
    return spark.sql(
        f"SELECT explode(array({', '.join(map(literal, values))})) AS {column}"
    )


def create_literal_df(
    spark: SparkSession, columns: str, rows: Iterable[Iterable[Value]]
) -> DataFrame:
    """Create a small DataFrame from literal rows and comma-separated column names."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS constants({columns})")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_across_cores(df: DataFrame, column: str) -> DataFrame:
    """Repartition by `column` across all cores, for small inputs that need file I/O per row.

    Based on data size alone, Spark would put all rows in a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
