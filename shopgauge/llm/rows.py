"""Helpers for joining results back to their source rows, regardless of the rows' other columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.operators.joins import join_summary


def text_or_empty(column: str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def bytes_or_empty(column: str = "text") -> Column:
    """Return the text as binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a null-safe join key that distinguishes documents with duplicate or null ids."""
    # A nullable hash matches the type it is read back with, so joins do not need to cast the key.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a `key` and a `row` struct to avoid column name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def struct_fields_except(
    struct_column: str, fields: Iterable[str], excluded: Iterable[str]
) -> list[Column]:
    """Return a struct's `fields` as columns, omitting those in `excluded` (case-insensitive)."""
    excluded_names = {name.lower() for name in excluded}
    return [
        F.col(struct_column)[name].alias(name)
        for name in fields
        if name.lower() not in excluded_names
    ]


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per `key`, onto `docs`."""
    result_columns = [name for name in results.columns if name != "key"]
    joined = join_summary(to_keyed_rows(docs), results, ["key"], "left")
    return joined.select(
        *struct_fields_except("row", docs.columns, result_columns), *result_columns
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the `result` struct as a column."""
    nested = df.select(F.struct("*").alias("row"), result.alias("result"))
    result_columns = nested.schema["result"].dataType.names
    return nested.select(
        *struct_fields_except("row", df.columns, result_columns), "result.*"
    )
