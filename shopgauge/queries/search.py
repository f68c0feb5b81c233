"""Queries for document search and table lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopgauge.operators import search
from shopgauge.queries.common import open_tables
from shopgauge.sources.schemas import REPORT_SOURCES

# Default patterns: a licence notice, a phone number and a common sentence opening.
_PATTERNS = (r"[Ll]icense", r"[0-9]{3}[- ][0-9]{4}", r"^[A-Z][a-z]+\s+[a-z]+\s+the\s")


def search_documents(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = _PATTERNS
) -> DataFrame:
    """Find the documents matching each regex, with the number of the first matching line."""
    return search.find_first_matches(
        open_tables(spark, data_dir).documents, "doc_id", patterns
    )


def table_usage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the script files that read or write each table."""
    return search.extract_table_usage(open_tables(spark, data_dir).script_files)


def table_impact_closure(
    spark: SparkSession,
    data_dir: str,
    source_tables: Sequence[str] = tuple(REPORT_SOURCES),
) -> DataFrame:
    """Find all tables downstream of each source, with the shortest distance in script hops."""
    return search.find_downstream_tables(
        table_usage_index(spark, data_dir), source_tables
    )
