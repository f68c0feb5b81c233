"""Search a script directory for references, e.g. to a table that is about to change."""

from pyspark.sql import DataFrame, SparkSession

from shopgauge.operators.search import has_matching_line
from shopgauge.sources.text_tree import scan_text_tree


def search_tree(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return the `path` of every file under `root` with a line matching the regex `pattern`."""
    has_match = has_matching_line(pattern)
    return scan_text_tree(spark, root).where(has_match).select("path")
