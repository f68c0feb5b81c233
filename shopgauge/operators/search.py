"""Line-based regex search and table lineage extraction from scripts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.frames import create_single_column_df
from shopgauge.functions.sql import ascii_lower, literal, named
from shopgauge.operators.graphs import shortest_distances
from shopgauge.operators.joins import join_summary
from shopgauge.session import materialize

# Treat only LF as a line terminator, so CR is an ordinary character to `.` and `$`.
_UNIX_LINES = "(?d)"

_IDENTIFIER_CHAR = "[A-Za-z0-9_.]"
# SQL keywords that precede a table name, by access type.
_ACCESS_PATTERNS = {"read": r"from|join", "write": r"(?:into|overwrite)[ \t]+table"}


def _split_lines() -> Column:
    """Split `text` into lines, ignoring one trailing newline. Return null for empty text."""
    text = F.col("text")
    trimmed_text = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).when(
        text != "", text
    )
    return F.split(trimmed_text, "\n")


def has_matching_line(pattern: str) -> Column:
    """Check whether any line of `text` contains a match for the Java regular expression."""
    if not isinstance(pattern, str):
        raise TypeError(f"expected exactly one pattern, got {pattern!r}")
    return F.exists(_split_lines(), lambda line: line.rlike(_UNIX_LINES + pattern))


def find_first_matches(
    documents: DataFrame, key: str, patterns: Sequence[str]
) -> DataFrame:
    """Return the first matching line number for each matching document and pattern.

    Patterns are numbered from 1. Each text is read and split once for all patterns, with no shuffle.
    """

    def find_first_line(pattern: str) -> Column:
        matches = F.transform("lines", lambda line: line.rlike(_UNIX_LINES + pattern))
        return F.array_position(matches, True)

    return (
        documents.select(key, _split_lines().alias("lines"))
        .select(
            key,
            F.posexplode(F.array(*map(find_first_line, patterns))).alias(
                "position", "line"
            ),
        )
        .where("line > 0")
        .selectExpr(
            "position + 1 AS pattern_no", key, "CAST(line AS INT) AS first_line"
        )
    )


def extract_table_usage(scripts: DataFrame) -> DataFrame:
    """Return the reference count and first line number per table, script `path` and access type.

    This is a text search, so matches in comments and string literals are included.
    """

    def table_names_expr(keywords: str) -> str:
        # Capture the name in a lookahead, since it may itself be a keyword starting another match.
        pattern = (
            rf"(?i)(?<!{_IDENTIFIER_CHAR})(?:{keywords})[ \t]+(?=({_IDENTIFIER_CHAR}+))"
        )
        return f"regexp_extract_all(line, {literal(pattern)})"

    map_entries = ", ".join(
        f"'{access}', {table_names_expr(keywords)}"
        for access, keywords in _ACCESS_PATTERNS.items()
    )
    return (
        scripts.select("path", F.posexplode(_split_lines()).alias("position", "line"))
        .selectExpr(
            "path", "position", f"explode(map({map_entries})) AS (access, names)"
        )
        .selectExpr("path", "position", "access", "explode(names) AS name")
        .groupBy(*named(table_name=ascii_lower("name")), "path", "access")
        .agg(*named(mentions="count(*)", first_line="min(position) + 1"))
    )


def _build_dependency_edges(usage: DataFrame) -> DataFrame:
    """Build lineage edges with a distance of 1 from each input of a script to each of its outputs.

    A script with multiple outputs becomes an intermediate node, adding one edge per table instead
    of one per input/output pair. Script nodes start with a slash, which no table name contains.
    """
    outputs = (
        usage.where("access = 'write'")
        .groupBy("path")
        .agg(*named(outputs="count(*)", output="min(table_name)"))
    )
    script_node = "concat('/', path)"
    return (
        join_summary(usage, outputs, ["path"])
        .where("access = 'read' OR outputs > 1")
        .selectExpr(
            f"if(access = 'read', table_name, {script_node}) AS tail",
            f"if(access = 'write', table_name, if(outputs = 1, output, {script_node})) AS head",
            "if(access = 'read', 1, 0) AS length",
        )
    )


def find_downstream_tables(usage: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return all tables downstream of each source, with the shortest distance in script hops."""
    origins = create_single_column_df(usage.sparkSession, "origin", sources)
    return (
        shortest_distances(origins, _build_dependency_edges(materialize(usage)))
        .where("node != origin AND NOT startswith(node, '/')")
        .selectExpr("origin AS source_table", "node AS dependent_table", "distance")
    )
