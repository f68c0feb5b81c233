"""DuckDB SQL equivalents of the queries in `queries.search`."""

from shopgauge.sources.schemas import REPORT_SOURCES


def _explode_lines_sql(table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (text, lines), unnest(lines) AS line,
               generate_subscripts(lines, 1)::INT AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS lines FROM {table})
    )"""


DOCUMENT_MATCHES = rf"""
    SELECT pattern_no, doc_id, min(line_no) AS first_line
    FROM (SELECT doc_id, line_no, unnest([1, 2, 3]) AS pattern_no, unnest([
              regexp_matches(line, '[Ll]icense'),
              regexp_matches(line, '[0-9]{{3}}[- ][0-9]{{4}}'),
              regexp_matches(line, '^[A-Z][a-z]+[[:space:]]+[a-z]+[[:space:]]+the[[:space:]]')
          ]) AS found FROM {_explode_lines_sql("documents")})
    WHERE found GROUP BY ALL
"""

# Tokenize each line into identifiers and other single characters, skipping spaces and tabs.
TABLE_USAGE_INDEX = rf"""
    WITH tokens AS (
        SELECT path, line_no, unnest(found) AS token, generate_subscripts(found, 1) AS place
        FROM (SELECT *, regexp_extract_all(line, '[A-Za-z0-9_.]+|[^ \t]') AS found
              FROM {_explode_lines_sql("script_files")})),
    in_context AS (
        SELECT *, lower(lag(token) OVER line) AS one_back,
               lower(lag(token, 2) OVER line) AS two_back
        FROM tokens WINDOW line AS (PARTITION BY path, line_no ORDER BY place))
    SELECT lower(token) AS table_name, path, if(one_back = 'table', 'write', 'read') AS access,
           count(*) AS mentions, min(line_no) AS first_line
    FROM in_context
    WHERE regexp_matches(token, '^[A-Za-z0-9_.]')
      AND (one_back IN ('from', 'join') OR one_back = 'table' AND two_back IN ('into', 'overwrite'))
    GROUP BY ALL
"""

TABLE_IMPACT_CLOSURE = f"""
    WITH RECURSIVE uses AS MATERIALIZED ({TABLE_USAGE_INDEX}),
    feeds AS MATERIALIZED (
        SELECT DISTINCT r.table_name AS input, w.table_name AS output
        FROM uses r JOIN uses w USING (path) WHERE r.access = 'read' AND w.access = 'write'),
    reached(source_table, dependent_table, distance) USING KEY (source_table, dependent_table) AS (
        SELECT name, name, 0 FROM unnest({list(REPORT_SOURCES)}) sources(name)
        UNION ALL
        SELECT DISTINCT source_table, output, distance + 1
        FROM reached JOIN feeds ON input = dependent_table
        WHERE NOT EXISTS (FROM recurring.reached seen
                          WHERE seen.source_table = reached.source_table
                            AND seen.dependent_table = output))
    SELECT * FROM reached WHERE distance > 0
"""
