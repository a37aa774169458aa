"""DuckDB SQL fragments shared across queries."""


def tokens_sql(text_expr: str, delimiter: str = " ") -> str:
    """Return SQL that splits text into tokens, dropping trailing empty ones. An empty string yields one token."""
    trimmed = f"rtrim({text_expr}, '{delimiter}')"
    return f"CASE WHEN {text_expr} = '' OR {trimmed} <> '' THEN string_split({trimmed}, '{delimiter}') ELSE [] END"


def parse_integer_sql(text_expr: str) -> str:
    """Return SQL that parses optionally signed ASCII digits as a 64-bit integer, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+') THEN TRY_CAST({text_expr} AS BIGINT) END"


def period_start_sql(timestamp_expr: str, seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned window."""
    return f"to_timestamp(floor(epoch_us({timestamp_expr}) / {seconds}e6) * {seconds})"


def millis_between_sql(start_expr: str, end_expr: str) -> str:
    """Return SQL for the difference between two timestamps in milliseconds, rounded down."""
    return f"floor((epoch_us({end_expr}) - epoch_us({start_expr})) / 1000)::BIGINT"


CUTOFF = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"
ASCII_SPACE = r"[ \t\n\v\f\r]"
ALL_MESSAGES = (
    "(FROM job_messages UNION ALL FROM text_messages UNION ALL FROM reading_messages)"
)

FILE_WORDS = """(
    FROM (SELECT file_name, line_no, unnest(string_split(lower(line_text), ' ')) AS word FROM text_lines)
    WHERE word <> '')"""

READINGS = f"""(
    SELECT *, CASE WHEN len(parts) > 1 THEN {parse_integer_sql("parts[1]")} END AS reading, parts[2] AS tag
    FROM (SELECT *, {tokens_sql("rec_value", "_")} AS parts FROM reading_messages))"""

JOB_EVENTS = """(
    SELECT * EXCLUDE (parts), parts[1] AS job_kind, parts[2] AS state, nullif(parts[3], '') AS run_id
    FROM (SELECT *, string_split(rec_value, ',') AS parts FROM job_messages))"""

EDGES = f"""(
    SELECT file_name, line_no, {parse_integer_sql("parts[1]")} AS src, {parse_integer_sql("parts[2]")} AS dst
    FROM (SELECT *, regexp_split_to_array(line_text, '{ASCII_SPACE}+') AS parts FROM follower_lines)
    WHERE src IS NOT NULL AND dst IS NOT NULL)"""

NAMES = f"""(
    SELECT file_name, line_no, {parse_integer_sql("parts[1]")} AS user_id, parts[2] AS user_name
    FROM (SELECT *, {tokens_sql("line_text", ",")} AS parts FROM user_lines)
    WHERE user_id IS NOT NULL AND len(parts) > 1)"""

VERTICES = """(
    (SELECT person_id AS vertex_id, person_name, person_position, false AS defaulted FROM people
     QUALIFY row_number() OVER (
         PARTITION BY person_id ORDER BY person_name NULLS FIRST, person_position NULLS FIRST) = 1)
    UNION ALL
    SELECT id, 'John Doe', 'Missing', true
    FROM (SELECT unnest([src_id, dst_id]) AS id FROM relationships EXCEPT SELECT person_id FROM people))"""


def graph_views(edges: str) -> str:
    """Return the shared graph CTEs for an edge relation with `src` and `dst` columns."""
    return f"""
    edges AS MATERIALIZED (SELECT src, dst FROM {edges}),
    ends AS (SELECT DISTINCT unnest([src, dst]) AS id FROM edges),
    arcs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
    near AS (FROM arcs UNION SELECT dst, src FROM arcs),
    links AS (SELECT src AS low, dst AS high FROM near WHERE src < dst),
    corners AS (
        SELECT x.low AS a, x.high AS b, y.high AS c
        FROM links x JOIN links y ON y.low = x.high JOIN links z ON z.low = x.low AND z.high = y.high),
    through AS (SELECT id, count(*) AS triangles FROM (SELECT unnest([a, b, c]) AS id FROM corners) GROUP BY id)"""
