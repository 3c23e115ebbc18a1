"""SQL fragments shared by the DuckDB reference queries. They implement the rules independently of the Spark code."""

from collections.abc import Sequence

from keyloom.schemas import LEFT_MEASURES, MEASURES, RIGHT_MEASURES


def each(template: str, columns: Sequence[str] = MEASURES, joiner: str = ", ") -> str:
    """Render the template per column and join the results. ``{m}`` is the name and ``{n}`` its 1-based position."""
    return joiner.join(
        template.replace("{m}", name).replace("{n}", str(position))
        for position, name in enumerate(columns, start=1)
    )


ALL_MEASURES_SQL = each("{m}")
LEFT_MEASURES_SQL = each("{m}", LEFT_MEASURES)
RIGHT_MEASURES_SQL = each("{m}", RIGHT_MEASURES)
NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null')"
NEWEST_FIRST = "batch_date DESC, landed_at DESC, batch_id DESC, line_no DESC"


def is_integer(expr: str) -> str:
    return f"regexp_full_match({expr}, '-?[0-9]{{1,18}}')"


def try_cast_integer(expr: str) -> str:
    return f"CASE WHEN {is_integer(expr)} THEN try_cast({expr} AS BIGINT) END"


def nan_to_null(column: str) -> str:
    """Convert NaN to null. DuckDB would optimize ``isnan`` away based on Parquet statistics, which ignore NaN."""
    return f"CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END AS {column}"


def exceeds_bigint_range(columns: Sequence[str] = MEASURES) -> str:
    return f"coalesce({each('{m} < -pow(2, 63) OR {m} >= pow(2, 63)', columns, ' OR ')}, false)"


# Change rows with NaN converted to null.
CHANGES_CTE = f"""changes AS (
    SELECT batch_id, line_no, batch_date, landed_at, id, {each(nan_to_null("{m}"))}
    FROM daily_changes)"""


def latest_changes_ctes(
    condition: str = "true", measures: Sequence[str] = MEASURES
) -> str:
    """Build CTEs for valid changes matching a condition (``accepted``) and the rounded latest per key (``winners``)."""
    return f"""{CHANGES_CTE},
accepted AS (SELECT * FROM changes WHERE id IS NOT NULL AND NOT {exceeds_bigint_range(measures)} AND {condition}),
winners AS (
    SELECT id, batch_date, {each("round({m})::BIGINT AS {m}", measures)}
    FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1)"""


def upsert_query(
    base: str = "keyed_numbers", measures: Sequence[str] = MEASURES, dated: bool = False
) -> str:
    """Build a query that upserts the given measures from ``winners`` into the base table."""
    values = ", ".join(
        f"{'winners' if name in measures else 'old'}.{name}" for name in MEASURES
    )
    return f"""
SELECT id, old.row_index, {values}{", batch_date" if dated else ""} FROM winners LEFT JOIN {base} old USING (id)
UNION ALL
SELECT id, row_index, {ALL_MEASURES_SQL}{", NULL" if dated else ""} FROM {base} ANTI JOIN winners USING (id)"""


# Validation status and arrival time of each batch.
BATCHES_CTES = f"""{CHANGES_CTE},
conflicting AS (
    SELECT batch_id FROM (SELECT DISTINCT batch_id, id, {ALL_MEASURES_SQL} FROM changes) GROUP BY batch_id, id HAVING count(*) > 1),
batches AS (
    SELECT batch_id, min(landed_at) AS arrived_at, count(DISTINCT line_no) AS n_rows,
        CASE WHEN count(id) < count(*) THEN 'null_key'
             WHEN bool_or({exceeds_bigint_range()}) THEN 'out_of_range'
             WHEN batch_id IN (SELECT batch_id FROM conflicting) THEN 'conflicting_key'
             ELSE 'applied' END AS status
    FROM changes GROUP BY batch_id)"""

# Inner join of the typed extracts on the IDs that are unique on both sides.
BASE_CTE = f"""base AS (
    SELECT id, lefts.row_label AS row_index, {ALL_MEASURES_SQL}
    FROM (SELECT * FROM left_numbers QUALIFY count(*) OVER (PARTITION BY id) = 1) lefts
    JOIN (SELECT * FROM right_numbers QUALIFY count(*) OVER (PARTITION BY id) = 1) rights USING (id))"""

# Find the first invalid field in each CSV extract data line, then cast the valid lines and split them by side.
EXTRACT_LINES_CTES = f"""checked AS (
    SELECT *, string_split(line_text, ',') AS fields,
        list_position([NOT ({is_integer("field")} OR field IN {NULL_TOKENS}) FOR field IN fields[2:]], true) AS bad_field
    FROM base_csv_lines WHERE line_no != 0 AND line_text != ''),
good AS (
    SELECT CASE file_name[:8] WHEN 'numbers1' THEN 'left' WHEN 'numbers2' THEN 'right' END AS side,
        {try_cast_integer("fields[1]")} AS row_label, {try_cast_integer("fields[2]")} AS id,
        {each(try_cast_integer("fields[{n} + 2]") + " AS m{n}", LEFT_MEASURES)}
    FROM checked WHERE len(fields) = 12 AND bad_field IS NULL AND side IS NOT NULL),
lefts AS (SELECT id, {each("m{n} AS {m}", LEFT_MEASURES)} FROM good WHERE side = 'left'),
rights AS (SELECT id, {each("m{n} AS {m}", RIGHT_MEASURES)} FROM good WHERE side = 'right')"""

_CELL = "fields[list_position(header, upper('{m}'))]"
_IS_VALID_MEASURE = rf"({{m}} IN {NULL_TOKENS} OR regexp_full_match({{m}}, '-?[0-9]{{1,15}}(\.[0-9]+)?'))"

# Parsed data lines of the daily files and each file's validation status.
UPLOADS_CTES = rf"""files AS (
    SELECT *, [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line != ''] AS lines,
        string_split(lines[1], ',') AS header
    FROM daily_files),
cells AS (
    SELECT file_id, len(fields) = len(header) AS fits, {each(_CELL + " AS {m}", ("id", *MEASURES))}
    FROM (SELECT file_id, header, string_split(unnest(lines[2:]), ',') AS fields FROM files)),
numbers AS (
    SELECT DISTINCT file_id, {try_cast_integer("id")} AS id, {each("try_cast({m} AS DECIMAL(38, 22)) AS {m}")} FROM cells),
statuses AS (
    SELECT file_id, batch_date, landed_at, greatest(len(lines) - 1, 0) AS n_rows,
        CASE WHEN header IS NULL
                OR {each("len([name FOR name IN header IF name = upper('{m}')]) != 1", ("id", *MEASURES), " OR ")}
                THEN 'bad_header'
             WHEN file_id IN (SELECT file_id FROM cells WHERE NOT fits) THEN 'field_count'
             WHEN file_id IN (SELECT file_id FROM numbers WHERE id IS NULL) THEN 'bad_id'
             WHEN file_id IN (SELECT file_id FROM cells WHERE NOT ({each(_IS_VALID_MEASURE, joiner=" AND ")}))
                THEN 'bad_measure'
             WHEN file_id IN (SELECT file_id FROM numbers GROUP BY file_id, id HAVING count(*) > 1)
                THEN 'conflicting_id'
             ELSE 'accepted' END AS status
    FROM files)"""


def latest_upload_rows_ctes(condition: str = "true") -> str:
    """Build CTEs for the latest row per key (``winners``), rounded, from accepted files that match a condition."""
    return f"""{UPLOADS_CTES},
winners AS (
    SELECT id, batch_date, {each("round({m})::BIGINT AS {m}")}
    FROM numbers JOIN statuses USING (file_id) WHERE status = 'accepted' AND {condition}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date DESC, landed_at DESC, file_id DESC) = 1)"""


_BLANKS = "' ' || chr(9)"
_SPAN_TEXT = (
    f"trim(substring(line_text, span_start + 1, span_end - span_start), {_BLANKS})"
)


def fixed_width_layout_query(condition: str) -> str:
    """Build a query that infers each fixed-width file's layout from the lines that match a condition."""
    return f"""
    SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY span_start) - 1)::INT AS column_no,
        span_start, span_end, nullif({_SPAN_TEXT}, '') AS column_name
    FROM (
        SELECT file_id, min(place)::INT AS span_start, (max(place) + 1)::INT AS span_end
        FROM (
            SELECT *, place - row_number() OVER (PARTITION BY file_id ORDER BY place) AS run
            FROM (
                SELECT DISTINCT file_id, place
                FROM (SELECT *, unnest(range(length(line_text))) AS place FROM fixed_width_lines WHERE {condition})
                WHERE substring(line_text, place + 1, 1) NOT IN (' ', chr(9))))
        GROUP BY file_id, run)
    LEFT JOIN (SELECT * FROM fixed_width_lines WHERE line_no = 0) USING (file_id)"""


_NAMED_CELL = "arg_min(cell, column_no) FILTER (column_name = {})"

# Infer layouts from the first 100 lines, then use them to parse the data lines into typed rows.
FIXED_WIDTH_ROWS_CTES = f"""layout AS ({fixed_width_layout_query("line_no BETWEEN 0 AND 99")}),
cut AS (
    SELECT file_id, line_no, {each(_NAMED_CELL.format("upper('{m}')") + " AS {m}", ("id", *LEFT_MEASURES))},
        {_NAMED_CELL.format("'tag'")} AS tag
    FROM (SELECT *, {_SPAN_TEXT} AS cell FROM fixed_width_lines LEFT JOIN layout USING (file_id))
    WHERE line_no > 0 AND trim(line_text, {_BLANKS}) != '' GROUP BY file_id, line_no),
typed AS (
    SELECT file_id, line_no, {each(try_cast_integer("{m}") + " AS {m}", ("id", *LEFT_MEASURES))},
        CASE WHEN tag NOT IN {NULL_TOKENS} THEN tag END AS tag
    FROM cut)"""
