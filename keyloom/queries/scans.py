"""Queries that read and validate delimited and fixed-width text."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.concurrency import map_concurrently
from keyloom.functions import tokens
from keyloom.functions.sql import is_in
from keyloom.plans.daily_load import REFUSED_FILES
from keyloom.plans.inferred_tables import (
    UNSUPPORTED_FILES,
    InferredTables,
    read_typed_cells,
)
from keyloom.plans.initial_load import MALFORMED_LINES
from keyloom.queries import sql_parts as sql
from keyloom.queries.inputs import read_table
from keyloom.schemas import KEY, LEFT_MEASURES
from keyloom.sinks.files import restore_files
from keyloom.sources import exports, extracts, fixed_width
from keyloom.sources.uploads import validate_uploads
from keyloom.storage.filesystem import join_path, list_names
from keyloom.storage.scratch import materialize, create_scratch_folder
from keyloom.storage.warehouse import Warehouse


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read three typed columns from each delimited export. Files missing any of them are quarantined and skipped."""
    columns = {"id": "ID", "ratio": "ratio", "note": "note"}
    files = exports.delimited_files(read_table(spark, sf_dir, "export_files"))
    accepted, rejected = exports.screen_headers(files, list(columns.values()))
    Warehouse.temporary(spark).quarantine.keep(REFUSED_FILES, rejected)
    return exports.pick_columns(exports.split_records(accepted), columns).selectExpr(
        "file_id",
        f"{tokens.parse_integer('id')} AS id",
        f"{tokens.parse_float('ratio')} AS ratio",
        "note",
    )


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the schema of each delimited export from all of its records."""
    files = exports.delimited_files(read_table(spark, sf_dir, "export_files"))
    return exports.infer_columns(exports.split_records(files))


def read_by_extension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read two columns from each export based on its extension. An unsupported file is quarantined and yields one row.

    Fixed-width layouts are inferred from the first 100 lines of each file.
    """
    supported, unsupported = exports.screen_formats(
        read_table(spark, sf_dir, "export_files")
    )
    quarantined = Warehouse.temporary(spark).quarantine.keep(
        UNSUPPORTED_FILES, unsupported
    )
    records = exports.split_records(supported, fixed_width.SAMPLE_LINES)
    selected = exports.pick_columns(records, {"id_text": "ID", "a_text": "A"})
    return selected.unionByName(
        quarantined.select("file_id", "file_format"), allowMissingColumns=True
    )


def read_path_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the exports as files, in one folder per separator, and read every cell back with its inferred type."""
    root = create_scratch_folder(spark)
    quarantine = Warehouse.temporary(spark).quarantine
    folder = f"hex(IF({is_in('sep', exports.SEPARATORS)}, sep, ','))"
    name = "file_id || '.' || regexp_replace(right(file_name, 3), '[^A-Za-z0-9]', '-')"
    restore_files(
        read_table(spark, sf_dir, "export_files").selectExpr(
            f"{folder} || '/' || {name} AS path", "*"
        ),
        root,
    )

    def read_folder(sep_hex: str) -> DataFrame:
        sep = bytes.fromhex(sep_hex).decode() or None
        return read_typed_cells(
            spark, join_path(root, sep_hex), quarantine.for_run(f"sep_{sep_hex}"), sep
        )

    cells = functools.reduce(
        DataFrame.union,
        map_concurrently(spark, read_folder, list_names(spark, root) or [""]),
    )
    return cells.withColumn(
        "file_id", F.regexp_extract("file_id", r"/(-?\d+)\.[^/]*$", 1).cast("bigint")
    )


def load_inferred_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each export into its own typed table and return each stored record as JSON with its schema."""
    warehouse = Warehouse.temporary(spark)
    tables = InferredTables(warehouse.table("exports"))
    tables.load(read_table(spark, sf_dir, "export_files"), warehouse.quarantine)
    return tables.read_all().selectExpr(
        "* EXCEPT (record)", "to_json(record) AS record"
    )


def csv_labelled_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the valid lines of both CSV extracts into typed rows, with the row label in a separate column."""
    lines = extracts.with_side(read_table(spark, sf_dir, "base_csv_lines"))
    Warehouse.temporary(spark).quarantine.keep(
        MALFORMED_LINES, extracts.find_malformed_lines(lines)
    )
    return extracts.validate_lines(extracts.parse_extract_lines(lines)).accepted


CSV_LABELLED_SCAN_SQL = f"WITH {sql.EXTRACT_LINES_CTES} SELECT * FROM good"


def csv_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed extract lines and read them back with their location and rejection reason."""
    malformed = extracts.find_malformed_lines(
        read_table(spark, sf_dir, "base_csv_lines")
    )
    return Warehouse.temporary(spark).quarantine.keep(MALFORMED_LINES, malformed)


CSV_BAD_LINES_SQL = f"""WITH {sql.EXTRACT_LINES_CTES}
SELECT file_id, line_no, IF(len(fields) = 12, 'bad_value', 'field_count') AS reason, len(fields)::INT AS n_fields,
    IF(len(fields) = 12, bad_field, NULL)::INT AS bad_field, line_text
FROM checked WHERE len(fields) != 12 OR checked.bad_field IS NOT NULL"""


def daily_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each daily upload can be upserted, with the rejection reason if it cannot."""
    return validate_uploads(read_table(spark, sf_dir, "daily_files"))


DAILY_FILE_VALIDATION_SQL = (
    f"WITH {sql.UPLOADS_CTES} SELECT file_id, batch_date, status, n_rows FROM statuses"
)


def fixed_width_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each fixed-width file's layout from its first 100 lines and from all lines. A mismatch means truncation."""
    lines = read_table(spark, sf_dir, "fixed_width_lines")

    def infer_columns(basis: str, sample_lines: int | None) -> DataFrame:
        layouts = fixed_width.describe_layouts(
            fixed_width.infer_layouts(lines, sample_lines)
        )
        return layouts.selectExpr(
            "file_id", f"'{basis}' AS basis", "* EXCEPT (file_id)"
        )

    return infer_columns("first_100", fixed_width.SAMPLE_LINES).union(
        infer_columns("all_lines", None)
    )


FIXED_WIDTH_LAYOUT_SQL = f"""
SELECT file_id, 'first_100' AS basis, * EXCLUDE (file_id) FROM ({sql.fixed_width_layout_query("line_no BETWEEN 0 AND 99")})
UNION ALL
SELECT file_id, 'all_lines', * EXCLUDE (file_id) FROM ({sql.fixed_width_layout_query("true")})"""


def fixed_width_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each fixed-width file into typed rows, using the layout inferred from its first 100 lines."""
    lines = read_table(spark, sf_dir, "fixed_width_lines")
    layouts = materialize(fixed_width.infer_layouts(lines))
    return fixed_width.parse_fixed_width(lines, layouts, (KEY, *LEFT_MEASURES), ["tag"])


FIXED_WIDTH_SCAN_SQL = f"WITH {sql.FIXED_WIDTH_ROWS_CTES} SELECT * FROM typed"


def fixed_width_lost_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines that ``fixed_width_scan`` silently truncates because they overflow the first 100 lines' layout."""
    lines = read_table(spark, sf_dir, "fixed_width_lines")
    unsampled_lines = lines.filter(f"line_no >= {fixed_width.SAMPLE_LINES}")
    return fixed_width.lines_losing_text(
        unsampled_lines, materialize(fixed_width.infer_layouts(lines))
    )


FIXED_WIDTH_LOST_TEXT_SQL = f"""WITH {sql.FIXED_WIDTH_ROWS_CTES},
characters AS (SELECT *, unnest(range(length(line_text))) AS place FROM fixed_width_lines WHERE line_no > 0)
SELECT file_id, line_no, count(*)::INT AS n_lost, line_text
FROM characters ANTI JOIN (SELECT *, unnest(range(span_start, span_end)) AS place FROM layout) USING (file_id, place)
WHERE substring(line_text, place + 1, 1) NOT IN (' ', chr(9)) GROUP BY file_id, line_no, line_text"""
