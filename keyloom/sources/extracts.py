"""Parse base extracts: very large CSV files with an unnamed row label followed by integer columns.

The input has ``file_id``, ``line_no`` (0 is the header) and ``line_text``. Each line is validated independently,
so parsing needs no shuffle and scales to any file size.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.errors import SchemaError
from keyloom.functions import tokens
from keyloom.functions.sql import literal, quote, quote_all
from keyloom.operators.changes import ValidationResult
from keyloom.schemas import KEY, ROW_LABEL, LEFT_PREFIX, NUMBERED_MEASURES, RIGHT_PREFIX
from keyloom.sources.text import PLACE, number_lines, scan_lines
from keyloom.storage.scratch import materialized

N_COLUMNS = 1 + len(NUMBERED_MEASURES)

_IS_DATA_LINE = "line_no != 0 AND line_text != ''"
_VALUE_PATTERN = tokens.or_missing(tokens.INTEGER)


def with_side(lines_df: DataFrame) -> DataFrame:
    """Filter to the two extracts and add a ``side`` column (``left`` or ``right``) from the ``file_name`` prefix."""
    is_left, is_right = (
        f"startswith(file_name, {literal(prefix)})"
        for prefix in (LEFT_PREFIX, RIGHT_PREFIX)
    )
    return lines_df.filter(f"{is_left} OR {is_right}").selectExpr(
        "*", f"IF({is_left}, 'left', 'right') AS side"
    )


def parse_extract_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into ``side``, ``row_label``, ``id``, the numbered measures and ``malformed``.

    A well-formed line has an arbitrary label followed by one integer or missing-value token per column.
    Non-integer labels become null. For malformed lines, ``malformed`` holds the input row.
    """
    malformed_expr = f"IF({_is_well_formed_sql(N_COLUMNS)}, NULL, struct(file_id, line_no, line_text)) AS malformed"
    label_expr = f"{tokens.parse_integer('get(fields, 0)')} AS {ROW_LABEL}"
    return (
        lines_df.filter(_IS_DATA_LINE)
        .selectExpr("side", "split(line_text, ',') AS fields", malformed_expr)
        .selectExpr(
            "side",
            label_expr,
            *_cast_field_exprs((KEY, *NUMBERED_MEASURES)),
            "malformed",
        )
    )


@contextmanager
def read_extract(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> Iterator[ValidationResult]:
    """Read an extract's files and yield the typed rows and the ``find_malformed_lines`` report.

    The result is valid only inside the ``with`` block. The text is read once, and line numbers are computed only for
    lines that are not well formed. Raises ``SchemaError`` unless each file's header is a label followed by
    ``columns``, in order (case-insensitive).
    """
    invalid_text_expr = (
        f"IF({_is_well_formed_sql(len(columns))}, NULL, line_text) AS line_text"
    )
    lines_df = scan_lines(spark, path).selectExpr(
        *PLACE, "split(line_text, ',') AS fields", invalid_text_expr
    )
    with materialized(
        lines_df.selectExpr(*PLACE, "line_text", *_cast_field_exprs(columns))
    ) as parsed_df:
        invalid_df = number_lines(
            parsed_df.filter("line_text IS NOT NULL").select(*PLACE, "line_text"),
            parsed_df,
        )
        header = ",".join(columns).upper()
        headers_df = invalid_df.filter(
            (F.col("line_no") == 0)
            & (F.upper(F.regexp_replace("line_text", "^[^,]*,", "")) == header)
        )
        if (
            invalid_file := parsed_df.select("file_id")
            .distinct()
            .join(headers_df, "file_id", "anti")
            .first()
        ):
            raise SchemaError(
                f"{invalid_file.file_id} does not begin with the header ,{header}"
            )
        valid_df = parsed_df.filter("line_text IS NULL").select(*quote_all(columns))
        yield ValidationResult(valid_df, find_malformed_lines(invalid_df, len(columns)))


def validate_lines(
    parsed_df: DataFrame, n_columns: int = N_COLUMNS
) -> ValidationResult:
    """Split parsed lines into valid typed rows and the ``find_malformed_lines`` report."""
    return ValidationResult(
        accepted=parsed_df.filter("malformed IS NULL").drop("malformed"),
        rejected=find_malformed_lines(
            parsed_df.filter("malformed IS NOT NULL").select("malformed.*"), n_columns
        ),
    )


def find_malformed_lines(lines_df: DataFrame, n_columns: int = N_COLUMNS) -> DataFrame:
    """Return the malformed data lines, with the diagnostics the sender needs to fix them.

    ``reason`` is ``field_count`` or ``bad_value``. For ``bad_value``, ``bad_field`` is the index of the first
    invalid field, counting the label as field 0.
    """
    field_count_matches = f"size(fields) = {n_columns + 1}"
    invalid_flags = f"transform(slice(fields, 2, {n_columns}), field -> NOT {tokens.matches('field', _VALUE_PATTERN)})"
    return (
        lines_df.filter(f"{_IS_DATA_LINE} AND NOT {_is_well_formed_sql(n_columns)}")
        .selectExpr("*", "split(line_text, ',') AS fields")
        .selectExpr(
            "file_id",
            "line_no",
            f"IF({field_count_matches}, 'bad_value', 'field_count') AS reason",
            "size(fields) AS n_fields",
            f"IF({field_count_matches}, CAST(array_position({invalid_flags}, true) AS INT), NULL) AS bad_field",
            "line_text",
        )
    )


def _cast_field_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"try_cast({tokens.null_if_missing(f'get(fields, {index})')} AS BIGINT) AS {quote(name)}"
        for index, name in enumerate(columns, start=1)
    ]


def _is_well_formed_sql(n_columns: int) -> str:
    return tokens.matches("line_text", f"[^,]*+(?:,{_VALUE_PATTERN}){{{n_columns}}}")
