"""Column names and schemas of the numbers feed.

Two base extracts with ten measures each are joined on ``id`` into one keyed table, which is updated by
daily batches of full-row upserts. File headers use uppercase names for the key and the measures.
"""

from collections.abc import Iterable

from pyspark.sql.types import StructType

Schema = StructType | str

KEY = "id"
ROW_LABEL = "row_label"
ROW_INDEX = "row_index"

# Measure columns of the left and right extracts, in file order.
LEFT_MEASURES = ("a", "b", "c", "d", "e", "f", "g", "h", "i", "j")
RIGHT_MEASURES = ("z", "y", "x", "w", "v", "u", "t", "s", "r", "q")
MEASURES = LEFT_MEASURES + RIGHT_MEASURES
# Positional measure names, used when both extracts are unioned into one table.
NUMBERED_MEASURES = tuple(f"m{number}" for number in range(1, len(LEFT_MEASURES) + 1))

# File name prefixes of the two extracts and the daily batches.
LEFT_PREFIX = "numbers1"
RIGHT_PREFIX = "numbers2"
BATCH_PREFIX = "new_data"

# Columns that order changes by recency. The date comes first, so late-arriving data never overwrites a newer day.
CHANGE_ORDER = ("batch_date", "landed_at", "batch_id", "line_no")
UPLOAD_ORDER = ("batch_date", "landed_at", "file_id")


def to_struct_type(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


LEFT_SCHEMA = columns_ddl((ROW_LABEL, KEY, *LEFT_MEASURES), "bigint")
RIGHT_SCHEMA = columns_ddl((ROW_LABEL, KEY, *RIGHT_MEASURES), "bigint")
KEYED_SCHEMA = columns_ddl((KEY, ROW_INDEX, *MEASURES), "bigint")
BATCH_SCHEMA = (
    f"{columns_ddl((ROW_LABEL, KEY), 'bigint')}, {columns_ddl(MEASURES, 'double')}"
)
CHANGES_SCHEMA = (
    "batch_id bigint, line_no bigint, batch_date date, landed_at timestamp_ntz, "
    f"{KEY} bigint, {columns_ddl(MEASURES, 'double')}"
)

# Schemas for archived raw text: one row per line or one row per file.
EXTRACT_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, file_name string, line_text string"
)
FIXED_WIDTH_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
UPLOADS_SCHEMA = "file_id bigint, batch_date date, landed_at timestamp_ntz, file_name string, file_text string"
EXPORTS_SCHEMA = "file_id bigint, file_name string, sep string, file_text string"
