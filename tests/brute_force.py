"""Pure-Python reference readers for the mixed-format file store, used to verify the Spark readers."""

import csv
import io
import re

NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "boolean": "True|TRUE|true|False|FALSE|false",
    "string": "(?s).*",
}
CONVERTERS = {
    "bigint": int,
    "double": float,
    "boolean": lambda text: text.lower() == "true",
    "string": str,
}


def read_export(file: dict, sample_lines: int | None = None) -> list[list[str]]:
    """Parse a delimited or fixed-width file into a list of records, header first."""
    if file["file_name"].endswith("fwf"):
        return _parse_fixed_width(file["file_text"], sample_lines)
    sep = file["sep"] if file["sep"] in (";", "|", "\t") else ","
    # The csv module treats a bare CR as a record terminator, so swap in a private-use character while parsing.
    text = re.sub(r"\r(?!\n)", "\ue000", file["file_text"])
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep)
    return [
        [field.replace("\ue000", "\r") for field in record]
        for record in reader
        if record
    ]


def _parse_fixed_width(text: str, sample_lines: int | None) -> list[list[str]]:
    lines = re.split(r"\r?\n", text)
    non_blank_positions = {
        pos
        for line in lines[:sample_lines]
        for pos, char in enumerate(line)
        if char not in " \t"
    }
    starts = sorted(
        pos for pos in non_blank_positions if pos - 1 not in non_blank_positions
    )
    ends = sorted(
        pos + 1 for pos in non_blank_positions if pos + 1 not in non_blank_positions
    )
    return [
        [line[start:end].strip(" \t") for start, end in zip(starts, ends)]
        for line in lines
        if line.strip(" \t")
    ]


def get_cell(record: list[str], index: int | None) -> str | None:
    return (
        record[index]
        if index is not None
        and index < len(record)
        and record[index] not in NULL_TOKENS
        else None
    )


def get_cell_by_name(header: list[str], record: list[str], name: str) -> str | None:
    return get_cell(record, header.index(name) if name in header else None)


def try_cast(text: str | None, dtype: str):
    return (
        CONVERTERS[dtype](text)
        if text is not None and re.fullmatch(TYPE_PATTERNS[dtype], text)
        else None
    )


def infer_type(values: list[str]) -> str:
    candidates = (
        dtype
        for dtype, pattern in TYPE_PATTERNS.items()
        if all(re.fullmatch(pattern, v) for v in values)
    )
    return next(candidates) if values else "double"
