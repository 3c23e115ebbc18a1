"""Check queries not expressible in SQL against pure Python references or their guaranteed bounds."""

import bisect
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyloom.queries import reports, scans, shaping
from keyloom.queries import sql_parts as sql
from keyloom.session import settings
from tests.brute_force import (
    TYPE_PATTERNS,
    get_cell,
    get_cell_by_name,
    read_export,
    infer_type,
    try_cast,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_rows_equal, read_table_records


def read_exports(tables_dir, *suffixes, sample_lines=None):
    """Yield (file, header, records) for each export file that has a header and matches one of the suffixes."""
    for file in read_table_records(tables_dir, "export_files"):
        if file["file_name"].endswith(suffixes) and (
            parsed := read_export(file, sample_lines)
        ):
            yield file, parsed[0], parsed[1:]


def column_values(rows, col_index):
    return [value for row in rows if (value := get_cell(row, col_index)) is not None]


def assert_uncorrelated(pdf):
    correlations = np.corrcoef(pdf.to_numpy(dtype=float), rowvar=False) - np.eye(
        pdf.shape[1]
    )
    assert np.abs(correlations).max() < 6 / math.sqrt(len(pdf))


def assert_uniform_measures(pdf):
    assert (pdf.min() == 0).all() and (pdf.max() == 99).all()
    assert ((pdf.mean() - 49.5).abs() < 175 / math.sqrt(len(pdf))).all()


def test_csv_scan(spark, tables_dir):
    dtypes = {"ID": "bigint", "ratio": "double", "note": "string"}
    expected = [
        (
            file["file_id"],
            *(
                try_cast(get_cell_by_name(header, row, name), dtype)
                for name, dtype in dtypes.items()
            ),
        )
        for file, header, rows in read_exports(tables_dir, "csv")
        if dtypes.keys() <= set(header)
        for row in rows
    ]
    assert_rows_equal(scans.csv_scan(spark, tables_dir), expected)


def test_csv_schema_inference(spark, tables_dir):
    expected = []
    for file, header, rows in read_exports(tables_dir, "csv"):
        for col_index, name in enumerate(header):
            values = column_values(rows, col_index)
            counts = len(values), len(rows) - len(values)
            expected.append(
                (
                    file["file_id"],
                    col_index,
                    name or f"Unnamed: {col_index}",
                    infer_type(values),
                    *counts,
                )
            )
    assert_rows_equal(scans.csv_schema_inference(spark, tables_dir), expected)


def test_read_by_extension(spark, tables_dir):
    expected = [
        (
            file["file_id"],
            file["file_name"][-3:],
            get_cell_by_name(header, row, "ID"),
            get_cell_by_name(header, row, "A"),
        )
        for file, header, rows in read_exports(
            tables_dir, "csv", "fwf", sample_lines=100
        )
        for row in rows
    ]
    expected += [
        (file["file_id"], "unsupported", None, None)
        for file in read_table_records(tables_dir, "export_files")
        if not file["file_name"].endswith(("csv", "fwf"))
    ]
    assert_rows_equal(scans.read_by_extension(spark, tables_dir), expected)


def test_load_inferred_table(spark, tables_dir):
    loaded = {
        (row.file_id, row.record_no): row
        for row in scans.load_inferred_table(spark, tables_dir).collect()
    }
    for file, header, rows in read_exports(tables_dir, "csv", "fwf"):
        dtypes = [
            infer_type(column_values(rows, col_index))
            for col_index in range(len(header))
        ]
        for record_no, row in enumerate(rows if header else []):
            stored = loaded.pop((file["file_id"], record_no))
            columns = [
                column.rpartition(" ") for column in stored.table_schema.split(", ")
            ]
            values = [
                json.loads(stored.record)[name.strip("`")] for name, _, _ in columns
            ]
            assert [dtype for _, _, dtype in columns] == dtypes
            assert [math.inf if value == "Infinity" else value for value in values] == [
                try_cast(get_cell(row, col_index), dtype)
                for col_index, dtype in enumerate(dtypes)
            ]
    assert not loaded


def test_read_path_typed(spark, tables_dir):
    expected = []
    for file, header, rows in read_exports(tables_dir, "csv", "fwf"):
        for col_index, name in enumerate(header):
            dtype = infer_type(column_values(rows, col_index))
            for record_no, row in enumerate(rows):
                values = (
                    (
                        try_cast(get_cell(row, col_index), dtype)
                        if candidate_dtype == dtype
                        else None
                    )
                    for candidate_dtype in TYPE_PATTERNS
                )
                expected.append(
                    (
                        file["file_id"],
                        record_no,
                        col_index,
                        name or f"Unnamed: {col_index}",
                        dtype,
                        *values,
                    )
                )
    assert_rows_equal(scans.read_path_typed(spark, tables_dir), expected)


def test_range_cluster(spark, tables_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        clustered_df = shaping.range_cluster(spark, tables_dir)
    changes = [
        (row["id"], row["batch_id"], row["line_no"])
        for row in read_table_records(tables_dir, "daily_changes")
    ]
    assert_rows_equal(clustered_df.select("id", "batch_id", "line_no"), changes)

    ids_by_range = defaultdict(list)
    for row in sorted(
        clustered_df.collect(), key=lambda row: (row.range_no, row.position)
    ):
        assert 0 <= row.range_no < 16 and row.position == len(
            ids_by_range[row.range_no]
        )
        ids_by_range[row.range_no].append(math.inf if row.id is None else row.id)
    ordered_ranges = list(ids_by_range.values())
    assert all(
        lower[-1] < higher[0]
        for lower, higher in zip(ordered_ranges, ordered_ranges[1:])
    )
    for ids in ordered_ranges:
        assert ids == sorted(ids)
        assert len(ids) - max(Counter(ids).values()) <= len(changes) / 8


def test_shuffle_rows_preserves_all_rows(spark, tables_dir):
    shuffled_df = shaping.shuffle_rows(spark, tables_dir)
    records = read_table_records(tables_dir, "keyed_numbers")
    assert_rows_equal(shuffled_df.drop("position"), (row.values() for row in records))
    assert_rows_equal(shuffled_df.select("position"), zip(range(len(records))))


def test_shuffle_rows_randomizes_order(spark, sample_dir):
    shuffled_pdf = (
        shaping.shuffle_rows(spark, sample_dir)
        .select("position", "id")
        .toPandas()
        .sort_values("position")
    )
    assert_uncorrelated(shuffled_pdf.rank())
    assert abs((shuffled_pdf.id.diff().dropna() > 0).mean() - 0.5) < 3 / math.sqrt(
        len(shuffled_pdf)
    )


def test_approx_key_boundaries(spark, tables_dir):
    boundaries = sorted(reports.approx_key_boundaries(spark, tables_dir).collect())
    for name in ("left_numbers", "right_numbers", "daily_changes"):
        ids = sorted(
            row["id"]
            for row in read_table_records(tables_dir, name)
            if row["id"] is not None
        )
        table_boundaries = {
            row.boundary_no: row.boundary_id
            for row in boundaries
            if row.table_name == name
        }
        assert list(table_boundaries) == list(range(1, 16) if ids else [])
        for boundary_no, boundary in table_boundaries.items():
            lower_rank = bisect.bisect_left(ids, boundary)
            upper_rank = bisect.bisect_right(ids, boundary)
            assert lower_rank < upper_rank
            assert lower_rank <= (boundary_no / 16 + 0.005) * len(
                ids
            ) and upper_rank >= (boundary_no / 16 - 0.005) * len(ids)


def test_approx_distinct_keys(spark, tables_dir):
    ids_by_date = defaultdict(list)
    for row in read_table_records(tables_dir, "daily_changes"):
        ids_by_date[row["batch_date"]].append(row["id"])
    estimates = sorted(reports.approx_distinct_keys(spark, tables_dir).collect())
    assert [row.batch_date for row in estimates] == sorted(ids_by_date)
    cumulative_ids = set()
    for row in estimates:
        ids = set(ids_by_date[row.batch_date]) - {None}
        cumulative_ids |= ids
        assert row.n_rows == len(ids_by_date[row.batch_date])
        assert row.approx_ids == pytest.approx(len(ids), rel=0.05)
        assert row.approx_ids_so_far == pytest.approx(len(cumulative_ids), rel=0.05)


def test_approx_hot_keys(spark, tables_dir):
    counts = Counter(
        row["id"]
        for row in read_table_records(tables_dir, "daily_changes")
        if row["id"] is not None
    )
    hot_key_estimates = dict(reports.approx_hot_keys(spark, tables_dir).collect())
    assert {
        key for key, count in counts.items() if count >= 0.01 * counts.total()
    } <= hot_key_estimates.keys()
    for key, estimate in hot_key_estimates.items():
        assert counts[key] >= 0.005 * counts.total() >= abs(estimate - counts[key])
