"""Tests for batch job quarantining, reruns and interruptions. Corrupted lines are synthetic."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from keyloom.errors import SchemaError, TableNotFoundError
from keyloom.plans import changes as jobs
from keyloom.plans.inferred_tables import (
    SURPLUS_FIELDS,
    UNSUPPORTED_FILES,
    InferredTables,
    read_typed_cells,
)
from keyloom.queries import sql_parts as sql
from keyloom.queries.drills import SimulatedJobFailure
from keyloom.queries.inputs import create_live_table, read_table
from keyloom.schemas import EXPORTS_SCHEMA, FIXED_WIDTH_LINES_SCHEMA, UPLOADS_SCHEMA
from keyloom.session import settings
from keyloom.storage.table import StoredTable
from tests.support import assert_matches_sql, assert_rows_equal, make_df, get_query_plan

DAY = dt.date(2024, 3, 1)
EVENING = dt.datetime(2024, 3, 1, 21, 40)
REJECTED_CHANGES_SQL = f"""WITH {sql.CHANGES_CTE}
SELECT batch_id, line_no, IF(id IS NULL, 'null_key', 'out_of_range') AS reason
FROM changes WHERE id IS NULL OR {sql.exceeds_bigint_range()}"""


def fail_at_version(table, version_number):
    class FailingTable(StoredTable):
        def commit(self, version):
            if version.number == version_number:
                raise SimulatedJobFailure
            super().commit(version)

    return FailingTable(table.spark, table.path)


def make_fixed_width_lines_df(spark, *files):
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines)
    ]
    return make_df(spark, FIXED_WIDTH_LINES_SCHEMA, rows)


def test_changes_with_unknown_column_raise_schema_error(spark, warehouse, awkward_dir):
    changes_df = read_table(spark, awkward_dir, "daily_changes").withColumnRenamed(
        "q", "unknown"
    )
    with pytest.raises(SchemaError, match="unknown"):
        jobs.apply_changes(
            changes_df,
            create_live_table(warehouse, awkward_dir),
            warehouse.quarantine,
            ["a", "unknown"],
        )


def test_rejected_batches_are_quarantined_in_full_with_reason(
    spark, warehouse, awkward_dir
):
    changes_df = read_table(spark, awkward_dir, "daily_changes")
    jobs.apply_strict_batches(
        changes_df, create_live_table(warehouse, awkward_dir), warehouse.quarantine
    )
    rejected_sql = f"""WITH {sql.BATCHES_CTES}
        SELECT batch_id, line_no, status AS reason
        FROM changes JOIN batches USING (batch_id) WHERE reason != 'applied'"""
    quarantined_df = warehouse.quarantine.read(jobs.REFUSED_BATCHES)
    assert_matches_sql(
        quarantined_df.select("batch_id", "line_no", "reason"),
        awkward_dir,
        rejected_sql,
    )
    assert {row.reason for row in quarantined_df.collect()} == {
        "null_key",
        "out_of_range",
        "conflicting_key",
    }


def test_inferred_tables_avoid_truncation_and_share_data_files(spark, warehouse):
    fwf_with_late_wide_values = "ID    A\n" + " 1    2\n" * 150 + " 7 9505\n 8 null\n"
    files = [
        (0, "a.fwf", None, fwf_with_late_wide_values),
        *((n, "b.csv", None, "ID\n1\n") for n in range(1, 50)),
    ]
    tables = InferredTables(warehouse.table("exports"))
    tables.load(
        make_df(spark, EXPORTS_SCHEMA, [*files, (50, "c.csv", None, "ID\n1\n2,x,\n")]),
        warehouse.quarantine,
    )
    assert_rows_equal(tables.read(0).filter("ID > 1"), [(7, 9505), (8, None)])
    assert len(
        tables.read(0).inputFiles()
    ) == 1 and "EqualTo(file_id,0)" in get_query_plan(tables.read(0))
    assert warehouse.quarantine.read(SURPLUS_FIELDS).collect() == [(50, 1, ["x", ""])]


def test_read_typed_cells_reports_invalid_input(spark, warehouse, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, text in {
        "a.csv": "ID;A\n1;x;extra\n",
        "b.csv.gz": "made up: not gzip",
        "c.txt": "",
    }.items():
        (input_dir / name).write_text(text)
    cells_df = read_typed_cells(spark, str(input_dir), warehouse.quarantine, ";", ["A"])
    assert_rows_equal(
        cells_df.drop("file_id"), [(0, 1, "A", "string", None, None, None, "x")]
    )
    assert_rows_equal(
        warehouse.quarantine.read(UNSUPPORTED_FILES).select("file_name"),
        [("b.csv.gz",), ("c.txt",)],
    )
    assert warehouse.quarantine.read(SURPLUS_FIELDS).first().surplus_fields == ["extra"]
    with pytest.raises(AnalysisException, match="does not exist"):
        read_typed_cells(spark, str(input_dir / "absent.csv"), warehouse.quarantine)


def test_each_file_loads_as_table_with_its_own_schema(spark, warehouse):
    files = [
        (1, "a.csv", "|", '|n|N|"odd `name`.x"|ok\n0|1|2|x|True\n1||2.0|007|false\n'),
        (2, "b.fwf", None, "ID tag\n 7 a b\n"),
        (3, "c.csv", None, "only,header\n"),
        (4, "d.txt", None, "ID\n1\n"),
    ]
    tables = InferredTables(warehouse.table("exports"))
    tables.load(make_df(spark, EXPORTS_SCHEMA, files), warehouse.quarantine)
    csv_df = tables.read(1)
    assert csv_df.columns == ["Unnamed: 0", "n", "N.2", "odd `name`.x", "ok"]
    assert [dtype for _, dtype in csv_df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "string",
        "boolean",
    ]
    assert_rows_equal(csv_df, [(0, 1, 2.0, "x", True), (1, None, 2.0, "007", False)])
    assert_rows_equal(tables.read(2), [(7, "a b")])
    assert tables.read(3).columns == ["only", "header"] and tables.read(3).isEmpty()
    with pytest.raises(TableNotFoundError):
        tables.read(4)
    assert "csv and fwf" in warehouse.quarantine.read(UNSUPPORTED_FILES).first().reason
