"""Compare every query expressible in SQL with DuckDB on typical, edge-case and empty tables."""

from pathlib import Path

import pytest

from keyloom.queries import reports
from tests.support import assert_matches_sql


def test_nan_counts_as_missing_when_absent_from_file_statistics(spark, sample_dir):
    smallest_sample_dir = str(Path(sample_dir).with_name("sf0.001"))
    assert_matches_sql(
        reports.measure_cast_report(spark, smallest_sample_dir),
        smallest_sample_dir,
        reports.MEASURE_CAST_REPORT_SQL,
    )
