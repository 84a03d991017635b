"""Tests for workbook ingestion and per-file tracking. Corrupt test files are synthetic."""

import io
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from rosterflow.jobs import queries
from rosterflow.profile import DEFAULT_PROFILE
from rosterflow.sources import inbox
from tests.workbooks import ROSTER_ROWS_BY_MONTH

JULY_ROWS = ROSTER_ROWS_BY_MONTH["JULIO-2025"]


def test_scan_returns_no_rows_for_folder_without_workbooks(spark, tmp_path):
    (tmp_path / "other.txt").write_text("x")
    assert inbox.scan_workbooks(
        spark, str(tmp_path), DEFAULT_PROFILE.file_pattern
    ).isEmpty()
