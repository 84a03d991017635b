"""End-to-end tests for the payroll job, from workbooks to the nine output tables."""

from dataclasses import replace
from datetime import date
from itertools import chain
from zipfile import ZipFile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rosterflow.jobs import journal, queries
from rosterflow.jobs.staging import STAGING
from rosterflow.profile import DEFAULT_PROFILE
from rosterflow.sources.listing import list_folder
from rosterflow.sources.warehouse import Warehouse
from tests.support import BRANCHES, assert_rows, frame
from tests.workbooks import (
    ROSTER_ROWS_BY_MONTH,
    write_roster_files,
    build_large_workbook,
    build_roster_filename,
    row_xml,
)

JANUARY = date(2025, 1, 31)
JULY = date(2025, 7, 31)
MARCH = date(2026, 3, 31)

EXPECTED_FULL_HISTORY = [
    ("ANA PEREZ", "F", True, "AUXILIAR", JANUARY, date(2025, 7, 30), 20000),
    ("ANA PEREZ", "F", True, "ANALISTA", JULY, date(2026, 3, 30), 30000),
    ("ANA PEREZ", "F", True, "AUXILIAR", MARCH, None, 22000),
    ("LUIS GOMEZ", "N", False, "AUXILIAR", JANUARY, None, 19000),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def difficult_inbox(spark, tmp_path_factory):
    """List January, July (a sheet over 1 GiB with 20,000 extra people) and March, then delete March."""
    formulas = f"<c><f>{'A1+' * 2700}1</f></c>" * 7
    lines = (
        f"1|P{index}|X|2|CREDITO|COBROS|AUXILIAR|100|FIJO|" for index in range(20_000)
    )
    padded_rows = (
        row_xml(text).replace("</row>", f"{formulas}</row>") for text in lines
    )
    july_workbook = build_large_workbook(
        chain(map(row_xml, ROSTER_ROWS_BY_MONTH["JULIO-2025"]), padded_rows), 50
    )
    folder = tmp_path_factory.mktemp("difficult")
    write_roster_files(folder, ROSTER_ROWS_BY_MONTH | {"JULIO-2025": july_workbook})
    zip_entries = ZipFile(folder / build_roster_filename("JULIO-2025")).infolist()
    assert max(entry.file_size for entry in zip_entries) > 2**30
    listing = list_folder(spark, str(folder), DEFAULT_PROFILE.file_pattern)
    (folder / build_roster_filename("MARZO-2026")).unlink()
    return listing


def test_journal_records_every_run_and_counts_each_new_payment_once(
    spark, tmp_path, warehouse
):
    # The corrupt file is synthetic.
    january_rows = ROSTER_ROWS_BY_MONTH["ENERO-2025"]
    batches = [
        {"MAYO-2025": b"damaged"},
        {"ENERO-2025": january_rows, "ENERO-2025_B": january_rows[:4]},
    ]
    for files in [*batches, {"JULIO-2025": ROSTER_ROWS_BY_MONTH["JULIO-2025"]}]:
        inbox = write_roster_files(tmp_path / "inbox", files)
        journal.load_and_record(warehouse, inbox, frame(spark, "branches", BRANCHES))
    journal_columns = [
        "load_run",
        "run_loaded",
        "kept_lines",
        "payments_added",
        "amount_added",
    ]
    assert_rows(
        warehouse.read(journal.LOAD_JOURNAL).select(
            F.month("period"), *journal_columns
        ),
        [(5, run, run > 1, 0, 0, 0) for run in (1, 2, 3)]
        + [(1, 2, True, 3, 1, 18000), (1, 2, True, 1, 1, 20000)]
        + [(1, 3, True, 3, 0, 0), (1, 3, True, 1, 0, 0), (7, 3, True, 2, 2, 49000)],
    )
