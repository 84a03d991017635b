"""Tests for workbooks too large for task memory. All workbooks and corruption are synthetic."""

import io
import tracemalloc
from itertools import chain

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterflow.jobs import queries
from rosterflow.profile import DEFAULT_PROFILE
from rosterflow.sources import inbox
from rosterflow.sources.listing import list_folder
from tests.support import assert_rows, collect_sorted_rows, settings
from tests.workbooks import (
    write_roster_files,
    build_large_workbook,
    build_raw_workbook,
    build_roster_filename,
    row_xml,
)


def generate_long_rows(count):
    return (row_xml(f"{index}|{'x' * 2000}") for index in range(count))


def decode(spark, folder):
    return inbox.decode_listed_files(
        list_folder(spark, folder, DEFAULT_PROFILE.file_pattern)
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_file_corrupted_after_many_rows_yields_no_rows(spark, tmp_path, threshold):
    files = {
        "whole": build_large_workbook(generate_long_rows(5000)),
        "bad XML": build_large_workbook(chain(generate_long_rows(5000), ["<row><c>"])),
        "bad checksum": build_raw_workbook("".join(generate_long_rows(5000))).replace(
            b">4999<", b">4990<"
        ),
        "small": ["a|b"],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        sheets = decode(spark, write_roster_files(tmp_path, files))
        counts_df = sheets.rows.groupBy("source_file").count()
        assert_rows(
            counts_df,
            [
                (build_roster_filename("whole"), 5000),
                (build_roster_filename("small"), 1),
            ],
        )
    corrupt_files = collect_sorted_rows(sheets.unreadable_files(), "source_file")
    assert corrupt_files == [
        (build_roster_filename("bad XML"),),
        (build_roster_filename("bad checksum"),),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_oversized_shared_strings_are_resolved_by_join(spark, tmp_path):
    def build_workbook(*strings):
        rows = [(0, 1, 2), (3, 2, 1, 2), (2,), (0,), *[(1,)] * 300]
        cells_xml = (
            "".join(f'<c t="s"><v>{index}</v></c>' for index in row) for row in rows
        )
        shared_strings_xml = "".join(f"<si><t>{text}</t></si>" for text in strings)
        return build_raw_workbook(
            "".join(f"<row>{row}</row>" for row in cells_xml), shared_strings_xml
        )

    folder = write_roster_files(
        tmp_path,
        {
            "A": build_workbook("a", "b", "N/A", "c"),
            "B": build_workbook("", "x", "y", "nan"),
        },
    )
    expected = collect_sorted_rows(decode(spark, folder).rows)
    with settings(spark, {inbox.SHARED_STRING_BYTES_SETTING: "100"}):
        joined_df = decode(spark, folder).rows
    assert_rows(joined_df, expected)
    first_rows_df = joined_df.filter(
        (F.col("source_file") == build_roster_filename("A")) & (F.col("source_row") < 4)
    )
    assert collect_sorted_rows(first_rows_df, "source_row", "cells") == [
        (0, ["a", "b"]),
        (1, ["c", None, "b"]),
        (3, ["a"]),
    ]
