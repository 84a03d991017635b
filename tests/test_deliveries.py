"""Test exactly-once batch and streaming workbook ingestion. Corruption and faults are simulated."""

from dataclasses import replace

import pytest

from rosterflow.cli import main
from rosterflow.sources.files import Folder
from rosterflow.sources.warehouse import Warehouse
from rosterflow.streaming.deliveries import ingest_inbox
from tests.support import settings
from tests.workbooks import ROSTER_ROWS_BY_MONTH, write_roster_files, build_workbook

JULY_ROWS = ROSTER_ROWS_BY_MONTH["JULIO-2025"]
TRUNCATED_WORKBOOK = build_workbook(JULY_ROWS)[:500]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def counts(ingested=0, quarantined=0, retried=0):
    return {"taken": ingested, "quarantined": quarantined, "retried": retried}


def test_failed_ingestion_commits_nothing(warehouse, inbox, monkeypatch, capsys):
    write_roster_files(inbox, {"A": JULY_ROWS})
    with monkeypatch.context() as patch, pytest.raises(
        AttributeError, match="publish_text"
    ):
        patch.delattr(Folder, "publish_text")
        ingest_inbox(warehouse, str(inbox))
    assert warehouse.snapshot().tables == []
    assert main(["sweep", str(inbox), warehouse.root]) is None
    assert '"taken": 1' in capsys.readouterr().out
