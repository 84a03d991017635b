"""End-to-end CLI tests covering workbook ingestion, database loads and reports."""

import json

from rosterflow.cli import main
from rosterflow.sources.database import URL_SETTING, Database
from tests.support import line, collect_sorted_rows, settings
from tests.workbooks import ROSTER_ROWS_BY_MONTH, write_roster_files


def test_load_publish_export_and_query(spark, tmp_path, capsys):
    inbox = write_roster_files(tmp_path / "inbox", ROSTER_ROWS_BY_MONTH)
    (tmp_path / "branches.csv").write_text("id,name\n1,NORTE\n2,SUR\n")
    (tmp_path / "profile.json").write_text('{"currency_symbols": ["RD$", "$", ","]}')
    branches, profile, warehouse, tables, report = (
        str(tmp_path / name)
        for name in ("branches.csv", "profile.json", "warehouse", "tables", "report")
    )
    assert main(["load", inbox, branches, warehouse, "--profile", profile]) is None
    assert json.loads(capsys.readouterr().out)["lines"] == 7

    assert URL_SETTING in main(["publish", warehouse])
    database = Database("jdbc:derby:memory:published;create=true")
    with settings(spark, {URL_SETTING: database.url}):
        assert main(["publish", warehouse, "--prefix", "pay_"]) is None
    assert database.count(spark, "pay_staging_excel") == 7
    assert database.count(spark, "pay_payroll_detail") == 6

    assert main(["export", warehouse, branches, tables]) is None
    assert main(["query", "employees_left_out", tables, "--output", report]) is None
    assert collect_sorted_rows(spark.read.parquet(report), "name", "reason") == [
        ("EVA DIAZ", "branch")
    ]
    assert (
        main(["query", "apply_late_files", tables, "--output", f"{report}-pay"]) is None
    )
    assert spark.read.parquet(f"{report}-pay").count() == 7


def test_loads_directly_into_new_database(spark, tmp_path, capsys):
    # The corrupt file is synthetic.
    inbox = write_roster_files(
        tmp_path / "inbox", {**ROSTER_ROWS_BY_MONTH, "MAYO": b"damaged"}
    )
    (tmp_path / "branches.csv").write_text("id,name\n1,NORTE\n2,SUR\n")
    assert URL_SETTING in main(["load-database", inbox])
    with settings(spark, {URL_SETTING: "jdbc:derby:memory:straight;create=true"}):
        assert (
            main(["init-database", str(tmp_path / "branches.csv"), "--prefix", "pay."])
            is None
        )
        assert main(["load-database", inbox, "--prefix", "pay."]) is None
    *failures, counts = capsys.readouterr().out.strip().splitlines()
    assert "MAYO.xlsx|BadZipFile" in "".join(failures)
    assert json.loads(counts)["rows_added"]["payroll_detail"] == 5


def test_report_shows_load_failure_reason(spark, tmp_path, capsys):
    # The corrupt file is synthetic.
    inbox = write_roster_files(tmp_path / "inbox", {"MAYO": b"damaged"})
    warehouse = str(tmp_path / "warehouse")
    (tmp_path / "branches.csv").write_text("id,name\n1,NORTE\n")
    assert "no such run" in main(["report", warehouse])
    assert "report command" in main(
        ["load", inbox, str(tmp_path / "branches.csv"), warehouse]
    )
    assert main(["report", warehouse]) is None
    assert "MAYO.xlsx|quarantined|0         |BadZipFile" in capsys.readouterr().out


def test_lists_queries_and_rejects_unknown_query(capsys):
    assert main(["list"]) is None
    assert "position_history" in capsys.readouterr().out
    assert "no query" in main(["query", "nothing", "anywhere"])
