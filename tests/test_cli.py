"""The command line runs the report and single queries."""

import json
import os

import pytest

from crashlens.__main__ import main
from crashlens.schema import EXTRACT_TABLES
from crashlens.sources.sinks import write_result
from crashlens.sources.tables import CrashDataset


def test_list_and_query(spark, sf0001, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "speeding_makes" in capsys.readouterr().out.split()
    out = str(tmp_path / "colors")
    assert main(["query", "top_vehicle_colors", "--root", sf0001, "--out", out]) == 0
    assert json.loads(capsys.readouterr().out)["rows_written"] == 10
    assert os.path.exists(f"{out}/_SUCCESS")


def test_report(spark, sf0001, tmp_path, capsys):
    assert main(["report", "--root", sf0001, "--out", str(tmp_path / "report"), "--format", "parquet"]) == 0
    answers = json.loads(capsys.readouterr().out)
    assert len(answers["fatal_no_airbag_makes"]) == 5
    assert set(answers) >= {"male_fatalities", "speeding_makes", "insured_damage_rows"}


def test_report_on_csv_extracts(spark, sf0001, tmp_path, capsys):
    paths = []
    for table in EXTRACT_TABLES:
        write_result(CrashDataset(spark, sf0001).table(table), str(tmp_path / f"{table}-extract"), "csv")
        paths += ["--csv", f"{table}={tmp_path / f'{table}-extract'}"]
    own = str(tmp_path / "speeding")
    assert main(["report", *paths, "--out", str(tmp_path / "a"), "--result", f"speeding_makes={own}", "--multi-line"]) == 0
    assert os.path.exists(f"{own}/_SUCCESS") and not os.path.exists(tmp_path / "a" / "speeding_makes")
    from_csv = json.loads(capsys.readouterr().out)
    assert main(["report", "--root", sf0001, "--out", str(tmp_path / "b")]) == 0
    from_parquet = json.loads(capsys.readouterr().out)
    for answers in (from_csv, from_parquet):
        del answers["insured_damage_rows"]["crash_ids_path"]
    assert from_csv == from_parquet
    with pytest.raises(SystemExit):
        main(["report", *paths[2:], "--out", str(tmp_path / "c")])
