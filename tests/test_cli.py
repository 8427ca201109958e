"""The command line lists the jobs and runs one over a landing folder."""

from __future__ import annotations

from paddock.__main__ import available, main
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "ingest_laps" in out and "load_all" in out and "driver_rules" not in out
    assert set(available()) >= {"check_suite", "stg_drivers", "orphan_report"}


def test_runs_a_job(spark, capsys):
    main(["distinct_keys", data_dir("sf0.001"), "--show", "0"])
    assert capsys.readouterr().out.strip().isdigit()
