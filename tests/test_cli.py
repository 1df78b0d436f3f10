"""The command line runs jobs and shows reports."""

from __future__ import annotations

import tempfile

import pytest

from etoile.__main__ import main


def test_report_command(spark, small_dir, capsys):
    assert main(["report", "dim_classe", "--sources", small_dir, "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "id_DimClasse" in out and "only showing top 3 rows" in out


def test_job_command_publishes(spark, small_dir, capsys):
    folder = tempfile.mkdtemp(prefix="cli-")
    assert main(["quality-check", "--sources", small_dir, "--warehouse", folder]) == 0
    assert "dernier_rapport" in capsys.readouterr().out


def test_unknown_report_is_rejected(spark, small_dir):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--sources", small_dir])
