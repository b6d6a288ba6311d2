"""The job catalogue behind the command line."""

from __future__ import annotations

from reelscope.__main__ import main


def test_cli_lists_jobs(capsys):
    assert main(["list"]) == 0
    assert "top_channels" in capsys.readouterr().out


def test_cli_rejects_an_unknown_job(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
