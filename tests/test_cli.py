"""Test the CLI that runs jobs and publishes their results."""

import pytest

from creditloom import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {
        "files_to_model_report",
        "stream_account_files",
        "apply_saved_model",
    } <= set(cli.discover_jobs())
    assert all(name in help_text for name in cli.discover_jobs())
