"""Tests for the command-line interface."""

import pytest

from raresift import cli
from tests.support import read_current_files, write_text


def test_lists_all_jobs_with_descriptions_when_no_job_is_given(capsys):
    cli.main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(cli.JOBS)
    assert all(description.endswith(".") for description in descriptions.values())


def test_passes_inputs_and_settings_to_job(spark, tmp_path):
    roster_path = write_text(tmp_path / "controls.txt", "a", "b", "c")
    settings = ["--set", "draw_size=2", "--set", "iterations=4"]
    cli.main(
        [
            "draw_controls",
            f"--input=control_roster={roster_path}",
            *settings,
            f"--out={tmp_path}",
        ]
    )
    [lines] = read_current_files(spark, tmp_path / "draw_controls")[()]
    assert lines[0] == "iteration\tdraw_no\tsample_id" and len(lines) == 1 + 2 * 4


def test_shows_first_rows_when_no_output_dir_is_given(odd_study, capsys):
    options = ["--set", "chromosomes=X", "--set", "min_alt_count=3"]
    cli.main(["load_carriers", "--tables", odd_study, *options])
    output_rows = [
        line.replace(" ", "").split("|")
        for line in capsys.readouterr().out.splitlines()
    ]
    chrom_and_count = {(row[3], row[5]) for row in output_rows if len(row) == 7}
    assert chrom_and_count == {("chrom", "alt_count"), ("X", "3")}


@pytest.mark.parametrize(
    ("argument", "message"),
    [
        ("--set=plii=1", "has no option plii"),
        ("--set=force=yes", "expected true or false"),
        ("--set=iterations=0", "at least 1"),
        ("--input=genes=x", "no input named genes"),
    ],
)
def test_rejects_invalid_arguments_before_running_job(capsys, argument, message):
    with pytest.raises(SystemExit):
        cli.main(["case_control_calls", argument])
    assert message in capsys.readouterr().err
