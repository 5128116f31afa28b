from pathlib import Path

import pytest

from pitchledger.cli import get_all_jobs, main
from tests.builders import (
    api_envelope,
    fixture_entry,
    archive_row,
    raw_row,
    collect_sorted_rows,
)


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (
        Path(__file__).parent.parent.joinpath("README.md").read_text(encoding="utf-8")
    )
    assert [
        name
        for name in get_all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


@pytest.mark.parametrize(
    "name", ["approx_monthly_coverage", "daily_run", "league_tables_as_of"]
)
def test_job_help_shows_docstring(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert get_all_jobs()[name].__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, deliver, out_dir):
    snapshots = [
        archive_row(f"2024-0{month}-01", team_id=1, points=month) for month in (5, 6, 7)
    ]
    data_dir = deliver(standing_rows=snapshots)
    assert (
        main(
            [
                "league_tables_as_of",
                data_dir,
                "--moment",
                "2024-06-01",
                "--save",
                out_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(out_dir), "points") == [(6,)]


def test_failing_data_tests_return_nonzero_exit_code(spark, deliver, capsys):
    data_dir = deliver(raw_fixtures=[raw_row(api_envelope([fixture_entry(None)]))])
    assert main(["model_tests", data_dir, "--must-pass"]) == 1
    assert "not_null(stg_fixtures.fixture_id): 1" in capsys.readouterr().err
