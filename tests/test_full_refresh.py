import re
import shutil
from pathlib import Path

import pytest

from epilake.cli import main
from epilake.jobs import discover_all_jobs, get_job_summary
from epilake.sinks.lake import read_table


@pytest.fixture
def broken_testing_dir(small_dir, tmp_path) -> str:
    feeds_dir = tmp_path / "feeds"
    feeds_dir.mkdir()
    for feed_path in Path(small_dir).iterdir():
        shutil.copyfile(feed_path, feeds_dir / feed_path.name)
    # Deliberately corrupted for the test.
    (feeds_dir / "testing.parquet").write_bytes(b"not a Parquet file")
    return str(feeds_dir)


def test_cli_run_writes_job_output(spark, small_dir, tmp_path):
    assert (
        main(
            ["run", "lookup_preview", small_dir, "--output", str(tmp_path / "preview")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 5
    assert main(["run", "lookup_preview", str(tmp_path)]) == 1


def test_cli_list_prints_every_job_with_summary(capsys):
    assert main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, summary in listed_jobs if summary.endswith(".")] == list(
        discover_all_jobs()
    )


def test_cli_describe_prints_full_job_description(capsys):
    assert main(["describe", "reporting_gaps"]) == 0
    assert "One row per gap" in capsys.readouterr().out


def test_readme_lists_every_job_with_summary():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in discover_all_jobs().items()
        if f"| `{name}` | {get_job_summary(job)} |" not in readme
    ] == []
