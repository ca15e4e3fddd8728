"""End-to-end CLI tests, from source tables to published insights."""

import sqlite3
from contextlib import closing

import pytest

from barcast.cli import JOBS, main
from barcast.schemas import ASSET_PRICES, INSIGHT_FACTORS, INSIGHTS, PRICE_FEED


def test_daily_pipeline_runs_end_to_end(small, output, tmp_path):
    db_path = str(tmp_path / "serving.db")

    def run(job, *options):
        return main([job, "--tables", output.path, *options])

    assert run("extract", "--source", small.path) == 0
    assert run("build-dataset", "--source", output.path) == 0
    assert run("train", "--model", "v1", "--trees", "2") == 0
    scoring_args = "--source", output.path, "--model", "v1", "--as-of", "2024-12-31"
    assert run("publish", *scoring_args, "--deliver-to", db_path) == 0

    insights = output.read(INSIGHTS).collect()
    assert {row.model_version for row in insights} == {"v1"}
    assert output.read(INSIGHT_FACTORS).count() == 3 * len(insights)
    with closing(sqlite3.connect(db_path)) as connection:
        serving_rows = connection.execute(
            "SELECT title FROM insights JOIN insight_factors ON insight_id = id"
        ).fetchall()
    assert sorted(serving_rows) == sorted([(row.title,) for row in insights] * 3)


def test_stream_ingests_files_from_landing_directory(small, output, tmp_path):
    small.read(PRICE_FEED).write.parquet(str(tmp_path / "landing"))
    assert (
        main(
            [
                "stream-bars",
                "--tables",
                output.path,
                "--feed",
                str(tmp_path / "landing"),
            ]
        )
        == 0
    )
    assert not output.read(ASSET_PRICES).isEmpty()


def test_report_is_written_as_plain_parquet(spark, small, output, caplog):
    assert (
        main(
            [
                "report",
                "--tables",
                output.path,
                "--source",
                small.path,
                "--query",
                "dataset.dataset_profile",
            ]
        )
        == 0
    )
    assert spark.read.parquet(caplog.messages[-1].removeprefix("wrote ")).count() == 1


def test_failed_job_returns_nonzero_exit_code(small, output, caplog):
    path_args = [
        "--tables",
        output.path,
        "--source",
        small.path,
        "--models",
        small.path,
    ]
    assert main(["publish", *path_args, "--model", "v9"]) == 1
    assert "no saved model v9" in caplog.text


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "--tables" in capsys.readouterr().out
