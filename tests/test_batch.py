import datetime
import logging
import shutil

import pyarrow as pa
import pytest

from kerbline import cli
from kerbline.plans.catalog import JOBS
from kerbline.sources.csv_files import write_violations_csv
from kerbline.sources.outputs import Outputs
from tests.support import (
    assert_same_tables,
    collect_by_key,
    run_sql_definition,
    make_df,
    on_day,
    read_published_json,
    record,
)


@pytest.fixture(scope="module")
def city(data_root):
    return str(data_root / "sf0.001")


def read_document(outputs: Outputs, name: str):
    (document,) = read_published_json(outputs.folder, name)
    return document


def test_cli_lists_and_runs_jobs(spark, city, tmp_path, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    cli.main(["run", "score_violations", "--data", city, "--out", str(tmp_path)])
    for job_name in ("hourly_profile", "daily_trend"):
        scored_path = f"{tmp_path}/scored_records.parquet"
        cli.main(
            [
                "run",
                job_name,
                "--data",
                city,
                "--scored",
                scored_path,
                "--out",
                str(tmp_path),
            ]
        )
        assert "total_cis" in capsys.readouterr().out
    profile_df = Outputs(spark, tmp_path).read_table("hourly_profile")
    assert_same_tables(profile_df.toArrow(), run_sql_definition(city, "hourly_profile"))
    assert (
        read_published_json(tmp_path, "daily_trend")
        == run_sql_definition(city, "daily_trend").sort_by("date").to_pylist()
    )


def test_cli_processes_landing_directory_in_given_time_zone(spark, tmp_path, capsys):
    make_df(spark, [record(1, **on_day(5, hour=20))]).write.parquet(
        str(tmp_path / "landing")
    )
    path_args = ["--landing", str(tmp_path / "landing"), "--out", str(tmp_path / "out")]
    cli.main(["watch", "live_daily_trend", *path_args, "--time-zone", "Asia/Kolkata"])
    trend_df = Outputs(spark, tmp_path / "out").table("live_daily_trend").read()
    assert collect_by_key(trend_df, "date", "total_cis") == {
        datetime.date(2026, 1, 6): 1.8
    }
    cli.main(["files", "live_daily_trend", "--out", str(tmp_path / "out")])
    assert capsys.readouterr().out.split() == trend_df.inputFiles()
