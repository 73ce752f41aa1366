"""Tests for the command-line interface."""

from datetime import date

import pytest

from curbside import cli
from curbside.jobs import find_jobs
from tests.support import to_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == find_jobs().keys()


def test_run_uses_as_of_date_and_saves_result(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    options = ["--input", awkward_dir, "--as-of", "2025-09-29", "--save", output_dir]
    cli.main(["run", "fleet_revenue_daily", *options])
    assert to_sorted_tuples(spark.read.parquet(output_dir), "day") == [
        (date(2025, 7, 1),)
    ]


@pytest.mark.parametrize(
    "arguments", [["nonsense"], ["rating_bands", "--as-of", "2025-01-01"]]
)
def test_run_rejects_unknown_job_or_unsupported_option(awkward_dir, arguments):
    with pytest.raises(SystemExit, match=arguments[0]):
        cli.main(["run", *arguments, "--input", awkward_dir])


def test_builds_compacts_audits_and_queries_warehouse(spark, inputs, warehouse, capsys):
    inputs.add("truck", [{"truck_id": "a"}])
    inputs.add(
        "order_header", [{"truck_id": "a", "order_ts": "2025-06-30", "total": "12.34"}]
    )
    warehouse_args = ["--warehouse", warehouse.root]
    cli.main(
        ["platform", "--input", inputs.path, *warehouse_args, "--database", "fleet"]
    )
    assert to_sorted_tuples(spark.table("fleet.top_trucks"), "window_days") == [
        (7,),
        (30,),
        (90,),
    ]
    cli.main(["compact", *warehouse_args, "--database", "fleet"])
    assert spark.table("fleet.telemetry_lake").isEmpty()
    cli.main(["audit", "--input", inputs.path, *warehouse_args, "--database", "fleet"])
    cli.main(["ask", "What were sales today?", "--input", inputs.path, *warehouse_args])
    assert "12.34" in capsys.readouterr().out
