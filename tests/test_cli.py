"""Tests for running jobs by name from the CLI and the job catalog."""

import pytest

from pinmap import cli
from pinmap.plans import catalog
from pinmap.sources.dataset import table_path
from tests import odd_dataset
from tests.shapefile_bytes import read_shapefile_folder


@pytest.mark.parametrize("job", catalog.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"usage: pinmap {job}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "no-such-job",
        "export-range in 01/01/2018 12/31/2019 0 0 1",
        "export-range in 01/01/2018 12/31/2019 west 0 1 1 out",
    ],
)
def test_cli_rejects_unknown_jobs_and_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_run_job_rejects_unknown_jobs_and_queries(spark, odd_data):
    with pytest.raises(ValueError, match="unknown job"):
        catalog.run_job(spark, "no-such-job")
    with pytest.raises(ValueError, match="unknown query"):
        catalog.run_job(spark, "query", "no_such_query", odd_data)


@pytest.mark.usefixtures("spark")
def test_job_prints_preview_and_metrics(odd_data, tmp_path, capsys):
    bounds = "01/01/2018 12/31/2019 -88 41 -87.5 42".split()
    input_path = table_path(odd_data, "incidents")
    cli.main(
        ["export-range", input_path, *bounds, f"{tmp_path}/out", "--whole-end-day"]
    )
    header, *preview, total = capsys.readouterr().out.splitlines()
    assert header.split() == ["x", "y", "CaseNumber", "Date"]
    assert len(preview) == 20 and total.startswith("total: ")


@pytest.mark.usefixtures("spark")
def test_cli_passes_options_to_job(odd_data, tmp_path):
    cli.main(
        [
            "export-layer",
            table_path(odd_data, "parcels"),
            f"{tmp_path}/out",
            "--file-sets=2",
        ]
    )
    assert len(list(tmp_path.glob("out/*.shp"))) == 2
    assert len(read_shapefile_folder(tmp_path / "out")) == len(odd_dataset.PARCELS)


def test_cli_runs_queries_and_streaming_jobs(spark, odd_data, tmp_path):
    cli.main(
        ["query", "incident_extent", odd_data, "--output-path", f"{tmp_path}/extent"]
    )
    assert spark.read.parquet(f"{tmp_path}/extent").first().row_count == len(
        odd_dataset.INCIDENTS
    )
    cli.main(
        [
            "stream-latest",
            table_path(odd_data, "incident_updates"),
            f"{tmp_path}/latest",
        ]
    )
    assert list(tmp_path.glob("latest/*.full/_SUCCESS"))
