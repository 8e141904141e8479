"""End-to-end tests for the command-line interface."""

import re

import pytest

from skysift.cli import discover_dataset_jobs, main
from tests.samples import values


def test_lists_shows_and_writes_report(spark, odd_dataset, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_dataset_jobs())
    main(["run", "worst_flights", odd_dataset])
    assert "|place|flight_id" in capsys.readouterr().out
    main(["run", "worst_flights", odd_dataset, f"--out={tmp_path / 'worst'}"])
    assert spark.read.parquet(str(tmp_path / "worst")).count() == 7


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["run", "no_such_job", "data"],
        ["gold", "lake", "--rule=colour=blue"],
        ["gold", "lake", "--rule=min_samples=many"],
        ["ingest", "lake", "--option=lonely"],
        ["ingest", "lake", "--every=1 second", "--drain"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
