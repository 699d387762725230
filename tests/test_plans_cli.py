"""Tests for running plans by name from the CLI."""

import pytest

from lakecensus.plans.cli import all_plans, main
from tests.support import csv_rows


def test_all_plans_are_documented_and_listed_in_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(plan.__doc__ and name in help_text for name, plan in all_plans().items())


def test_writes_outputs_and_rejects_existing_output_dir(spark, small_lake, tmp_path):
    args = ["report_csv_export", small_lake, str(tmp_path / "out")]
    main(args)
    result_df = spark.read.parquet(str(tmp_path / "out" / "result"))
    assert result_df.count() == len(csv_rows(tmp_path / "out" / "files", ";")[1]) > 0
    with pytest.raises(SystemExit):
        main(args)
