"""Tests for the report job: skipping failed datasets, resuming, publishing, and the CLI."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lakecensus import (
    Dataset,
    Keywords,
    Labels,
    Manifest,
    Mode,
    inventory,
    run_manifest,
)
from lakecensus.cli import main
from lakecensus.jobs import lake_report
from lakecensus.jobs.lake_report import LakeRun
from lakecensus.operators.inventory import REPORT_COLUMNS
from lakecensus.sources.datasets import UnreadableDataset, read_dataset, write_dataset
from tests.support import assert_same_rows, csv_rows, file_mtimes


def make_manifest_entry(file_type, path, budget=100):
    return Dataset(file_type, Labels("sat", None, path and str(path), "SYS"), budget)


@pytest.fixture(scope="module")
def datasets(spark, tmp_path_factory):
    """Write one synthetic passenger record as Parquet and Avro and return both manifest entries."""
    data_dir = tmp_path_factory.mktemp("datasets")
    passenger_df = spark.sql(
        "SELECT 1 AS id, struct('Ana' AS firstName) AS passName, 1.5D AS height"
    )
    for file_type in ("parquet", "avro"):
        write_dataset(passenger_df, file_type, str(data_dir / file_type))
    return make_manifest_entry("parquet", data_dir / "parquet"), make_manifest_entry(
        "avro", data_dir / "avro"
    )


@pytest.fixture
def scanned(monkeypatch):
    """Record the file type of each dataset scanned during a test."""
    file_types = []
    original_scan = lake_report.scan_dataset

    def record_scan(spark, dataset, *settings):
        file_types.append(dataset.file_type)
        return original_scan(spark, dataset, *settings)

    monkeypatch.setattr(lake_report, "scan_dataset", record_scan)
    return file_types


def test_report_is_single_quoted_csv_in_manifest_order(
    spark, datasets, tmp_path, scanned
):
    (tmp_path / "stale.csv").write_text("left by an earlier run")
    parquet, avro = datasets
    run_manifest(spark, Manifest((parquet, avro, parquet), str(tmp_path), "|"))

    (report_file,) = tmp_path.glob("*.csv")
    lines = report_file.read_text().splitlines()
    assert lines[0] == "|".join(f'"{name}"' for name in REPORT_COLUMNS)
    assert lines[3] == (
        f'"sat"|""|"{parquet.path}"|"SYS"|"firstName"|"passName.firstName"|"Ana"|"StringType"|"Y"'
    )
    paths = [row[2] for row in csv_rows(tmp_path, "|")[1]]
    assert paths == [parquet.path] * 3 + [avro.path] * 3 + [parquet.path] * 3
    assert sorted(scanned) == ["avro", "parquet"]


def test_failing_entries_are_logged_and_skipped(spark, datasets, tmp_path, caplog):
    valid_entry = datasets[0]
    # Deliberately corrupt copies: one has no footer, the other has pages that fail only when read.
    content = next(Path(valid_entry.path).glob("*.parquet")).read_bytes()
    (tmp_path / "cut.parquet").write_bytes(content[: len(content) // 2])
    (tmp_path / "garbled.parquet").write_bytes(
        content[:4] + b"\xff" * 60 + content[64:]
    )
    expected_reasons = {
        make_manifest_entry("parquet", tmp_path / "absent", None): "missing",
        make_manifest_entry("avro", None): "missing",
        make_manifest_entry("parquet", tmp_path / "cut.parquet"): "unreadable",
        valid_entry: None,
        make_manifest_entry("parquet", tmp_path / "garbled.parquet"): "unreadable",
        make_manifest_entry("avro", valid_entry.path): "unreadable",
        make_manifest_entry("parquet", valid_entry.path, -1): "bad_budget",
    }
    with caplog.at_level(logging.WARNING, "lakecensus"):
        result = run_manifest(
            spark, Manifest(tuple(expected_reasons), str(tmp_path / "report"))
        )

    assert [outcome.reason for outcome in result.outcomes] == list(
        expected_reasons.values()
    )
    assert all(
        bool(outcome.error_text) == bool(outcome.reason) for outcome in result.outcomes
    )
    counts_df = result.summary().select("status", "report_rows")
    assert_same_rows(counts_df, [("reported", 3)] + [("skipped", 0)] * 6)
    assert len(csv_rows(tmp_path / "report")[1]) == 3
    assert caplog.text.count("skipped as") == 6
    assert "left out .height of type DoubleType" in caplog.text


def test_cluster_failure_aborts_run(spark, datasets, tmp_path, monkeypatch):
    def simulate_executor_loss(*_):
        return spark.range(1).selectExpr(
            "string(raise_error('ExecutorLostFailure')) AS name"
        )

    monkeypatch.setattr(lake_report, "scan_dataset", simulate_executor_loss)
    with pytest.raises((PySparkException, Py4JJavaError), match="ExecutorLostFailure"):
        run_manifest(spark, Manifest(datasets, str(tmp_path / "report")))
    assert not (tmp_path / "report").exists()


def test_write_failure_aborts_run_and_preserves_previous_report(
    spark, datasets, tmp_path
):
    manifest = Manifest(datasets, str(tmp_path / "report"))
    run_manifest(spark, manifest)
    mtimes_before = file_mtimes(tmp_path / "report")
    (tmp_path / "progress").mkdir()
    (tmp_path / "progress" / "inventories").write_text(
        "a file where a folder is needed"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        run_manifest(spark, replace(manifest, progress_path=str(tmp_path / "progress")))
    assert file_mtimes(tmp_path / "report") == mtimes_before


def test_corrupt_dataset_is_skipped_even_if_path_contains_cluster_error_names(
    spark, datasets, tmp_path
):
    # Deliberately corrupt or empty dataset directories.
    (corrupt_dir := tmp_path / "FetchFailedEvents-OutOfMemoryError").mkdir()
    (corrupt_dir / "part-0").write_text("neither format")
    (empty_dir := tmp_path / "empty").mkdir()
    content = next(Path(datasets[1].path).glob("*.avro")).read_bytes()
    (tmp_path / "garbled.avro").write_bytes(content[:-30] + b"\xff" * 30)
    unreadable = [
        make_manifest_entry(fmt, path)
        for fmt in ("avro", "parquet")
        for path in (corrupt_dir, empty_dir)
    ]
    entries = (
        *unreadable,
        make_manifest_entry("avro", tmp_path / "garbled.avro"),
        datasets[0],
    )
    result = run_manifest(
        spark, Manifest(entries, str(tmp_path / "report"), concurrent_scans=2)
    )
    assert [outcome.reason for outcome in result.outcomes] == ["unreadable"] * 5 + [
        None
    ]


def test_merges_avro_schemas_across_files(spark, tmp_path):
    def add_batch_and_reload(batch_name, columns):
        write_dataset(
            spark.sql(f"SELECT {columns}"), "avro", f"{tmp_path}/a b/batch={batch_name}"
        )
        return read_dataset(spark, "avro", f"{tmp_path}/a b")

    add_batch_and_reload(
        "old", "1 AS id, 'Ana' AS first_name, array(struct(1 AS age)) AS pax"
    )
    merged_df = add_batch_and_reload(
        "new",
        "2L AS id, 'a@b.example' AS login_email, array(struct(1980 AS dob)) AS pax",
    )
    inventory_df = inventory(merged_df, order_by="id", mode=Mode.FULL)
    samples = dict(inventory_df.select("name", "SAMPLE_DATA").collect())
    assert samples.items() >= {
        (".id", "1"),
        (".first_name", "Ana"),
        (".login_email", "a@b.example"),
        (".pax.age", "1"),
        (".pax.dob", "1980"),
        (".batch", "old"),
    }
    with pytest.raises(UnreadableDataset, match="both"):
        add_batch_and_reload("bad", "'one' AS id")


def test_samples_are_masked_in_report_and_progress_files(spark, datasets, tmp_path):
    report_path = str(tmp_path / "report")
    progress_path = str(tmp_path / "progress")
    run_manifest(
        spark,
        Manifest(datasets, report_path, progress_path=progress_path, mask_samples=True),
    )
    assert [row[6] for row in csv_rows(report_path)[1]] == ["1", "", "***"] * 2
    saved_df = spark.read.parquet(f"{progress_path}/inventories/*")
    assert {row.SAMPLE_DATA for row in saved_df.collect()} == {"1", "", "***"}


def test_empty_manifest_produces_empty_report(spark, tmp_path):
    result = run_manifest(spark, Manifest((), str(tmp_path)))
    assert (result.report.columns, result.report.collect()) == (
        list(REPORT_COLUMNS),
        [],
    )
    assert csv_rows(tmp_path) == (list(REPORT_COLUMNS), [])


def test_interrupted_run_resumes(spark, datasets, tmp_path, monkeypatch, scanned):
    report_path = tmp_path / "report"
    progress_path = tmp_path / "progress"
    manifest = Manifest(datasets, str(report_path), progress_path=str(progress_path))

    def interrupt(*_):
        raise KeyboardInterrupt

    first_run = LakeRun(spark, manifest)
    first_run.settle([0])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(lake_report.files, "create_text", interrupt)
        first_run.finish()
    assert (
        list(progress_path.glob("inventories/entry1-*/*.parquet"))
        and not report_path.exists()
    )

    scanned.clear()
    resumed = run_manifest(spark, manifest)
    assert scanned == ["avro"]
    assert [outcome.finished_in_run for outcome in resumed.outcomes] == [1, 2]

    mtimes_before = file_mtimes(tmp_path)
    assert run_manifest(spark, manifest).outcomes == resumed.outcomes
    assert scanned == ["avro"] and file_mtimes(tmp_path) == mtimes_before

    run_manifest(spark, Manifest(datasets, str(tmp_path / "unbroken")))
    assert csv_rows(report_path) == csv_rows(tmp_path / "unbroken")


def test_changed_settings_trigger_rescan(spark, datasets, tmp_path, scanned):
    manifest = Manifest(
        datasets[:1], str(tmp_path / "report"), progress_path=str(tmp_path / "p")
    )
    run_manifest(spark, manifest)
    run_manifest(spark, replace(manifest, keywords=Keywords.parse("id", "id", None)))
    assert scanned == ["parquet", "parquet"]
    assert [row[-1] for row in csv_rows(tmp_path / "report")[1]] == ["Y", "-", "N"]


@pytest.mark.parametrize(
    ("option", "file_type", "status"),
    [("-c", "avro", 0), ("--INVENTORY_CONFIG_FILE", "avro", 0), ("-c", "av", 1)],
)
def test_command_line(spark, datasets, tmp_path, option, file_type, status):
    manifest_path = tmp_path / "manifest.yaml"
    manifest_path.write_text(f"""
        files:
          - {{fileType: parquet, modelledPath: {datasets[0].path}, recordsToscan: 1}}
          - {{fileType: {file_type}, modelledPath: {datasets[1].path}, recordsToscan: 1}}
        outputPath: {tmp_path}/report
        """)
    assert main([option, str(manifest_path)]) == status
    assert len(csv_rows(tmp_path)[1]) == (0 if status else 6)


def test_command_line_fails_without_manifest(spark, tmp_path):
    assert main(["-c", str(tmp_path / "absent.yaml")]) == 1
    with pytest.raises(SystemExit) as exc_info:
        main([])
    assert exc_info.value.code == 1
