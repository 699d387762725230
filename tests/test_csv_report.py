"""Tests that writing and reading CSV reports preserves every value."""

import random

import pytest

from lakecensus.plans.reports import masked_report_by_system, report_csv_export
from lakecensus.sources import files
from lakecensus.sources.csv_report import (
    read_csv,
    write_csv,
    write_csv_folders,
    write_joined_csv,
)
from tests.support import assert_same_rows, csv_rows, session_settings


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    fragments = [*'"\\;,\n\r \t#aé😀\ufeff\0', "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(6000)]
    rows = [
        *zip(texts[::2], texts[1::2]),
        ("x" * 100_000, "null"),
        ("a", "b"),
        ("\\N", '""'),
    ]
    df = spark.createDataFrame([*rows, (None, None)], "a string, b string")
    write_csv(df, str(tmp_path), ";", single_file=True)
    assert_same_rows(read_csv(spark, str(tmp_path), ["a", "b"], ";"), [*rows, ("", "")])
    assert_same_rows(csv_rows(tmp_path, ";")[1], [*rows, ("", "")])


def test_single_file_is_written_and_read_in_parallel(spark, tmp_path):
    rng = random.Random(4)
    fragments = [*'"\\;,\n\r \t#aé😀\ufeff\0', "\r\n", '";"', '"\n"']
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(4000)]
    rows = [
        *zip(texts[::2], texts[1::2]),
        ('"a";"b"\n' * 9000, "x" * 20_000),
        ("a", "b"),
    ]
    df = spark.createDataFrame([*rows, (None, None)], "a string, b string").repartition(
        5
    )
    (tmp_path / "stale.csv").write_text("left by an earlier run")
    write_joined_csv(df, str(tmp_path), ";")

    assert len(list(tmp_path.glob("[!_.]*"))) == 1
    header, written_rows = csv_rows(tmp_path, ";")
    assert header == ["a", "b"]
    assert_same_rows(written_rows, [*rows, ("", "")])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        parsed = read_csv(spark, str(tmp_path), header, ";")
        parsed = parsed.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_same_rows([row[:2] for row in parsed], written_rows)
    assert len({row.task for row in parsed}) > 5


@pytest.fixture
def joining_store(spark):
    """Use Hadoop's RawLocalFileSystem, which has no checksums and supports file concatenation."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    overrides = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    original_settings = {key: hadoop_conf.get(key) for key in overrides}
    for key, value in overrides.items():
        hadoop_conf.set(key, value)
    yield
    for key, value in original_settings.items():
        hadoop_conf.unset(key) if value is None else hadoop_conf.set(key, value)


def assert_joins_into_one_file(spark, parent_dir):
    report_dir = parent_dir / "report"
    write_joined_csv(spark.range(0, 100, 1, 5).filter("id >= 30"), str(report_dir))
    assert list(parent_dir.iterdir()) == [report_dir]
    assert [file.name for file in report_dir.glob("[!_.]*")] == ["report.csv"]
    lines = (report_dir / "report.csv").read_text().splitlines()
    assert lines == [f'"{value}"' for value in ["id", *range(30, 100)]]


def test_native_concat_avoids_copying_part_files(
    spark, tmp_path, joining_store, monkeypatch
):
    monkeypatch.setattr(
        files, "join_files", lambda *_: pytest.fail("the parts were copied")
    )
    assert_joins_into_one_file(spark, tmp_path)


def test_falls_back_to_copying_part_files_when_concat_fails(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "can_concat", lambda *_: True)
    assert_joins_into_one_file(spark, tmp_path)


def test_writes_one_partition_per_value_and_overwrites_all_on_rerun(spark, tmp_path):
    def write_and_read_back(*systems):
        df = spark.createDataFrame([(system,) for system in systems], "system string")
        write_csv_folders(df, str(tmp_path), "system")
        return sorted(
            csv_rows(partition_dir)[1] for partition_dir in tmp_path.glob("owner=*")
        )

    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert len(write_and_read_back(None, "", "(null)", " ", "a/b", "é", "A")) == 7
        assert write_and_read_back("B", "B") == [[("B",), ("B",)]]


def test_catalog_export_writes_single_file(spark, small_lake, tmp_path):
    report_df = report_csv_export(spark, small_lake, str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 1
    header, rows = csv_rows(tmp_path, ";")
    assert header == report_df.columns
    assert_same_rows(report_df, rows)


def test_masked_report_files_match_masked_rows(spark, odd_lake, tmp_path):
    report_df = masked_report_by_system(spark, odd_lake, str(tmp_path))
    expected_df = report_df.selectExpr(
        *(f"coalesce(string({name}), '')" for name in report_df.columns)
    )
    rows = csv_rows(tmp_path)[1]
    assert_same_rows(rows, expected_df)
    assert {sample for *_, sample, masked in rows if masked == "true"} == {"***"}
