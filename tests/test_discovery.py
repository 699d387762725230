"""Tests for dataset discovery in a data lake directory."""

from lakecensus import load_manifest
from lakecensus.jobs.discovery import discover_and_report, find_datasets
from lakecensus.sources.datasets import write_dataset
from tests.support import assert_same_rows, csv_rows


def test_discovers_datasets_by_file_content_and_directory_layout(
    spark, tmp_path, caplog
):
    root = tmp_path / "_a lake" / "zone=raw"

    def write_data_file(subdir, file_type, columns="id", num_rows=2):
        staging_dir = tmp_path / f"draft{len(list(tmp_path.iterdir()))}"
        df = spark.range(0, num_rows, 1, 1).selectExpr(*columns.split(","))
        write_dataset(df, file_type, str(staging_dir))
        (root / subdir).mkdir(parents=True, exist_ok=True)
        next(staging_dir.glob("part-*")).rename(
            root / subdir / f"{staging_dir.name}.txt"
        )

    write_data_file("a/b+c [1]/year=1/day=x y", "avro", "id,id AS dob")
    write_data_file("a/b+c [1]/year=2/day=z", "avro", "id,struct(id AS num) AS phone")
    write_data_file("a", "parquet")
    write_data_file("both", "parquet")
    write_data_file("both", "avro", "id AS other")
    write_data_file("retyped", "parquet")
    write_data_file("retyped", "parquet", "string(id) AS id,id AS dob")
    write_data_file("no rows", "parquet", num_rows=0)
    write_data_file("a/_tmp=1", "parquet")
    write_data_file(".trash/old", "avro")
    (root / "notes.parquet").write_text("not what its name says")

    discovered = discover_and_report(spark, str(root), str(tmp_path / "out"))
    assert_same_rows(
        discovered,
        [
            ("a/b+c [1]", "avro", "year,day", 4, 4, 2),
            ("a", "parquet", "", 2, 1, 0),
            ("both", "mixed", "", 4, 2, 0),
            ("retyped", "parquet", "", 4, 2, 1),
        ],
    )
    assert len(load_manifest(spark, str(tmp_path / "out/manifest.yaml")).datasets) == 3
    assert (
        "both: left out" in caplog.text
        and "retyped: skipped as unreadable" in caplog.text
    )
    reported_fields = {(row[2], row[5]) for row in csv_rows(tmp_path / "out/report")[1]}
    assert reported_fields >= {
        ("a", "id"),
        ("a/b+c [1]", "dob"),
        ("a/b+c [1]", "phone.num"),
    }


def test_empty_lake_has_no_datasets(spark, tmp_path):
    assert find_datasets(spark, str(tmp_path)) == []
