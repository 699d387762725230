"""Tests for persisting and updating tables, batch logs, the catalog and daily inventories."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakecensus import inventory
from lakecensus.jobs.catalog_store import CatalogStore
from lakecensus.jobs.daily_inventory import DailyInventory
from lakecensus.operators.catalog import catalog_records
from lakecensus.sources import files
from lakecensus.sources.batch_log import BatchLog
from lakecensus.sources.stored_table import StoredTable
from lakecensus.sources.workspace import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from tests.support import assert_same_rows, file_mtimes, session_settings


def create_unit_totals_df(spark, num_keys):
    return spark.range(0, num_keys, 1, 1).selectExpr("id AS key", "1L AS total")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def make_timestamp(day):
    return datetime.datetime(2025, 1, day)


def test_merge_rewrites_only_affected_buckets_and_skips_replayed_batches(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), ["key"], buckets=4)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(create_unit_totals_df(spark, 40), add_up, batch_no=0)
    files_before = set(table.read().inputFiles())
    table.merge(create_unit_totals_df(spark, 1), add_up, batch_no=1)
    assert len(files_before - set(table.read().inputFiles())) == 1

    reopened = StoredTable(spark, str(tmp_path), ["key"], buckets=99)
    reopened.merge(create_unit_totals_df(spark, 1), add_up, batch_no=1)
    reopened.merge(create_unit_totals_df(spark, 0), add_up, batch_no=2)
    reopened.merge(create_unit_totals_df(spark, 2), add_up, batch_no=3)
    assert_same_rows(
        reopened.read(), [(0, 3), (1, 2), *((key, 1) for key in range(2, 40))]
    )


def test_failed_merge_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.merge(create_unit_totals_df(spark, 3), add_up)
    with pytest.raises(PySparkException):
        table.merge(
            create_unit_totals_df(spark, 3),
            lambda rows: rows.selectExpr("key", "1 DIV key AS total"),
        )
    assert_same_rows(table.read(), create_unit_totals_df(spark, 3))


def test_table_vacuums_only_old_versions_written_by_same_instance(spark, tmp_path):
    StoredTable(spark, str(tmp_path), ["key"]).merge(
        create_unit_totals_df(spark, 1), add_up
    )
    table = StoredTable(spark, str(tmp_path), ["key"])
    for _ in range(3):
        table.merge(create_unit_totals_df(spark, 1), add_up)
    versions = {
        path.parent.name.split("-")[0] for path in tmp_path.glob("data/*/bucket=*")
    }
    assert versions == {"v1", "v3", "v4"} and len(list(tmp_path.glob("data/*"))) == 3
    assert sorted(int(path.stem) for path in tmp_path.glob("commits/0*")) == [1, 3, 4]


def test_batch_log_appends_each_batch_exactly_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(create_unit_totals_df(spark, 1), 0)
    with pytest.raises(PySparkException):
        log.append(
            create_unit_totals_df(spark, 2).selectExpr("key", "1 DIV key AS total"), 1
        )
    log.append(create_unit_totals_df(spark, 2), 1)
    log.append(create_unit_totals_df(spark, 2), 1)
    assert_same_rows(log.read(), [(0, 1), (0, 1), (1, 1)])


def test_catalog_store_handles_out_of_order_batches(spark, tmp_path):
    def create_batch_df(*records):
        schema = "record_id long, scanned_at timestamp_ntz, field_path string, sample_data string"
        df = spark.createDataFrame(records, schema).coalesce(1)
        return df.selectExpr("*", "1L AS dataset_id", "'StringType' AS data_type")

    store = CatalogStore(spark, str(tmp_path))
    second_scan_df = create_batch_df(
        (1, make_timestamp(2), ".a", "first try"), (2, make_timestamp(2), ".a", "retry")
    )
    store.load(second_scan_df)
    assert store.read().first().is_current
    store.load(
        create_batch_df(
            (3, make_timestamp(3), ".b", ""), (4, make_timestamp(3), ".c", None)
        )
    )
    store.load(
        create_batch_df(
            (5, make_timestamp(1), ".a", "late"), (6, make_timestamp(1), ".b", "late")
        )
    )
    store.load(second_scan_df)
    assert_same_rows(
        store.read().drop("dataset_id", "data_type"),
        [
            (".a", make_timestamp(1), make_timestamp(2), "retry", False),
            (".b", make_timestamp(1), make_timestamp(3), "late", True),
            (".c", make_timestamp(3), make_timestamp(3), "", True),
        ],
    )


def test_incremental_load_writes_only_batch_rows_and_compaction_preserves_data(
    spark, tmp_path
):
    def create_records_df(num_rows, scan_day):
        return spark.range(num_rows).selectExpr(
            "id AS record_id",
            "id % 30 AS dataset_id",
            f"TIMESTAMP_NTZ '{make_timestamp(scan_day)}' AS scanned_at",
            "'.f' || id AS field_path",
            "'StringType' AS data_type",
            "'x' AS sample_data",
        )

    def count_rows_written(action):
        mtimes_before = file_mtimes(tmp_path)
        action()
        written_files = [
            path for path, _ in file_mtimes(tmp_path).items() - mtimes_before.items()
        ]
        return sum(
            pq.read_metadata(path).num_rows
            for path in written_files
            if path.suffix == ".parquet"
        )

    store = CatalogStore(spark, str(tmp_path))
    store.load(create_records_df(6000, 1))
    store.compact()
    assert count_rows_written(lambda: store.load(create_records_df(30, 2))) == 30
    rows_before_compaction = store.read().collect()
    assert sum(row.is_current for row in rows_before_compaction) == 30
    assert count_rows_written(store.compact) == 6000
    assert_same_rows(store.read(), rows_before_compaction)


def test_catalog_store_loads_inventory_records(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    store.load(
        catalog_records(
            inventory(spark.sql("SELECT 1 AS id, 1980 AS dob")), 7, make_timestamp(1)
        )
    )
    store.load(
        catalog_records(inventory(spark.sql("SELECT 2 AS id")), 7, make_timestamp(2))
    )
    assert_same_rows(
        store.read(),
        [
            (7, ".id", "IntegerType", make_timestamp(1), make_timestamp(2), "2", True),
            (
                7,
                ".dob",
                "IntegerType",
                make_timestamp(1),
                make_timestamp(1),
                "1980",
                False,
            ),
        ],
    )


def test_daily_rebuild_overwrites_only_target_partition(spark, tmp_path):
    def create_records_df(*rows):
        return spark.createDataFrame(rows, "id long, at timestamp_ntz, dob int")

    initial_df = create_records_df(
        (1, make_timestamp(1), None),
        (1, make_timestamp(1), None),
        (2, make_timestamp(2), 1980),
    )
    job = DailyInventory(
        spark, initial_df.schema, "id", str(tmp_path / "data"), str(tmp_path / "out")
    )
    job.land(initial_df, "at")
    job.build()
    job.land(
        create_records_df((3, make_timestamp(1), 1990), (4, make_timestamp(2), 1991)),
        "at",
    )
    day2_mtimes = file_mtimes(tmp_path / "out" / "ingest_day=2025-01-02")
    job.build(job.days()[0])

    assert day2_mtimes and day2_mtimes == file_mtimes(
        tmp_path / "out" / "ingest_day=2025-01-02"
    )
    assert_same_rows(
        job.read(),
        [
            (make_timestamp(1).date(), ".id", 2, 1, "N"),
            (make_timestamp(1).date(), ".dob", 1, 3, "Y"),
            (make_timestamp(2).date(), ".id", 1, 2, "N"),
            (make_timestamp(2).date(), ".dob", 1, 2, "Y"),
        ],
    )


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(create_unit_totals_df(spark, 2), "test")
    assert Path(materialized_df.inputFiles()[0].removeprefix("file://")).is_relative_to(
        tmp_path
    )


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope(spark):
        scoped_dir = scratch_folder(spark, "inside")
    assert files.exists(spark, unscoped_dir) and not files.exists(spark, scoped_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
