"""Tests that streaming jobs recover from a crash between a batch write and checkpoint commit."""

import datetime
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from lakecensus.streaming.catalog import DatasetStatus, NewFieldAlerts
from lakecensus.streaming.job import backfill, file_stream, deduplicate_stream
from lakecensus.streaming.records import DailyPersonalCounts, LiveInventory
from tests.support import assert_same_rows, session_settings

MESSAGE_SCHEMA = (
    "id long, at timestamp_ntz, system string, contacts array<map<string,string>>"
)
RECORD_SCHEMA = (
    "dataset_id long, scanned_at timestamp_ntz, field_path string, data_type string"
)
JANUARY = datetime.datetime(2025, 1, 1)
MARCH = datetime.datetime(2025, 3, 1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_with_crash_and_replay(
    spark, base_dir, job_factory, schema, first_rows, second_rows
):
    """Process two batches, crash after writing the second, and replay it in a new job."""

    def append_to_source(rows):
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(str(base_dir / "inbox"), "append")
        return file_stream(spark, str(base_dir / "inbox"), df.schema)

    job = job_factory(str(base_dir / "job"))
    job.start(append_to_source(first_rows)).awaitTermination()

    def store_then_fail(batch_df, batch_id, original_store=job.store):
        original_store(batch_df, batch_id)
        raise OSError("made-up loss of the machine")

    job.store = store_then_fail
    stream_df = append_to_source(second_rows)
    with pytest.raises(StreamingQueryException, match="made-up loss"):
        job.start(stream_df).awaitTermination()

    restarted_job = job_factory(str(base_dir / "job"))
    restarted_job.start(stream_df).awaitTermination()
    return restarted_job


def test_live_inventory_recovers_from_crash(spark, tmp_path):
    job = run_with_crash_and_replay(
        spark,
        tmp_path,
        lambda job_dir: LiveInventory(spark, job_dir, "id", "system"),
        MESSAGE_SCHEMA,
        [(5, None, None, [{"email": "later", "fax": "kept"}])],
        [
            (2, None, None, [{"email": "first", "fax": "x"}, {"fax": None}]),
            (9, None, None, None),
        ],
    )
    assert_same_rows(
        job.read(),
        [
            (None, ".id", "2", 2, "N"),
            (None, ".contacts.email", "first", 2, "Y"),
            (None, ".contacts.fax", "kept", 5, "N"),
        ],
    )


def test_daily_personal_counts_recovers_from_crash(spark, tmp_path):
    duplicate_row = (1, JANUARY, "A", [{"email": ""}, {"email": "x"}])
    undated_row = (3, None, "A", None)
    job = run_with_crash_and_replay(
        spark,
        tmp_path,
        lambda job_dir: DailyPersonalCounts(spark, job_dir, "id", "at", "system"),
        MESSAGE_SCHEMA,
        [duplicate_row, duplicate_row, (2, MARCH, None, [{"email": None, "fax": "x"}])],
        [duplicate_row, (4, JANUARY, "A", []), undated_row],
    )
    assert_same_rows(
        job.read(), [(JANUARY.date(), "A", 2, 1, 2), (MARCH.date(), None, 1, 0, 0)]
    )
    assert_same_rows(job.quarantine.read(), [undated_row])


def test_new_field_alerts_recovers_from_crash(spark, tmp_path):
    registry_df = spark.sql("SELECT 1L AS dataset_id, 'A' AS source_system")
    job = run_with_crash_and_replay(
        spark,
        tmp_path,
        lambda job_dir: NewFieldAlerts(spark, job_dir, registry_df),
        RECORD_SCHEMA,
        [(1, MARCH, ".dob", "IntegerType"), (2, MARCH, ".dob", "DateType")],
        [(1, JANUARY, ".dob", "StringType"), (2, JANUARY, ".dob", "LongType")],
    )
    assert_same_rows(job.read(), [(1, ".dob", MARCH, "A"), (2, ".dob", JANUARY, None)])


def test_dataset_status_recovers_from_crash(spark, tmp_path):
    dob_field = (".dob", "IntegerType")
    code_field = (".code", "StringType")
    job = run_with_crash_and_replay(
        spark,
        tmp_path,
        lambda job_dir: DatasetStatus(spark, job_dir),
        RECORD_SCHEMA,
        [(1, MARCH, *dob_field), (2, JANUARY, *dob_field), (3, MARCH, *code_field)],
        [
            (1, MARCH, *dob_field),
            (1, MARCH, *code_field),
            (2, MARCH, *code_field),
            (3, JANUARY, *dob_field),
        ],
    )
    assert_same_rows(job.read(), [(1, MARCH, 2, 1), (2, MARCH, 1, 0), (3, MARCH, 1, 0)])
    job.compact()
    latest_records = [
        (1, MARCH, *dob_field),
        *((dataset_id, MARCH, *code_field) for dataset_id in (1, 2, 3)),
    ]
    assert_same_rows(job.fields.read(), latest_records)


def test_auto_compaction_removes_superseded_scans(spark, tmp_path):
    job = DatasetStatus(spark, str(tmp_path))
    for batch_id in range(4):
        scanned_at_expr = f"TIMESTAMP_NTZ '2025-01-0{batch_id + 1}' AS scanned_at"
        fields_df = spark.range(50).selectExpr(
            "1L dataset_id", scanned_at_expr, "string(id) field_path"
        )
        job.store(fields_df.selectExpr("*", "'StringType' AS data_type"), batch_id)
        assert job.fields.read().count() <= 100


def test_late_arriving_older_scan_is_not_stored(spark, tmp_path):
    job = DatasetStatus(spark, str(tmp_path))
    latest_records = [(1, MARCH, f".field{i}", "StringType") for i in range(50)]
    for batch_id, records in enumerate(
        [latest_records, [(1, JANUARY, ".dob", "StringType")]]
    ):
        job.store(spark.createDataFrame(records, RECORD_SCHEMA), batch_id)
    assert_same_rows(job.fields.read(), latest_records)
    assert_same_rows(job.read(), [(1, MARCH, 50, 0)])


def test_backfill_uses_rocksdb_state_store_and_is_idempotent(spark, tmp_path):
    source_df = spark.createDataFrame(
        [(1, JANUARY, "A", None), (2, None, "A", None)], MESSAGE_SCHEMA
    )
    source_df.coalesce(1).write.parquet(path := str(tmp_path / "table"))
    for _ in range(2):
        job = DailyPersonalCounts(spark, str(tmp_path / "job"), "id", "at", "system")
        assert_same_rows(
            backfill(job, path, source_df.schema), [(JANUARY.date(), "A", 1, 0, 0)]
        )
        assert job.quarantine.read().count() == 1
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "job/progress/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplicate_stream_partially_aggregates_before_state_store(spark, tmp_path):
    for num_keys in (2, 3, 3):
        source_df = spark.range(0, 900, 1, 1).selectExpr(f"id % {num_keys} AS key")
        source_df.write.parquet(input_dir := str(tmp_path / "inbox"), "append")
    stream_df = deduplicate_stream(
        file_stream(spark, input_dir, source_df.schema, files_per_batch=1), ["key"]
    )
    writer = (
        stream_df.writeStream.format("memory")
        .queryName("sightings")
        .outputMode("update")
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert_same_rows(spark.table("sightings"), [(0,), (1,), (2,)])
    assert "partial_min" in query._jsq.explainInternal(False)


@pytest.mark.parametrize(("rows", "files"), [(0, 1), (20, 1), (20, 5)])
def test_backfill_processes_all_files_regardless_of_age(spark, tmp_path, rows, files):
    records = [(1, MARCH, f".field{i}", "StringType") for i in range(rows)]
    source_df = spark.createDataFrame(records, RECORD_SCHEMA)
    source_df.repartition(files).write.parquet(path := str(tmp_path / "table"))
    for age_years, file in enumerate(sorted(tmp_path.glob("table/*.parquet"))):
        mtime = time.time() - age_years * 365 * 86400
        os.utime(
            file.rename(file.with_name(f"{age_years} [a]+é.parquet")), (mtime, mtime)
        )

    result_df = backfill(
        DatasetStatus(spark, str(tmp_path / "job")), path, source_df.schema
    )
    assert_same_rows(result_df, [(1, MARCH, rows, 0)] if rows else [])
    assert len(list(tmp_path.glob("job/progress/commits/[0-9]"))) == (3 if rows else 1)


@pytest.mark.parametrize("files", [1, 5])
def test_backfill_resumes_after_failure(spark, tmp_path, files):
    class FailOnSecondBatchJob(DatasetStatus):
        def store(self, batch_df, batch_id):
            if batch_id == 1:
                raise OSError("made-up loss of the machine")
            super().store(batch_df, batch_id)

    source_df = spark.createDataFrame(
        [(1, MARCH, f".f{i}", "StringType") for i in range(40)], RECORD_SCHEMA
    )
    source_df.coalesce(1).repartition(files).write.parquet(
        path := str(tmp_path / "table")
    )
    with pytest.raises(StreamingQueryException, match="made-up loss"):
        backfill(
            FailOnSecondBatchJob(spark, str(tmp_path / "job")), path, source_df.schema
        )
    result_df = backfill(
        DatasetStatus(spark, str(tmp_path / "job")), path, source_df.schema
    )
    assert_same_rows(result_df, [(1, MARCH, 40, 0)])
