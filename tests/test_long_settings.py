"""Tests that manifest tables and keyword proposals have no row limit."""

from lakecensus.operators.rules import flag_changes, keyword_coverage
from lakecensus.plans.manifests import scheduled_datasets
from tests.support import assert_same_rows

ROW_COUNT = 12_000


def test_evaluates_many_keyword_sets(spark):
    proposals_df = spark.range(ROW_COUNT).selectExpr(
        "string(id) set_name",
        "'<' || id || '>' prfx_set",
        "'x' sfx_set",
        "'' par_att_set",
    )
    catalog_df = spark.sql(
        """SELECT 1L dataset_id, TIMESTAMP_NTZ '2025-01-01' scanned_at, 'StringType' data_type,
                  explode(array('.<7>x', '.<11999>.x', '.<8>')) AS field_path"""
    )
    changes_df = flag_changes(catalog_df, proposals_df).select(
        "set_name", "field_path", "new_flag"
    )
    assert_same_rows(changes_df, [("7", ".<7>x", "Y"), ("11999", ".<11999>.x", "Y")])
    coverage_df = (
        keyword_coverage(catalog_df, proposals_df).groupBy("matching_paths").count()
    )
    assert_same_rows(coverage_df, [(0, ROW_COUNT - 3), (1, 3), (2, ROW_COUNT)])


def test_reads_large_manifest_table(spark, tmp_path):
    label_columns = (
        "satellite_table",
        "message_type",
        "modelled_path",
        "source_system",
    )
    entries_df = spark.range(ROW_COUNT).selectExpr(
        "id entry_id",
        "'parquet' file_type",
        "1 records_to_scan",
        *(f"'x' {name}" for name in label_columns),
    )
    entries_df.write.parquet(str(tmp_path / "scan_manifest.parquet"))
    assert list(scheduled_datasets(spark, str(tmp_path))) == list(range(ROW_COUNT))
