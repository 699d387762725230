"""Compare plans with their DuckDB SQL equivalents on regular and edge-case tables."""

import pytest

from lakecensus.plans import (
    budgets,
    budgets_sql,
    catalog,
    catalog_sql,
    inventories,
    inventories_sql,
    lookalikes,
    lookalikes_sql,
    personal_values,
    personal_values_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    reviews,
    reviews_sql,
    rules,
    rules_sql,
    streams,
    streams_sql,
    structure,
    structure_sql,
)
from tests.support import assert_matches_sql, physical_plan, without_broadcasts

SQL_BY_PLAN = {
    budgets.bounded_sample: budgets_sql.BOUNDED_SAMPLE,
    budgets.row_budget_coverage: budgets_sql.ROW_BUDGET_COVERAGE,
    catalog.attribute_dictionary: catalog_sql.ATTRIBUTE_DICTIONARY,
    catalog.container_rollup: catalog_sql.CONTAINER_ROLLUP,
    catalog.exposure_rollup: catalog_sql.EXPOSURE_ROLLUP,
    catalog.field_history: catalog_sql.FIELD_HISTORY,
    catalog.id_key_path_collapse: catalog_sql.ID_KEY_PATH_COLLAPSE,
    catalog.manifest_validation: catalog_sql.MANIFEST_VALIDATION,
    catalog.scan_coverage: catalog_sql.SCAN_COVERAGE,
    catalog.schema_drift: catalog_sql.SCHEMA_DRIFT,
    catalog.type_conflicts: catalog_sql.TYPE_CONFLICTS,
    inventories.daily_partition_inventory: inventories_sql.DAILY_PARTITION_INVENTORY,
    lookalikes.approx_similar_datasets: lookalikes_sql.SIMILAR_DATASETS,
    lookalikes.dataset_families: lookalikes_sql.DATASET_FAMILIES,
    lookalikes.family_verdicts: lookalikes_sql.FAMILY_VERDICTS,
    personal_values.personal_value_spread: personal_values_sql.PERSONAL_VALUE_SPREAD,
    personal_values.subject_data_locator: personal_values_sql.SUBJECT_DATA_LOCATOR,
    personal_values.value_pattern_check: personal_values_sql.VALUE_PATTERN_CHECK,
    profiles.approx_length_quantiles: profiles_sql.LENGTH_QUANTILES,
    profiles.field_profile: profiles_sql.FIELD_PROFILE,
    reports.masked_report_by_system: reports_sql.MASKED_REPORT_BY_SYSTEM,
    reports.report_csv_export: reports_sql.REPORT_CSV_EXPORT,
    reviews.reviewed_inventory: reviews_sql.REVIEWED_INVENTORY,
    reviews.rule_accuracy: reviews_sql.RULE_ACCURACY,
    rules.catalog_reclassify: rules_sql.CATALOG_RECLASSIFY,
    rules.keyword_impact: rules_sql.KEYWORD_IMPACT,
    rules.keyword_lists: rules_sql.KEYWORD_LISTS,
    rules.midword_flag_suspects: rules_sql.MIDWORD_FLAG_SUSPECTS,
    rules.near_miss_attributes: rules_sql.NEAR_MISS_ATTRIBUTES,
    rules.pii_classify: rules_sql.PII_CLASSIFY,
    rules.pii_rule_evidence: rules_sql.PII_RULE_EVIDENCE,
    rules.unassessed_personal_fields: rules_sql.UNASSESSED_PERSONAL_FIELDS,
    rules.unflagged_sample_leaks: rules_sql.UNFLAGGED_SAMPLE_LEAKS,
    streams.stream_catalog_current: streams_sql.DATASET_STATUS,
    streams.stream_daily_personal_counts: streams_sql.DAILY_PERSONAL_COUNTS,
    streams.stream_inventory: streams_sql.FIRST_SAMPLES_BY_SYSTEM,
    structure.flatten_leaf_values: structure_sql.FLATTEN_LEAF_VALUES,
    structure.flatten_map_array: structure_sql.FLATTEN_MAP_ARRAY,
    structure.map_key_cap: structure_sql.MAP_KEY_CAP,
    structure.map_key_discovery: structure_sql.MAP_KEY_DISCOVERY,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_sql(spark, small_lake, plan):
    assert_matches_sql(plan(spark, small_lake), small_lake, SQL_BY_PLAN[plan])


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_sql_on_edge_cases_without_broadcast_joins(spark, odd_lake, plan):
    with without_broadcasts(spark):
        result_df = plan(spark, odd_lake)
        query_plan = physical_plan(result_df)
        assert_matches_sql(result_df, odd_lake, SQL_BY_PLAN[plan])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in query_plan
