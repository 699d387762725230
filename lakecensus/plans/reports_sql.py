"""DuckDB reference queries for the plans in ``reports`` that can be expressed in SQL."""

from lakecensus.plans.shared_sql import (
    ATTRIBUTE,
    CURRENT_FIELDS,
    FIELD_FLAG,
    SOURCE_ELEMENT,
    is_personal,
)

REPORT_CSV_EXPORT = f"""
WITH {CURRENT_FIELDS}
SELECT coalesce(satellite_table, '') AS SATELLITE_TABLE,
       coalesce(message_type, '') AS MESSAGE_TYPE,
       coalesce(modelled_path, '') AS MODELLED_PATH,
       coalesce(source_system, '') AS SOURCE_SYSTEM,
       {ATTRIBUTE} AS ATTRIBUTE,
       {SOURCE_ELEMENT} AS SOURCE_ELEMENT,
       coalesce(sample_data, '') AS SAMPLE_DATA,
       data_type AS DATA_TYPE,
       {FIELD_FLAG} AS PERSONAL_DATA
FROM current_fields LEFT JOIN lake_datasets USING (dataset_id)
"""

MASKED_REPORT_BY_SYSTEM = f"""
WITH {CURRENT_FIELDS},
judged AS (
    SELECT *, {is_personal()} AND coalesce(sample_data, '') <> '' AS masked FROM current_fields
)
SELECT dataset_id, field_path, data_type, source_system, satellite_table,
       if(masked, '***', sample_data) AS sample_data, masked
FROM judged LEFT JOIN lake_datasets USING (dataset_id)
"""
