"""DuckDB reference queries for the plans in ``reviews`` that can be expressed in SQL."""

from lakecensus.plans.shared_sql import (
    CURRENT_FIELDS,
    FIELD_FLAG,
    IS_CONTAINER,
    VERDICTS,
    is_personal,
)

REVIEWED_INVENTORY = f"""
WITH {CURRENT_FIELDS}, {VERDICTS},
judged AS (
    SELECT *, {FIELD_FLAG} AS rule_flag, verdict IS NOT NULL AND NOT {IS_CONTAINER} AS reviewed
    FROM current_fields LEFT JOIN verdicts USING (dataset_id, field_path)
)
SELECT dataset_id, field_path, data_type, rule_flag,
       if(reviewed, if(verdict, 'Y', 'N'), rule_flag) AS final_flag,
       if(reviewed, 'review', 'rule') AS decided_by
FROM judged
"""

RULE_ACCURACY = f"""
WITH {VERDICTS},
judged AS (SELECT *, {is_personal()} AS personal FROM verdicts)
SELECT source_system,
       count(*) FILTER (personal AND verdict) AS true_pos,
       count(*) FILTER (personal AND NOT verdict) AS false_pos,
       count(*) FILTER (NOT personal AND verdict) AS false_neg,
       count(*) FILTER (NOT personal AND NOT verdict) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM judged LEFT JOIN lake_datasets USING (dataset_id)
GROUP BY source_system
"""
