"""Query and report on the current state of a stored field catalog.

A *catalog* has one row per field observed in a scan: ``record_id``, ``dataset_id``,
``scanned_at``, ``field_path``, ``sample_data`` and ``data_type``. A *register* has one row per
``dataset_id`` with its labels. The catalog can be heavily skewed toward a single dataset, so
these operators avoid shuffling all of a dataset's rows into one task.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    max_by,
    when,
    xxhash64,
)

from lakecensus.functions import paths
from lakecensus.functions.contacts import has_email, has_phone
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.types import is_assessed, is_container
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.inventory import MASK
from lakecensus.operators.partitioning import join_lookup

FIELD_KEY = ("dataset_id", "field_path", "data_type")
SCAN_KEY = ("dataset_id", "scanned_at")


def catalog_records(
    inventory: DataFrame, dataset_id: int, scanned_at: datetime.datetime
) -> DataFrame:
    """Convert a dataset's inventory into scan records that can be appended to a catalog."""
    fields = inventory.selectExpr(
        f"{int(dataset_id)}L AS dataset_id",
        f"TIMESTAMP_NTZ '{scanned_at.isoformat()}' AS scanned_at",
        "name AS field_path",
        "parent AS parent_name",
        "SAMPLE_DATA AS sample_data",
        "DATA_TYPE AS data_type",
    )
    # The ID is a content hash, so duplicates can be detected if a scan is appended twice.
    return fields.select(xxhash64(*fields.columns).alias("record_id"), "*")


def latest_records(catalog: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Return the records from each dataset's latest scan, including duplicates.

    ``labels`` has one row per ``dataset_id``. Its other columns are added to the result and are
    null for unmatched datasets. They are joined to the latest-scan lookup first to avoid a second
    large join.
    """
    latest_scans = catalog.groupBy("dataset_id").agg(
        F.max("scanned_at").alias("scanned_at")
    )
    if labels is None:
        return join_lookup(catalog, latest_scans, SCAN_KEY, "left_semi")
    return join_lookup(
        catalog, latest_scans.join(labels, "dataset_id", "left"), SCAN_KEY
    )


def current_fields(
    catalog: DataFrame, labels: DataFrame | None = None, *, with_sample: bool = False
) -> DataFrame:
    """Return the distinct fields from each dataset's latest scan.

    If ``with_sample`` is set, include each field's sample with the highest ``record_id``.
    """
    columns = list(
        dict.fromkeys([*FIELD_KEY, *(labels.columns if labels is not None else [])])
    )
    records = latest_records(catalog, labels)
    if not with_sample:
        return records.select(*columns).distinct()
    return records.groupBy(*columns).agg(
        max_by("sample_data", "record_id").alias("sample_data")
    )


def _labels(register: DataFrame, columns: Sequence[str]) -> DataFrame:
    return register.select("dataset_id", *columns)


def catalog_report(
    catalog: DataFrame, register: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Build the nine-column report of all current fields without rescanning any dataset."""
    labels = ["satellite_table", "message_type", "modelled_path", "source_system"]
    return current_fields(catalog, _labels(register, labels), with_sample=True).select(
        *(col(label).alias(label.upper()) for label in labels),
        paths.attribute("field_path").alias("ATTRIBUTE"),
        paths.source_element("field_path").alias("SOURCE_ELEMENT"),
        col("sample_data").alias("SAMPLE_DATA"),
        col("data_type").alias("DATA_TYPE"),
        keywords.field_flag().alias("PERSONAL_DATA"),
    )


def masked_fields(
    catalog: DataFrame, register: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return all current fields, replacing non-empty samples at personal paths with ``MASK``."""
    labels = ["source_system", "satellite_table"]
    has_sample = expr("coalesce(sample_data, '') != ''")
    return (
        current_fields(catalog, _labels(register, labels), with_sample=True)
        .withColumn("masked", has_sample & keywords.is_personal())
        .withColumn(
            "sample_data", when(col("masked"), MASK).otherwise(col("sample_data"))
        )
    )


def unassessed_fields(
    catalog: DataFrame, register: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return current leaf fields at personal paths that are unflagged only due to their type."""
    fields = current_fields(
        catalog, _labels(register, ["source_system", "modelled_path"])
    )
    return fields.filter(~is_assessed() & ~is_container() & keywords.is_personal())


def unflagged_contact_samples(
    catalog: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return unflagged paths whose current samples contain an email address or phone number.

    Masking is path-based, so these samples are exposed even in a masked report.
    """
    return (
        current_fields(catalog, with_sample=True)
        .filter(~keywords.is_personal())
        .groupBy("field_path")
        .agg(
            count("*").alias("fields"),
            count_if(has_email("sample_data")).alias("email_samples"),
            count_if(has_phone("sample_data")).alias("phone_samples"),
        )
        .filter("email_samples > 0 OR phone_samples > 0")
    )


def summarize_exposure(
    catalog: DataFrame, register: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Count fields and datasets with personal data at feed, source system and lake ``grain``.

    Fields are pre-aggregated per dataset. Each dataset belongs to one feed, so all subtotals are
    additive and no distinct count is needed.
    """
    metrics = [
        "fields",
        "assessed_fields",
        "personal_fields",
        "datasets",
        "personal_datasets",
    ]
    per_dataset = (
        current_fields(catalog)
        .groupBy("dataset_id")
        .agg(
            count("*").alias("fields"),
            count_if(is_assessed()).alias("assessed_fields"),
            count_if(is_assessed() & keywords.is_personal()).alias("personal_fields"),
        )
        .selectExpr(
            "*", "1 AS datasets", "int(personal_fields > 0) AS personal_datasets"
        )
        .join(
            _labels(register, ["source_system", "message_type"]), "dataset_id", "left"
        )
    )
    # Add a row of zeros so the rollup produces a grand total even when the catalog is empty.
    zero_row = constant_frame(
        catalog.sparkSession, [[0] * 5], **dict.fromkeys(metrics, "bigint")
    )
    grain = expr("decode(grouping_id(), 0, 'feed', 1, 'system', 'lake') AS grain")
    return (
        per_dataset.unionByName(zero_row, allowMissingColumns=True)
        .rollup("source_system", "message_type")
        .agg(grain, *(F.sum(name).alias(name) for name in metrics))
        .filter("datasets > 0 OR grain = 'lake'")
        .select("grain", "source_system", "message_type", *metrics)
    )


def container_contents(
    catalog: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Count the total and personal leaf fields in each current struct, array and map.

    Each leaf is exploded into its few ancestor paths, which avoids a pairwise comparison of the
    fields in a dataset.
    """
    fields = current_fields(catalog)
    leaf_counts = (
        fields.filter(~is_container())
        .withColumn("personal", is_assessed() & keywords.is_personal())
        .withColumn("field_path", explode(paths.self_and_ancestors("field_path")))
        .groupBy("dataset_id", "field_path")
        .agg(count("*").alias("leaves"), count_if("personal").alias("personal_leaves"))
    )
    containers = fields.filter(is_container())
    return containers.join(leaf_counts, ["dataset_id", "field_path"], "left").fillna(
        0, ["leaves", "personal_leaves"]
    )


def collapse_identifier_paths(catalog: DataFrame) -> DataFrame:
    """Group current fields by ``path_pattern``, which replaces identifier segments with ``*``."""
    return (
        current_fields(catalog)
        .groupBy(
            "dataset_id",
            paths.path_pattern("field_path").alias("path_pattern"),
            "data_type",
        )
        .agg(
            count("*").alias("paths"),
            bool_or(col("field_path").rlike(paths.IDENTIFIER_DIGITS)).alias(
                "collapsed"
            ),
        )
    )


def path_sets(catalog: DataFrame) -> DataFrame:
    """Return each dataset's current normalized paths as distinct ``(set_id, token)`` rows."""
    token = paths.normalize_path("field_path").alias("token")
    return (
        latest_records(catalog)
        .select(col("dataset_id").alias("set_id"), token)
        .distinct()
    )
