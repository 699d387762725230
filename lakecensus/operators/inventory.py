"""Build a DataFrame's inventory: field records with source labels and personal-data flags."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.paths import attribute, source_element
from lakecensus.functions.sql_text import literal
from lakecensus.functions.types import is_container
from lakecensus.operators.field_records import first_value_records, full_records
from lakecensus.operators.sampling import first_rows

# Inventory and report columns, in the order that downstream consumers expect.
INVENTORY_COLUMNS = (
    "name",
    "parent",
    "SAMPLE_DATA",
    "DATA_TYPE",
    "SATELLITE_TABLE",
    "SOURCE_ELEMENT",
    "ATTRIBUTE",
    "MESSAGE_TYPE",
    "MODELLED_PATH",
    "SOURCE_SYSTEM",
    "PERSONAL_DATA",
)
REPORT_COLUMNS = (
    "SATELLITE_TABLE",
    "MESSAGE_TYPE",
    "MODELLED_PATH",
    "SOURCE_SYSTEM",
    "ATTRIBUTE",
    "SOURCE_ELEMENT",
    "SAMPLE_DATA",
    "DATA_TYPE",
    "PERSONAL_DATA",
)
MASK = "***"


class Mode(str, Enum):
    """Strategy for discovering and sampling fields."""

    FIRST_VALUE = "firstValue"
    """Traverse each column's first non-null value; list strings, ints, bigints and containers."""

    FULL = "full"
    """List fields of every type and every map key in any row, sampling each independently."""


@dataclass(frozen=True)
class Labels:
    """Source metadata for a dataset, included in each of its report rows."""

    satellite_table: str | None = None
    message_type: str | None = None
    modelled_path: str | None = None
    source_system: str | None = None


def inventory(
    df: DataFrame,
    labels: Labels = Labels(),
    keywords: Keywords = DEFAULT_KEYWORDS,
    *,
    budget: int | None = None,
    order_by: str | None = None,
    mode: Mode = Mode.FIRST_VALUE,
) -> DataFrame:
    """List the fields of a DataFrame, with a sample, a type and a personal-data flag for each.

    Only the first ``budget`` rows are inspected, or all rows if it is ``None``. Rows are taken in
    ``order_by`` order, defaulting to scan order. The result has the ``INVENTORY_COLUMNS``.
    """
    records = field_records(first_rows(df, budget, order_by), order_by, mode)
    return label_records(records, labels, keywords).select(*INVENTORY_COLUMNS)


def field_records(df: DataFrame, order_by: str | None, mode: Mode) -> DataFrame:
    """Build field records from all rows of ``df`` using the given mode."""
    build_records = full_records if Mode(mode) is Mode.FULL else first_value_records
    return build_records(df, order_by)


def label_records(records: DataFrame, labels: Labels, keywords: Keywords) -> DataFrame:
    """Convert field records to the ``INVENTORY_COLUMNS``, keeping ``field_no`` for sorting."""
    flag = when(is_container(), "-").otherwise(keywords.path_flag("name"))
    return records.select(
        "field_no",
        "name",
        "parent",
        expr("sample_data AS SAMPLE_DATA"),
        expr("data_type AS DATA_TYPE"),
        expr(f"{literal(labels.satellite_table)} AS SATELLITE_TABLE"),
        source_element("name").alias("SOURCE_ELEMENT"),
        attribute("name").alias("ATTRIBUTE"),
        expr(f"{literal(labels.message_type)} AS MESSAGE_TYPE"),
        expr(f"{literal(labels.modelled_path)} AS MODELLED_PATH"),
        expr(f"{literal(labels.source_system)} AS SOURCE_SYSTEM"),
        flag.alias("PERSONAL_DATA"),
    )


def mask_samples(df: DataFrame) -> DataFrame:
    """Replace non-empty samples of flagged fields with ``MASK`` in an inventory or report."""
    mask_sql = (
        f"if(PERSONAL_DATA = 'Y' AND SAMPLE_DATA != '', {literal(MASK)}, SAMPLE_DATA)"
    )
    return df.withColumn("SAMPLE_DATA", expr(mask_sql))
