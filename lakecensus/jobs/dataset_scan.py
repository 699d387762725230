"""Build the field inventory for a single manifest entry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.types import is_orderable
from lakecensus.jobs.manifest import ALL_ROWS, Dataset, RowOrder
from lakecensus.operators.field_records import unsupported_slots
from lakecensus.operators.inventory import (
    INVENTORY_COLUMNS,
    Mode,
    field_records,
    label_records,
)
from lakecensus.operators.sampling import MAX_GATHERED_ROWS, first_rows
from lakecensus.sources.datasets import limit_to_leading_files, read_dataset

logger = logging.getLogger(__name__)


class InvalidBudgetError(ValueError):
    """Raised when a manifest entry's row limit is missing or negative."""


def inventory_dataset(
    spark: SparkSession,
    dataset: Dataset,
    keywords: Keywords = DEFAULT_KEYWORDS,
    mode: Mode = Mode.FIRST_VALUE,
    row_order: RowOrder = RowOrder.FIRST_COLUMN,
) -> DataFrame:
    """Return an Avro or Parquet dataset's inventory. Raise on an invalid format, path or row limit."""
    return scan_dataset(spark, dataset, keywords, mode, row_order).select(
        *INVENTORY_COLUMNS
    )


def scan_dataset(
    spark: SparkSession,
    dataset: Dataset,
    keywords: Keywords,
    mode: Mode,
    row_order: RowOrder,
) -> DataFrame:
    """Return the ``inventory_dataset`` result plus ``field_no``, the sort key used in reports."""
    df = read_dataset(
        spark, dataset.file_type, dataset.path, merge_schemas=dataset.merge_schemas
    )
    if not dataset.has_valid_budget:
        raise InvalidBudgetError(
            f"recordsToscan must be {ALL_ROWS!r} or at least 0, not {dataset.budget}"
        )
    if mode == Mode.FIRST_VALUE:
        for slot in unsupported_slots(df.schema):
            logger.warning(
                "%s: left out %s of type %s", dataset.path, slot.path, slot.label
            )

    order_by = _default_sort_column(df) if row_order == RowOrder.FIRST_COLUMN else None
    row_limit = None if dataset.budget == ALL_ROWS else dataset.budget
    if order_by is None and row_limit is not None and row_limit <= MAX_GATHERED_ROWS:
        df = limit_to_leading_files(df, row_limit)
    records = field_records(first_rows(df, row_limit, order_by), order_by, mode)
    return label_records(records, dataset.labels, keywords)


def _default_sort_column(df: DataFrame) -> str | None:
    """Return the first column's name if it is orderable, otherwise ``None`` to use scan order."""
    return next(
        (f.name for f in df.schema.fields[:1] if is_orderable(f.dataType)), None
    )
