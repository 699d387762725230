"""Selecting the rows to inspect and sampling their first non-null values.

"First" is defined by the ``order_by`` column. Without one, Spark's scan order is used, which is
cheaper but depends on the file layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType

from lakecensus.functions.slots import Slot, all_slots, slot_numbers
from lakecensus.functions.sql_text import (
    any_of_sql,
    array_sql,
    constant_rows_sql,
    quote,
    struct_sql,
)
from lakecensus.functions.types import ASSESSED_TYPES, is_orderable, text_sql
from lakecensus.operators.flatten import leaf_values
from lakecensus.operators.partitioning import (
    join_lookup,
    top_n_per_group,
    add_row_numbers,
    repartition_small_input,
)
from lakecensus.operators.sizes import is_parquet_scan, inputs_fit_broadcast
from lakecensus.sources.workspace import materialize

ROW_KEY = "_census_row_key"
_ROW_POSITION = "_census_place"
# The next two thresholds select between query plans that return the same rows.
# Above this, rows are numbered in parallel, since limit() would gather them in a single task.
MAX_GATHERED_ROWS = 1000
# Up to this many leaves get one aggregate each; above it, a single unpivoted aggregate is faster.
MAX_AGGREGATED_LEAVES = 40
# Most fields of a dataset have a non-null value within this many leading rows.
_LEADING_ROWS = 1000
# With dynamic allocation, a cluster reports few cores until work is submitted.
_MIN_TOP_K_TASKS = 2000


def with_row_key(df: DataFrame, order_by: str | None) -> DataFrame:
    """Add the sort key column ``ROW_KEY``."""
    key = "monotonically_increasing_id()" if order_by is None else quote(order_by)
    return df.selectExpr("*", f"{key} AS {ROW_KEY}")


def first_rows(
    df: DataFrame, limit: int | None, order_by: str | None = None
) -> DataFrame:
    """Return exactly the first ``limit`` rows, or all rows if ``limit`` is ``None``.

    Null keys sort first, and ties in ``order_by`` are broken by a hash of the row content,
    so the selection does not depend on the physical layout.
    """
    if limit is None:
        return df
    if limit < 0:
        raise ValueError(f"a row budget cannot be negative: {limit}")
    if limit == 0 or (order_by is None and limit <= MAX_GATHERED_ROWS):
        return df.limit(limit)
    if order_by is None:
        keyed = with_row_key(df, None)
        return _filter_up_to_key(
            keyed, _key_at_rank(keyed, limit, ROW_KEY), ROW_KEY
        ).drop(ROW_KEY)

    if limit > MAX_GATHERED_ROWS or is_parquet_scan(df):
        df = _filter_up_to_key(df, _key_at_rank(df, limit, order_by), order_by)
    row_hash = xxhash64(to_json(struct(*map(quote, df.columns))))
    if limit <= MAX_GATHERED_ROWS:
        return _top_k(df, limit, quote(order_by), row_hash)
    sort_key = struct(quote(order_by), row_hash, monotonically_increasing_id())
    numbered = add_row_numbers(
        df.withColumn(ROW_KEY, sort_key), [], [ROW_KEY], _ROW_POSITION
    )
    return numbered.filter(col(_ROW_POSITION) <= limit).drop(ROW_KEY, _ROW_POSITION)


def _top_k(df: DataFrame, k: int, *sort_keys: Column | str) -> DataFrame:
    """Return the top ``k`` rows, bounding the final merge by core count instead of file count."""
    num_tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(num_tasks, _MIN_TOP_K_TASKS)).orderBy(*sort_keys).limit(k)


def _key_at_rank(df: DataFrame, rank: int, order_by: str) -> DataFrame:
    """Return one row with the sort key at ``rank`` (nulls first), or the last if out of range."""
    keys = df.select(col(quote(order_by)).alias("key"))
    if rank > MAX_GATHERED_ROWS:
        with_ids = keys.withColumn("copy", monotonically_increasing_id())
        lowest = add_row_numbers(with_ids, [], ["key", "copy"], "rank").filter(
            col("rank") <= rank
        )
    else:
        lowest = _top_k(keys, rank, "key")
    return lowest.agg(F.max("key").alias("key"))


def _filter_up_to_key(df: DataFrame, max_key: DataFrame, order_by: str) -> DataFrame:
    """Keep rows whose key is null or at most ``max_key``. Parquet scans skip later row groups."""
    key = col(quote(order_by))
    return df.filter(key.isNull() | (key <= max_key.scalar()))


def first_rows_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``row_no``."""
    return top_n_per_group(df, group_by, [order_by], limit, "row_no")


def first_value_candidates(
    df: DataFrame, slots: Sequence[Slot], order_by: str | None
) -> DataFrame:
    """Return a subset of ``df`` that preserves each slot's first non-null value.

    For a large Parquet table, this is the leading rows plus later rows pruned to the columns that
    still lack a value. Columns resolved by the leading rows are not read any further.
    """
    if (
        order_by is None
        or not slots
        or not is_parquet_scan(df)
        or inputs_fit_broadcast(df)
    ):
        return df
    max_key = materialize(_key_at_rank(df, _LEADING_ROWS, order_by), "last-leading-key")
    leading = _filter_up_to_key(df, max_key, order_by)
    has_values = leading.selectExpr(
        *(f"bool_or({slot.has_value_sql()})" for slot in slots)
    ).first()
    missing = [slot for slot, has_value in zip(slots, has_values) if not has_value]
    if not missing:
        return leading
    columns = dict.fromkeys([order_by, *(slot.route[0] for slot in missing)])
    later = df.filter(any_of_sql(slot.has_value_sql() for slot in missing)).select(
        *map(quote, columns)
    )
    return leading.unionByName(later, allowMissingColumns=True)


def select_first_non_null_rows(
    df: DataFrame, group_by: Sequence[str], order_by: str | None
) -> DataFrame:
    """Return a subset of ``df`` containing the first non-null value per group and column.

    Aggregating nested values sorts the input, so the few relevant rows are selected first by
    aggregating only their keys.
    """
    if order_by is None or inputs_fit_broadcast(df):
        return df
    key = quote(order_by)
    min_key_exprs = [
        f"min(if({quote(name)} IS NULL, NULL, {key}))" for name in df.columns
    ]
    min_keys = expr(array_sql([*min_key_exprs, "NULL"])).alias(ROW_KEY)
    keys = df.groupBy(*map(quote, group_by)).agg(min_keys)
    # Wrap the key in a struct for a null-safe join, since rows with a null key sort first.
    join_key = struct(key).alias(ROW_KEY)
    keys = keys.selectExpr(f"explode({ROW_KEY}) AS {key}").select(join_key).distinct()
    return join_lookup(df.select("*", join_key), keys, [ROW_KEY], "left_semi").drop(
        ROW_KEY
    )


def first_value_sql(value: str, dtype: DataType) -> str:
    """Build an aggregate returning ``(key, value)`` for the first non-null value by ``ROW_KEY``.

    Ties on the key resolve to the smallest value if the type is orderable.
    """
    pair = struct_sql(key=ROW_KEY, value=value)
    if is_orderable(dtype):
        return f"min(if({value} IS NULL, NULL, {pair}))"
    return f"min_by({pair}, if({value} IS NULL, NULL, struct({ROW_KEY})))"


def first_samples(
    df: DataFrame, id_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``sample`` with the lowest non-null id per group and populated path.

    Paths include map keys. A sample is a struct of ``id``, ``cell_no`` and ``value_text``, so
    samples from several batches can be merged with ``min``. In an array of maps, only the last
    entry for each key is used.
    """
    row_id = quote(id_column)
    keys = ["field_path", *map(quote, group_by)]

    def group_by_path(rows: DataFrame) -> GroupedData:
        return leaf_values(rows, [*group_by, id_column], merge_maps=True).groupBy(*keys)

    if not inputs_fit_broadcast(df):
        # min() over strings sorts its input, so prefilter to the few relevant rows by id.
        first_ids = (
            group_by_path(df)
            .agg(F.min(row_id).alias(id_column))
            .select(row_id)
            .distinct()
        )
        df = join_lookup(df, first_ids, [id_column], "left_semi")
    sample = expr(f"min(struct({row_id} AS id, cell_no, value_text)) AS sample")
    return group_by_path(repartition_small_input(df)).agg(sample)


def leaf_samples(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Return the first value of each string, int and bigint schema leaf outside maps.

    Columns: ``field_path``, ``sample_data`` (empty if there is no value) and ``sample_id``, the
    ``order_by`` value of the source row.
    """
    leaves = [
        slot
        for slot in all_slots(df.schema)
        if isinstance(slot.dtype, ASSESSED_TYPES) and not slot.in_map
    ]
    rows = first_value_candidates(df, leaves, order_by)
    return sample_slots(rows, leaves, order_by).select(
        "field_path", "sample_data", "sample_id"
    )


def sample_slots(
    df: DataFrame, slots: Sequence[Slot], order_by: str | None
) -> DataFrame:
    """Return one row per slot, with each scalar slot's first value across all rows and elements.

    Columns: ``field_no``, ``field_path``, ``parent_path``, ``data_type``, ``filled_rows``,
    ``sample_data`` and ``sample_id``. Each task emits one value per slot regardless of row count.
    Ties in ``order_by`` resolve to the smallest string value.
    """
    ordinals = slot_numbers(df.schema)
    leaves = [slot for slot in slots if slot.is_scalar]
    indexes = {leaf.route: index for index, leaf in enumerate(leaves)}
    metadata_sql = constant_rows_sql(
        (
            (indexes.get(s.route), ordinals[s.route], s.path, s.parent_path, s.label)
            for s in slots
        ),
        leaf_no="int",
        field_no="int",
        field_path="string",
        parent_path="string",
        data_type="string",
    )
    sample_fn = (
        _sample_wide if 0 < len(leaves) <= MAX_AGGREGATED_LEAVES else _sample_unpivoted
    )
    return (
        sample_fn(with_row_key(df, order_by), leaves)
        .selectExpr("samples", f"inline({metadata_sql})")
        .selectExpr(
            "* EXCEPT (samples, leaf_no)",
            "coalesce(samples[leaf_no].rows, 0) AS filled_rows",
            "coalesce(samples[leaf_no].value, '') AS sample_data",
            "samples[leaf_no].key AS sample_id",
        )
    )


def _sample_wide(keyed: DataFrame, leaves: Sequence[Slot]) -> DataFrame:
    """Return one row mapping each leaf index to its first key, first value and non-null count."""
    value_exprs, agg_exprs, entries = [], [], []
    for index, leaf in enumerate(leaves):
        name = f"leaf{index}"
        value_exprs.append(f"{text_sql(leaf.first_value_sql(), leaf.dtype)} AS {name}")
        first_sql = first_value_sql(name, StringType())
        agg_exprs += [f"{first_sql} AS {name}", f"count({name}) AS n{index}"]
        sample = struct_sql(key=f"{name}.key", value=f"{name}.value", rows=f"n{index}")
        entries += [str(index), sample]
    samples_sql = "map(" + ", ".join(entries) + ") AS samples"
    return (
        keyed.selectExpr(ROW_KEY, *value_exprs)
        .selectExpr(*agg_exprs)
        .selectExpr(samples_sql)
    )


def _sample_unpivoted(keyed: DataFrame, leaves: Sequence[Slot]) -> DataFrame:
    """Like ``_sample_wide``, but aggregate unpivoted non-null values. Suits wide, sparse tables."""
    values_sql = array_sql(
        text_sql(leaf.first_value_sql(), leaf.dtype) for leaf in leaves
    )
    first_sql = first_value_sql("text", StringType())
    return (
        keyed.selectExpr(ROW_KEY, f"CAST({values_sql} AS ARRAY<STRING>) AS texts")
        .selectExpr(ROW_KEY, "posexplode_outer(texts) AS (leaf_no, text)")
        .filter("text IS NOT NULL")
        .groupBy("leaf_no")
        .agg(expr(f"{first_sql} AS first"), count("*").alias("rows"))
        .selectExpr("leaf_no", "struct(first.key, first.value, rows) AS sample")
        .selectExpr(
            "map_from_entries(collect_list(struct(leaf_no, sample))) AS samples"
        )
    )
