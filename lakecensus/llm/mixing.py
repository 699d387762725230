"""Resample a corpus to meet token targets using entropy balancing.

Among all sampling rates that meet the targets, entropy balancing selects those closest to 1 in
token-weighted relative entropy. A document's rate is ``exp`` of the sum of the Lagrange multipliers
of the targets it counts towards. The multipliers minimise the convex dual

    sum(tokens * exp(multipliers of the document)) - sum(multiplier * target)

All tables, including the multipliers, stay distributed, so any number of sources is supported.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lakecensus.llm.frames import column, pack_columns, unpack_columns
from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources.workspace import materialize


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def allocate_token_budget(
    sources: DataFrame, *, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Add a ``target`` token count to each source, based on its ``tokens`` and ``weight``.

    The budget, ``share`` of all tokens, is allocated by weight. Each source is capped at
    ``max_copies`` times its own tokens, and the excess is redistributed until none exceeds its cap.
    A source without a positive weight gets a target of 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = coalesce("tokens", lit(0)) * float(max_copies)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        tokens, n_capped, allocated, uncapped_weight = sources.agg(
            F.sum("tokens"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = max(scale, (share * tokens - allocated) / uncapped_weight)
        prev_n_capped = n_capped


@dataclass(frozen=True)
class SamplingPlan:
    """Sampling rates that determine the number of copies of each document.

    ``cells`` has one row per combination of the balanced columns. Each document in a cell gets
    ``floor(rate)`` copies, plus one if the hash of its id is at most the cutoff ``last_ticket``.
    """

    cells: DataFrame
    columns: tuple[str, ...]
    id_column: str
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add ``rate`` and ``copies`` to every row, replacing existing columns of those names."""
        return unpack_columns(self._rated(docs), rate=col("rate"), copies=col("copies"))

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, with each row repeated ``copies`` times, unchanged."""
        return unpack_columns(
            self._rated(docs).select("row", expr("explode(array_repeat(0, copies))"))
        )

    def _rated(self, docs: DataFrame) -> DataFrame:
        packed = pack_columns(
            docs,
            cell=_cell_key(self.columns),
            ticket=_sampling_hash(self.id_column, self.seed),
        )
        return join_lookup(packed, self.cells, ["cell"], "left").selectExpr(
            "row",
            "coalesce(rate, 0D) AS rate",
            "CAST(coalesce(rate, 0D) AS INT) + if(ticket <= last_ticket, 1, 0) AS copies",
        )


def entropy_balance(
    docs: DataFrame,
    targets: Mapping[str, DataFrame],
    *,
    size_column: str = "size",
    id_column: str = "doc_id",
    max_copies: int = 3,
    seed: int = 0,
    tolerance: float = 1e-9,
    max_iterations: int = 100,
) -> SamplingPlan:
    """Fit sampling rates to token targets on one or more columns, and round them to copy counts.

    ``targets`` maps a column, such as source or language, to a DataFrame with one row per value
    and its ``target``. Rates are capped at ``max_copies``. Rounding is deterministic and changes
    the tokens sampled from each combination of values by at most half a document.
    ``docs`` is scanned three times, so materialize it first if the sizes are expensive to compute.

    Null is treated as a regular value, and values without a target are excluded. A null size is 0.
    Duplicate rows all count, and rows with the same id, including null, are rounded the same way.
    Empty input gives an empty mix. Raises ``ValueError`` if the targets are jointly infeasible.
    """
    columns = tuple(targets)
    doc_sizes = docs.select(
        _cell_key(columns).alias("cell"),
        _sampling_hash(id_column, seed).alias("ticket"),
        column(size_column).alias("size"),
    ).filter("size > 0")

    cells = doc_sizes.groupBy("cell").agg(
        F.sum("size").alias("tokens"), count("*").alias("members")
    )
    cells = materialize(cells.withColumn("log_rate", lit(0.0)), "cells")
    for margin, (name, margin_targets) in enumerate(targets.items()):
        margin_targets = margin_targets.filter("target > 0").select(
            _cell_key([name]).alias("level"),
            col("target").cast("double").alias(f"target_{margin}"),
        )
        cells = join_lookup(
            _with_margin_level(cells, margin), margin_targets, ["level"]
        )

    cells = _solve_dual(cells, len(columns), max_copies, tolerance, max_iterations)
    # Round away numerical error so that integer rates are exact.
    rate = F.round(least(exp("log_rate"), lit(float(max_copies))), 8).alias("rate")
    cells = cells.select("cell", "tokens", "members", rate)
    cell_rates = cells.select("cell", "rate").join(
        _find_hash_cutoffs(doc_sizes, cells), "cell", "left"
    )
    return SamplingPlan(materialize(cell_rates, "mix"), columns, id_column, seed)


def _cell_key(columns: Sequence[str]) -> Column:
    """Wrap the balanced columns in a struct to get a null-safe join key."""
    return struct(*(column(name).alias(f"value_{i}") for i, name in enumerate(columns)))


def _sampling_hash(id_column: str, seed: int) -> Column:
    return xxhash64(lit(seed), column(id_column))


def _with_margin_level(cells: DataFrame, margin: int) -> DataFrame:
    return cells.withColumn(
        "level", struct(col(f"cell.value_{margin}").alias("value_0"))
    )


def _solve_dual(
    cells: DataFrame,
    n_margins: int,
    max_copies: int,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Run Newton's method on one balanced column at a time, accumulating steps in ``log_rate``."""
    for _ in range(max_iterations):
        changed = False
        for margin in range(n_margins):
            cells = _with_margin_level(cells, margin)
            steps = materialize(
                _newton_steps(cells, margin, max_copies), "newton-steps"
            )
            if steps.filter(F.abs("gap") > tolerance).isEmpty():
                continue
            updated = join_lookup(cells, steps.drop("gap"), ["level"])
            updated = updated.withColumn("log_rate", col("log_rate") + col("step"))
            cells = materialize(updated.drop("step"), "cells")
            changed = True
        if not changed:
            return cells
    raise ValueError(
        f"the targets were not met in {max_iterations} iterations; they may conflict"
    )


def _newton_steps(cells: DataFrame, margin: int, max_copies: int) -> DataFrame:
    """Compute the Newton step for each multiplier of one column, whose Hessian block is diagonal.

    Steps are clipped so that rates grow by at most a factor of ``e`` and the lowest rate does not
    exceed ``max_copies``, beyond which the dual has no curvature.
    """
    log_cap = lit(math.log(max_copies))
    sampled_tokens = F.sum(col("tokens") * exp(least("log_rate", log_cap)))
    target = F.max(f"target_{margin}")
    gradient = sampled_tokens - target
    curvature = sampled_tokens
    step = least(-gradient / curvature, lit(1.0), log_cap - F.min("log_rate"))
    return cells.groupBy("level").agg(
        step.alias("step"), (gradient / target).alias("gap")
    )


def _find_hash_cutoffs(doc_sizes: DataFrame, cells: DataFrame) -> DataFrame:
    """Find the hash cutoff that samples enough tokens for the fractional part of each cell's rate.

    Sizes are summed in ordered hash buckets, and only the bucket that reaches the quota is scanned
    row by row. No task therefore sorts much more than the square root of a cell's document count.
    """
    max_cell_docs = cells.agg(F.max("members")).first()[0] or 0
    doc_sizes = doc_sizes.withColumn(
        "lane", shiftright("ticket", 63 - max_cell_docs.bit_length() // 2)
    )

    def sum_preceding_sizes(order_column: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("cell").orderBy(order_column)
        ) - col("size")

    buckets = doc_sizes.groupBy("cell", "lane").agg(F.sum("size").alias("size"))
    cutoff_buckets = (
        buckets.withColumn("before", sum_preceding_sizes("lane"))
        .join(cells, "cell")
        .withColumn("quota", expr("(rate % 1) * tokens - before"))
        .filter("quota > 0 AND quota <= size")
    )
    cutoff_buckets = materialize(
        cutoff_buckets.select("cell", "lane", "quota"), "last-lanes"
    )
    hashes = join_lookup(doc_sizes, cutoff_buckets, ["cell", "lane"]).groupBy(
        "cell", "quota", "ticket"
    )
    hashes = hashes.agg(F.sum("size").alias("size")).withColumn(
        "before", sum_preceding_sizes("ticket")
    )
    max_sampled_sql = "max(if(before + size / 2 <= quota, ticket, NULL))"
    cutoff_sql = f"coalesce({max_sampled_sql}, try_subtract(min(ticket), 1))"
    return hashes.groupBy("cell").agg(expr(cutoff_sql).alias("last_ticket"))
