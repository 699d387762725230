"""Find pairs of near-duplicate sets and cluster them into families (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from lakecensus.operators.components import connected_components
from lakecensus.operators.partitioning import join_lookup
from lakecensus.operators.set_index import SetIndex
from lakecensus.sources.workspace import materialize

# Buckets and duplicate groups with more sets than this are processed in blocks of this size.
SETS_PER_BLOCK = 512
# Approximate number of comparisons per set in each sampling round over a skewed bucket.
_TRIAL_SIZES = (4, 32, 256)


def find_similar_pairs(index: SetIndex, block_size: int = SETS_PER_BLOCK) -> DataFrame:
    """Return every pair of sets ``a`` < ``b`` that meets the threshold, with its ``similarity``."""
    buckets = _Buckets(index, block_size)
    self_pairs = index.sets.filter("set_id = original AND twins > 1").selectExpr(
        "set_id AS a", "set_id AS b", "1D AS similarity"
    )
    pairs = materialize(
        buckets.all_matches().unionByName(self_pairs), "similar-originals"
    )

    # Expand each pair of canonical sets into all pairs of their duplicates. Salt the join with a
    # block number so that a large duplicate group is spread over many tasks.
    sets = index.sets.withColumn("blocks", expr(f"ceil(twins / {block_size})"))
    for side in ("a", "b"):
        blocks = sets.filter("set_id = original").selectExpr(
            f"set_id AS {side}", "blocks"
        )
        salts = expr("explode(sequence(0L, blocks - 1))")
        pairs = (
            join_lookup(pairs, blocks, [side])
            .withColumn(f"block_{side}", salts)
            .drop("blocks")
        )
    for side in ("a", "b"):
        salt_sql = f"pmod(xxhash64(set_id), blocks) AS block_{side}"
        duplicates = sets.selectExpr(
            f"original AS {side}", salt_sql, f"set_id AS twin_{side}"
        )
        pairs = pairs.join(duplicates, [side, f"block_{side}"])
    return pairs.filter("a != b OR twin_a < twin_b").selectExpr(
        "least(twin_a, twin_b) AS a", "greatest(twin_a, twin_b) AS b", "similarity"
    )


def cluster_families(index: SetIndex, block_size: int = SETS_PER_BLOCK) -> DataFrame:
    """Return each ``set_id`` with its ``size``, ``family_id`` (the lowest id) and ``family_size``.

    A family needs only enough edges to be connected. To avoid quadratic cost on large families,
    each set in a skewed bucket is first compared with a random sample of the others. Sets that end
    up in the bucket's largest family need no further comparisons with one another.
    """
    buckets = _Buckets(index, block_size)
    for trial_size in _TRIAL_SIZES:
        if not buckets.has_many_outsiders():
            break
        buckets = _Buckets(
            index, block_size, buckets.linked(buckets.trial_matches(trial_size))
        )
    labels = buckets.linked(buckets.all_matches()).withColumnRenamed("node", "original")

    labelled_sets = join_lookup(index.sets, labels, ["original"], "left").selectExpr(
        "set_id", "size", "coalesce(component, original) AS component"
    )
    families = labelled_sets.groupBy("component").agg(
        F.min("set_id").alias("family_id"), count("*").alias("family_size")
    )
    return join_lookup(labelled_sets, families, ["component"]).drop("component")


class _Buckets:
    """The index's buckets, annotated with the family ``labels`` found so far.

    A posting has ``is_outsider`` set unless it belongs to the largest family of a skewed bucket.
    Only candidate pairs that include an outsider can merge two families.
    """

    def __init__(
        self, index: SetIndex, block_size: int, labels: DataFrame | None = None
    ) -> None:
        self._index = index
        self._block_sets = block_size
        self._labels = labels
        postings = index.postings.withColumn("family", col("set_id"))
        if labels is not None:
            set_labels = labels.withColumnRenamed("node", "set_id")
            postings = join_lookup(postings, set_labels, ["set_id"], "left")
            postings = postings.withColumn("family", coalesce("component", "family"))
        self._crowded = materialize(
            postings.groupBy("bucket", "family")
            .count()
            .groupBy("bucket")
            .agg(
                expr("sum(count) AS crowd"),
                expr("max_by(family, count) AS largest"),
                expr("sum(count) - max(count) AS outsiders"),
            )
            .filter(col("crowd") > block_size),
            "crowded-buckets",
        )
        self._postings = join_lookup(
            postings, self._crowded, ["bucket"], "left"
        ).withColumn("is_outsider", expr("family IS DISTINCT FROM largest"))

    def has_many_outsiders(self) -> bool:
        """Return whether any bucket has more than one block of sets outside its largest family."""
        return not self._crowded.filter(col("outsiders") > self._block_sets).isEmpty()

    def trial_matches(self, trial_size: int) -> DataFrame:
        """Match within random cells of about ``trial_size`` sets in buckets with many outsiders."""
        cell = expr(
            f"pmod(xxhash64({trial_size}, bucket, set_id), ceil(crowd / {trial_size}))"
        )
        skewed = self._postings.filter(col("outsiders") > self._block_sets)
        return self._meet(
            skewed.withColumn("cell", cell), skewed.withColumn("cell", cell)
        )

    def all_matches(self) -> DataFrame:
        """Return all matches between different families.

        A skewed bucket is split into a grid whose rows are blocks of outsiders and whose columns
        are blocks of all its sets. Each cell is a separate join key, which bounds the work per key.
        """
        grid = self._postings.selectExpr(
            "*",
            f"coalesce(ceil(outsiders / {self._block_sets}), 1) AS height",
            f"coalesce(ceil(crowd / {self._block_sets}), 1) AS width",
        ).filter("height > 0")
        row_start = "pmod(xxhash64(set_id), height) * width"
        col_index = "pmod(xxhash64(set_id), width)"
        row_cells = expr(f"explode(sequence({row_start}, {row_start} + width - 1))")
        col_cells = expr(f"explode(sequence({col_index}, height * width - 1, width))")
        return self._meet(
            grid.withColumn("cell", row_cells), grid.withColumn("cell", col_cells)
        )

    def linked(self, matches: DataFrame) -> DataFrame:
        """Return the family labels after merging ``matches`` into the known families."""
        edges = matches.select("a", "b")
        if self._labels is not None:
            edges = edges.unionByName(
                self._labels.selectExpr("node AS a", "component AS b")
            )
        return connected_components(edges)

    def _meet(self, left: DataFrame, right: DataFrame) -> DataFrame:
        condition = expr(
            "l.family != r.family AND (l.set_id < r.set_id OR NOT r.is_outsider)"
        )
        return self._index.matches(left.filter("is_outsider"), right, condition)
