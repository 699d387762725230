"""An index for exact set similarity joins with a Jaccard threshold.

Sets are rows of ``set_id`` and ``token``. Four steps keep the cost close to the output size:

1. Deduplication: of each group of identical sets, only the *canonical* set (lowest id) is indexed.
2. Chunking: sets are hash-partitioned by token into *chunks* of bounded size. If two sets with the
   same chunk count meet the threshold, so does at least one pair of their chunks.
3. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two chunks that meet the threshold share
   one of their rarest tokens, so a chunk is indexed only in the *buckets* of those tokens.
4. Candidate pairs in a bucket are pruned by size and by a 128-bit parity bitmap (Sandes, Teodoro
   and Melo, 2017). Neither filter has false negatives. The remaining pairs are verified exactly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources.workspace import materialize

TOKENS_PER_CHUNK = 4096


class SetIndex:
    """An inverted index over distinct ``(set_id, token)`` rows, materialized to shared storage.

    ``sets`` holds each ``set_id`` with its ``size``, its canonical set id (``original``) and the
    number of identical sets, including itself (``twins``). ``postings`` holds all bucket entries.
    """

    def __init__(
        self,
        members: DataFrame,
        threshold: float,
        tokens_per_chunk: int = TOKENS_PER_CHUNK,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a similarity threshold lies above 0 and up to 1, not {threshold}"
            )
        # Use an integer ratio so rounding cannot drop a pair that is exactly at the threshold.
        self._num, self._den = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        self._piece_tokens = tokens_per_chunk
        members = materialize(members, "set-members")
        self.sets = materialize(_find_duplicate_sets(members), "sets")
        self._pieces = materialize(self._cut_into_pieces(members), "set-pieces")
        prefixes = self._pieces.withColumn(
            "token", expr("explode(slice(tokens, 1, prefix))")
        )
        self.postings = prefixes.selectExpr(
            "xxhash64(token, cuts) AS bucket",
            "set_id",
            "struct(cuts, is_own_cut, piece_size, low_bits, high_bits) AS piece",
        )

    def matches(
        self, left: DataFrame, right: DataFrame, join_condition: Column
    ) -> DataFrame:
        """Return pairs of similar canonical sets ``a`` < ``b`` that share a bucket and ``cell``.

        ``left`` and ``right`` are postings with an added ``cell`` column. ``join_condition`` is an
        extra predicate over their aliases ``l`` and ``r``. The result has the exact ``similarity``.
        """
        num, den = self._num, self._den
        candidate_filter = f"""
            l.bucket = r.bucket AND l.cell = r.cell AND l.piece.cuts = r.piece.cuts
            AND (l.piece.is_own_cut OR r.piece.is_own_cut)
            AND {den + num}L * greatest(
                    abs(l.piece.piece_size - r.piece.piece_size),
                    bit_count(l.piece.low_bits ^ r.piece.low_bits)
                        + bit_count(l.piece.high_bits ^ r.piece.high_bits))
                <= {den - num}L * (l.piece.piece_size + r.piece.piece_size)"""
        candidates = (
            left.alias("l")
            .join(right.alias("r"), join_condition & expr(candidate_filter))
            .selectExpr(
                "least(l.set_id, r.set_id) AS a",
                "greatest(l.set_id, r.set_id) AS b",
                "l.piece.cuts",
            )
            .distinct()
        )
        return self._verify(candidates)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        chunk_pairs = candidates.withColumn(
            "piece_no", expr("explode(sequence(0L, cuts - 1))")
        )
        for side in ("a", "b"):
            chunks = self._pieces.selectExpr(
                f"set_id AS {side}",
                "cuts",
                "piece_no",
                f"size AS size_{side}",
                f"tokens AS in_{side}",
            )
            chunk_pairs = chunk_pairs.join(chunks, [side, "cuts", "piece_no"])
        return (
            chunk_pairs.groupBy("a", "b", "size_a", "size_b")
            .agg(expr("sum(size(array_intersect(in_a, in_b))) AS common"))
            .withColumn("either", expr("size_a + size_b - common"))
            .filter(f"{self._den} * common >= {self._num} * either")
            .selectExpr("a", "b", "common / either AS similarity")
        )

    def _cut_into_pieces(self, members: DataFrame) -> DataFrame:
        """Split canonical sets into chunks, listing tokens shared with other sets, rarest first.

        A pair is compared using the chunk count of its larger set, so each set is also split with
        the chunk counts of sets up to ``1 / threshold`` times its size.
        """

        def split_depth_sql(size_sql: str) -> str:
            return f"CAST(greatest(ceil(log2({size_sql} / {self._piece_tokens}D)), 0) AS INT)"

        canonical = self.sets.filter("set_id = original").selectExpr(
            "set_id",
            "size",
            f"{split_depth_sql('size')} AS own_halvings",
            f"{split_depth_sql(f'(size * {self._den} DIV {self._num})')} AS most_halvings",
        )
        shared = (
            members.groupBy("token")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        tokens = join_lookup(
            join_lookup(members, canonical, ["set_id"]), shared, ["token"], "left"
        )
        bit_mask = "shiftleft(1L, hash(token) & 63)"
        min_overlap = f"({self._num} * piece_size + {self._den - 1}) DIV {self._den}"
        return (
            tokens.withColumn(
                "halvings", expr("explode(sequence(own_halvings, most_halvings))")
            )
            .withColumn("cuts", expr("shiftleft(1L, halvings)"))
            .groupBy(
                "set_id",
                "size",
                "cuts",
                expr("halvings = own_halvings AS is_own_cut"),
                expr("pmod(xxhash64(token), cuts) AS piece_no"),
            )
            .agg(
                expr("count(*) AS piece_size"),
                expr(f"bit_xor(if(hash(token) & 64 = 0, {bit_mask}, 0L)) AS low_bits"),
                expr(f"bit_xor(if(hash(token) & 64 = 0, 0L, {bit_mask})) AS high_bits"),
                expr(
                    "collect_list(struct(holders, token)) FILTER (WHERE holders > 1) AS tokens"
                ),
            )
            .withColumn("tokens", expr("sort_array(tokens).token"))
            .withColumn(
                "prefix", expr(f"int(greatest(size(tokens) - {min_overlap} + 1, 0))")
            )
        )


def _find_duplicate_sets(members: DataFrame) -> DataFrame:
    """Group identical sets by a 128-bit digest, without sorting or collecting their tokens."""
    digest_cols = ["size", "digest1", "digest2"]
    digests = members.groupBy("set_id").agg(
        count("*").alias("size"),
        expr("bit_xor(xxhash64(1, token)) AS digest1"),
        expr("bit_xor(xxhash64(2, token)) AS digest2"),
    )
    groups = digests.groupBy(*digest_cols).agg(
        F.min("set_id").alias("original"), count("*").alias("twins")
    )
    return join_lookup(digests, groups, digest_cols).select(
        "set_id", "size", "original", "twins"
    )
