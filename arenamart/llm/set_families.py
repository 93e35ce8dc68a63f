"""Speed up the Jaccard join by reusing overlap computations across highly similar sets.

Similar sets are clustered into families, and each set is delta-encoded against its family's leader. The overlap of two
leaders L and M is computed once. The overlap of any two members r and s then follows from it and their small deltas:

    overlap(r, s) = overlap(L, M) + dot(r - L, M) + dot(L, s - M) + dot(r - L, s - M)

where sets are treated as 0/1 vectors. The identity holds for any clustering, so family assignment only affects speed.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    ceil,
    col,
    collect_set,
    count,
    explode,
    get,
    least,
    pmod,
    struct,
    xxhash64,
)

from arenamart.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    lookup_sorted,
    from_lists,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    to_list_array,
)
from arenamart.llm.skip_index import JaccardThreshold
from arenamart.operators.joins import null_safe_join
from arenamart.operators.lookup import filter_possible_matches
from arenamart.scratch import Materializer

_BANDS, _HASHES_PER_BAND = 6, 3
_PERMUTATIONS = mix64(
    np.arange(1, _BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)
).astype(np.uint32) | np.uint32(1)

# Fixed cost of a pack member, in delta tokens. Its delta size is added on top, so large deltas lead to smaller packs.
_MEMBER_OVERHEAD_TOKENS = 1024
_TOKENS_PER_CHUNK = 4096


def compute_minhash_bands(tokens: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Compute the MinHash LSH bands of each set. Sets that share a band are likely to be highly similar."""
    low_bits = tokens.astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    bands = np.tile(np.arange(_BANDS, dtype=np.uint64), (len(starts), 1))
    for hash_idx, permutation in enumerate(_PERMUTATIONS):
        band = hash_idx // _HASHES_PER_BAND
        bands[:, band] = bands[:, band] * GOLDEN_GAMMA + np.minimum.reduceat(
            low_bits * permutation, starts
        )
    return to_list_array(bands.ravel().view(np.int64), _BANDS * (sizes > 0))


def assign_families(
    summaries: DataFrame, threshold: JaccardThreshold, store: Materializer
) -> DataFrame:
    """Return the `family` (the leader's id) of each `doc_id` that is assigned to a leader.

    The candidate leader of each LSH bucket is its set with the lowest `novelty`, which tends to be the original among
    near-duplicates. Each set is assigned the best candidate with which it passes the prefix filter, so it never gets a
    leader that the index would have pruned.
    """
    leader_rank = struct("novelty", "doc_id", "size")
    doc_bands = summaries.select(
        "novelty", "doc_id", "size", explode("bands").alias("band")
    )
    band_leaders = (
        doc_bands.groupBy("band")
        .agg(F.min(leader_rank).alias("leader"), count("*").alias("sets"))
        .filter(col("sets") > 1)
    )
    candidates = null_safe_join(doc_bands, band_leaders, ["band"]).filter(
        col("leader.doc_id") != col("doc_id")
    )
    sizes = col("size").cast("long"), col("leader.size").cast("long")
    candidates = candidates.filter(threshold.is_met(least(*sizes), *sizes))
    candidates = candidates.select(
        "doc_id", "leader", col("leader.doc_id").alias("family")
    )
    candidates = store(candidates.distinct(), "proposals")

    leaders = summaries.select(
        col("doc_id").alias("family"), col("prefix").alias("leader_prefix")
    )
    with_leader_prefix = null_safe_join(
        candidates,
        filter_possible_matches(leaders, candidates, ["family"]).dropDuplicates(
            ["family"]
        ),
        ["family"],
    )
    pairs = filter_possible_matches(
        summaries.select("doc_id", "size", "prefix"), candidates, ["doc_id"]
    ).join(with_leader_prefix, "doc_id")
    pairs = pairs.withColumn(
        "first_common", get(array_intersect("prefix", "leader_prefix"), 0)
    )
    match_positions = (
        array_position(prefix, col("first_common")) - 1
        for prefix in ("prefix", "leader_prefix")
    )
    max_overlap = least(
        *(
            size - position
            for size, position in zip(sizes, match_positions, strict=True)
        )
    )
    eligible_pairs = pairs.filter(threshold.is_met(max_overlap, *sizes))
    return store(
        eligible_pairs.groupBy("doc_id").agg(F.min("leader")["doc_id"].alias("family")),
        "families",
    )


def pack_families(
    sets: DataFrame,
    threshold: JaccardThreshold,
    members_per_pack: int,
    store: Materializer,
) -> DataFrame:
    """Split families into packs of bounded size, returning each `pack` (`family`, `is_tied`, `part`) and its `members`.

    `sets` must have `doc_id`, `family`, `tokens` and the leader's tokens as `base`. Each member is stored as the tokens
    `added` to and `removed` from the base. `is_tied` is true if it meets the similarity threshold with its leader.
    """
    delta_columns = {
        "added": array_except("tokens", "base"),
        "removed": array_except("base", "tokens"),
    }
    size = F.size("tokens").cast("long")
    base_size = F.size("base").cast("long")
    matches_leader = threshold.is_met(size - F.size("added"), size, base_size).alias(
        "is_tied"
    )
    members = sets.filter(size > 0).withColumns(delta_columns)
    members = store(
        members.select("family", matches_leader, "doc_id", *delta_columns), "members"
    )

    weight = F.sum(_MEMBER_OVERHEAD_TOKENS + F.size("added") + F.size("removed"))
    pack_counts = members.groupBy("family", "is_tied").agg(
        ceil(weight / (members_per_pack * _MEMBER_OVERHEAD_TOKENS)).alias("parts")
    )
    member = struct("doc_id", *delta_columns)
    pack_key = struct(
        "family", "is_tied", pmod(xxhash64(member), col("parts")).alias("part")
    ).alias("pack")
    packs = (
        null_safe_join(members, pack_counts, ["family", "is_tied"])
        .groupBy(pack_key)
        .agg(collect_set(member).alias("members"))
    )
    return store(packs, "packs")


class FamilyPack(NamedTuple):
    """A pack's members, with their deltas from the base stored as sparse (`member`, `token`, `sign`) triples."""

    base: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    member: np.ndarray
    token: np.ndarray
    sign: np.ndarray

    @classmethod
    def of(cls, base: pa.ListScalar, members: pa.ListScalar) -> Self:
        ids, *deltas = members.values.flatten()
        (added, added_counts), (removed, removed_counts) = map(from_lists, deltas)
        member = np.append(
            lengths_to_row_indices(added_counts), lengths_to_row_indices(removed_counts)
        )
        sign = np.repeat([1, -1], [len(added), len(removed)])
        sizes = len(base) + added_counts - removed_counts
        return cls(
            base.values.to_numpy(),
            ids.to_numpy(),
            sizes,
            member,
            np.append(added, removed),
            sign,
        )

    def overlaps(self, other: Self) -> np.ndarray:
        """Return the matrix of intersection sizes between this pack's members and those of `other`."""
        base_overlap = np.count_nonzero(
            lookup_sorted(other.base, self.base) < len(other.base)
        )
        overlaps = (
            base_overlap
            + self._gain_with(other.base)[:, None]
            + other._gain_with(self.base)
        )
        delta_tokens = distinct(self.token)
        shared_delta_tokens = distinct(
            other.token[lookup_sorted(delta_tokens, other.token) < len(delta_tokens)]
        )
        for chunk_start in range(0, len(shared_delta_tokens), _TOKENS_PER_CHUNK):
            tokens = shared_delta_tokens[chunk_start : chunk_start + _TOKENS_PER_CHUNK]
            overlaps += (self._signs(tokens) @ other._signs(tokens).T).astype(np.int64)
        return overlaps

    def _gain_with(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted `tokens`, minus the base's overlap with them."""
        in_tokens = lookup_sorted(tokens, self.token) < len(tokens)
        return np.bincount(self.member, self.sign * in_tokens, len(self.ids)).astype(
            np.int64
        )

    def _signs(self, tokens: np.ndarray) -> np.ndarray:
        signs = np.zeros((len(self.ids), len(tokens) + 1), np.float32)
        signs[self.member, lookup_sorted(tokens, self.token)] = self.sign
        return signs[:, :-1]
