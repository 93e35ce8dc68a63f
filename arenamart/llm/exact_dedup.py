"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame operations only.

See Fagin et al., "Extendible Hashing" (TODS 1979). Each text is keyed by a 64-bit hash. The directory maps a key's
leading bits to a bucket, and doubles until no bucket overflows. The task that processes a bucket compares the texts
byte by byte and resolves hash collisions by chaining, so collisions never affect the result. A text with a unique key
needs no comparison, so its bytes are not stored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from arenamart.llm.tables import doc_id, text_or_empty, row_as_struct
from arenamart.operators.lookup import sparse_join
from arenamart.scratch import materialize, workspace

MAX_KEYS_PER_BUCKET = 1024

# The directory is capped at 2**MAX_DEPTH slots. Beyond that, buckets grow instead of splitting.
MAX_DEPTH = 16

# Keys with more rows than this are pre-aggregated map-side before the shuffle by bucket, to limit skew.
_HOT_KEY_ROWS = 32

KeyFunction = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    bucket_keys: int = MAX_KEYS_PER_BUCKET,
    key_of: KeyFunction = xxhash64,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Rows with identical text form a duplicate group, with null treated as an empty string. Exactly one row per group
    is kept, even if entire rows are duplicated: one with the largest `doc_id`. Null ids sort lowest.
    """
    hashed_docs = _with_hash_key(
        docs, key_of, sha2(text_or_empty(), 256).alias("text_sha256")
    )
    directory, duplicate_keys = _plan_buckets(hashed_docs, bucket_keys)
    probes = _build_probe_rows(
        sparse_join(hashed_docs, duplicate_keys, ["key"], "left")
    )
    matches = HashIndex.build(probes, directory).look_up(probes)
    return matches.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    bucket_keys: int = MAX_KEYS_PER_BUCKET,
    key_of: KeyFunction = xxhash64,
) -> DataFrame:
    """Deduplicate `docs` by text, returning the rows that `find_exact_duplicates` marks as kept, unchanged."""
    hashed_docs = _with_hash_key(docs, key_of, row_as_struct())
    directory, duplicate_keys = _plan_buckets(hashed_docs, bucket_keys)
    probes = _build_probe_rows(sparse_join(hashed_docs, duplicate_keys, ["key"]))
    deduplicated = HashIndex.build(probes, directory).look_up(probes).filter("kept")
    return (
        sparse_join(hashed_docs, duplicate_keys, ["key"], "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


class Bucket(NamedTuple):
    """A hash bucket covering the keys whose leading `depth` bits equal `prefix`."""

    prefix: int
    depth: int

    @property
    def cells(self) -> range:
        """The range of MAX_DEPTH-bit key prefixes that this bucket covers. The first one is the bucket id."""
        return range(
            self.prefix << (MAX_DEPTH - self.depth),
            (self.prefix + 1) << (MAX_DEPTH - self.depth),
        )

    def halves(self) -> tuple[Self, Self]:
        return Bucket(2 * self.prefix, self.depth + 1), Bucket(
            2 * self.prefix + 1, self.depth + 1
        )


def build_hash_directory(
    prefix_counts: Sequence[int], bucket_keys: int
) -> list[Bucket]:
    """Return the bucket for each directory slot, given the number of keys per MAX_DEPTH-bit prefix.

    When the directory doubles, an overflowing bucket is split across its two new slots. For any other bucket, both
    slots point to it.
    """
    cumulative_counts = [0, *accumulate(prefix_counts)]

    def needs_split(bucket: Bucket) -> bool:
        prefixes = bucket.cells
        return (
            len(prefixes) > 1
            and cumulative_counts[prefixes.stop] - cumulative_counts[prefixes.start]
            > bucket_keys
        )

    slots = [Bucket(0, 0)]
    while any(map(needs_split, slots)):
        slots = [
            child
            for bucket in slots
            for child in (bucket.halves() if needs_split(bucket) else (bucket, bucket))
        ]
    return slots


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored as two Parquet tables: a `directory` of 2**depth slots, and `entries` ordered by key."""

    depth: int
    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(cls, probes: DataFrame, slots: Sequence[Bucket]) -> Self:
        """Write one entry per distinct text, with its position in the collision chain (`link`) and the row to keep."""
        depth = len(slots).bit_length() - 1
        bucket_ids = split(
            lit(",".join(str(bucket.cells.start) for bucket in slots)), ","
        ).cast("array<int>")
        single_row = probes.sparkSession.range(1, numPartitions=1)
        directory = materialize(
            single_row.select(posexplode(bucket_ids).alias("slot", "bucket")),
            "hash-directory",
        )

        agg_exprs = F.max("keeper").alias("keeper"), F.sum("group_size").alias(
            "group_size"
        )
        candidate_cols = (
            "key",
            "witness",
            struct("doc_id", "row_no").alias("keeper"),
            lit(1).alias("group_size"),
        )
        is_hot = col("key_rows") > _HOT_KEY_ROWS
        hot_candidates = (
            probes.filter(is_hot)
            .select(*candidate_cols)
            .groupBy("key", "witness")
            .agg(*agg_exprs)
        )
        candidates = (
            probes.filter(~is_hot).select(*candidate_cols).unionByName(hot_candidates)
        )

        partitioned = _with_bucket(candidates, directory, depth).repartition("bucket")
        entries = partitioned.groupBy("bucket", "key", "witness").agg(*agg_exprs)
        chain_window = Window.partitionBy("bucket", "key").orderBy("witness")
        chained_entries = entries.withColumn("link", row_number().over(chain_window))
        return cls(depth, directory, materialize(chained_entries, "hash-buckets"))

    def look_up(self, probes: DataFrame) -> DataFrame:
        """Join each probe row to the entry with the same bucket, key and text bytes, adding `keep_id` and `kept`."""
        matches = _with_bucket(probes, self.directory, self.depth).join(
            self.entries, ["bucket", "key", "witness"]
        )
        return matches.withColumns(
            {
                "keep_id": col("keeper.doc_id"),
                "kept": col("keeper.row_no") == col("row_no"),
            }
        )


def _with_hash_key(docs: DataFrame, key_of: KeyFunction, payload: Column) -> DataFrame:
    return docs.select(
        doc_id(),
        key_of(text_or_empty()).alias("key"),
        text_or_empty().alias("text"),
        payload,
    )


def _plan_buckets(
    hashed_docs: DataFrame, bucket_keys: int
) -> tuple[list[Bucket], DataFrame]:
    """Return the directory slots, and the keys that occur more than once with their row counts (`key_rows`)."""
    with workspace(hashed_docs.sparkSession, "hash-keys") as store:
        key_counts = store(
            hashed_docs.groupBy("key").agg(count("*").alias("key_rows")), "keys"
        )
        prefix_counts = dict(
            key_counts.groupBy(_hash_prefix(MAX_DEPTH)).count().collect()
        )
        slots = build_hash_directory(
            [prefix_counts.get(prefix, 0) for prefix in range(1 << MAX_DEPTH)],
            bucket_keys,
        )
        return slots, materialize(key_counts.filter(col("key_rows") > 1), "shared-keys")


def _build_probe_rows(df: DataFrame) -> DataFrame:
    """Add the text bytes to compare as `witness`, and materialize the rows so the `row_no` tie-breaker is stable."""
    probe_cols = {
        "witness": when(col("key_rows") > 1, col("text")).otherwise("").cast("binary"),
        "key_rows": coalesce("key_rows", lit(1)),
        "row_no": monotonically_increasing_id(),
    }
    return materialize(df.withColumns(probe_cols).drop("text"), "hash-probes")


def _with_bucket(df: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    return (
        df.withColumn("slot", _hash_prefix(depth))
        .join(broadcast(directory), "slot")
        .drop("slot")
    )


def _hash_prefix(num_bits: int) -> Column:
    return shiftright(
        shiftrightunsigned("key", 64 - MAX_DEPTH), MAX_DEPTH - num_bits
    ).cast("int")
