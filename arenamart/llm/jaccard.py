"""Exact Jaccard similarity self-join of documents on word shingles, using set-relation skipping.

See Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017). `skip_index` implements
index-level skipping, and `set_families` implements answer-level skipping by deriving a set's results from those of a
similar set. Each family is indexed once, so thousands of near-duplicates cost the index no more than a few documents.
Only set prefixes are shuffled for every document; the full text is shuffled only if the document has a candidate that
`set_signatures` cannot rule out.

A document's set consists of its distinct shingles of `width` consecutive words, after splitting on ASCII whitespace and
lowercasing A-Z. A text with fewer words forms a single shingle. A null or blank text has an empty set and no matches.
Shingles are identified by a 54-bit hash. Rows with a null id have no matches either, and rows that share an id are
treated as one document with the union of their matches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    posexplode,
)

from arenamart.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from arenamart.llm.set_families import (
    FamilyPack,
    assign_families,
    compute_minhash_bands,
    pack_families,
)
from arenamart.llm.set_signatures import filter_by_signature, compute_signatures
from arenamart.llm.shingle_sets import FIRST_COMMON_TOKEN, TokenFrequencyOrder
from arenamart.llm.skip_index import JaccardThreshold, find_candidate_family_pairs
from arenamart.llm.tables import doc_id, select_texts, row_as_struct
from arenamart.llm.workers import Columns, map_arrow_partitions, map_text_batches
from arenamart.operators.components import connected_components
from arenamart.operators.lookup import filter_possible_matches, sparse_join
from arenamart.scratch import Materializer, materialize, workspace

_LINKS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class JaccardJoin:
    """Finds documents whose sets of `width`-word shingles have a Jaccard similarity of at least `similarity`.

    `list_entries` and `pack_members` limit the chunk sizes used to split long posting lists and large families. They
    do not affect the results.
    """

    width: int = 5
    similarity: float = 0.8
    list_entries: int = 1024
    pack_members: int = 256

    def __post_init__(self):
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be above 0 and at most 1."
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs as `left_id` < `right_id`, with the sizes of their `intersection` and `union`.

        A group of n duplicates produces about n^2 / 2 pairs. Use `components` if only the groups are needed.
        """
        schema = "left_id long, right_id long, intersection long, union long"
        with workspace(docs.sparkSession, "jaccard") as store:
            links = self._search(docs, store).solve(
                lit(True), lambda links: links, schema
            )
            return materialize(links.distinct(), "similar-pairs")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component)."""
        with workspace(docs.sparkSession, "jaccard") as store:
            search = self._search(docs, store)
            doc_components = search.summaries.join(
                search.components(store), "doc_id", "left"
            ).select(
                "doc_id",
                col("size").cast("long").alias("n_shingles"),
                coalesce("component", "doc_id").alias("component_id"),
            )
            return materialize(doc_components, "near-copy-groups")

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop rows linked directly or transitively to a smaller id, and return the rest of `docs` unchanged."""
        with workspace(docs.sparkSession, "jaccard") as store:
            doc_components = self._search(docs, store).components(store)
            duplicate_ids = materialize(
                doc_components.filter(col("doc_id") != col("component")).select(
                    "doc_id"
                ),
                "near-copies",
            )
        return sparse_join(
            docs.select(doc_id(), row_as_struct()),
            duplicate_ids,
            ["doc_id"],
            "left_anti",
        ).select("row.*")

    def _search(self, docs: DataFrame, store: Materializer) -> "_Search":
        texts = select_texts(docs)
        threshold = JaccardThreshold(
            Fraction(self.similarity).limit_denominator(1_000_000)
        )
        token_order = docs.sparkSession.sparkContext.broadcast(
            TokenFrequencyOrder.of_corpus(texts, self.width)
        )
        summaries = store(
            _compute_set_summaries(texts, token_order, threshold), "summaries"
        )
        valid_summaries = summaries.filter(col("doc_id").isNotNull())
        followers = assign_families(valid_summaries, threshold, store)
        follower_summaries = store(
            sparse_join(valid_summaries, followers, ["doc_id"]).drop("bands"),
            "following",
        )
        leader_summaries = sparse_join(
            valid_summaries, followers, ["doc_id"], "left_anti"
        ).withColumnRenamed("doc_id", "family")
        candidates = find_candidate_family_pairs(
            _build_prefix_postings(leader_summaries, follower_summaries, store),
            threshold,
            self.list_entries,
            store,
        )
        candidates = store(
            filter_by_signature(
                store(candidates, "unscreened"),
                leader_summaries,
                follower_summaries,
                threshold,
            ),
            "candidates",
        )

        families = followers.select("family").union(
            candidates.select(explode(array("left", "right")))
        )
        leaders = store(_get_leader_texts(texts, families), "leaders").withColumn(
            "base", col("texts")[0]
        )
        bases = leaders.drop("texts")
        follower_texts = filter_possible_matches(texts, followers, ["doc_id"]).join(
            followers.join(bases, "family"), "doc_id"
        )
        leader_texts = leaders.select(
            col("family").alias("doc_id"),
            explode("texts").alias("text"),
            "family",
            "base",
        )
        packs = pack_families(
            _build_token_sets(follower_texts.unionByName(leader_texts), token_order),
            threshold,
            self.pack_members,
            store,
        )
        return _Search(threshold, token_order, summaries, candidates, bases, packs)


@dataclass(frozen=True)
class _Search:
    """Intermediate join state: the `summaries` of all sets and the candidate family pairs (`candidates`).

    For families that may have matches, `bases` holds the leader texts and `packs` holds the members.
    """

    threshold: JaccardThreshold
    order: Broadcast
    summaries: DataFrame
    candidates: DataFrame
    bases: DataFrame
    packs: DataFrame

    def components(self, store: Materializer) -> DataFrame:
        """Return the `component` of each linked `doc_id`.

        Members of `is_tied` packs are connected through their leader, so they need no pairwise comparison.
        """
        leader_links = self.packs.filter("pack.is_tied").select(
            explode("members.doc_id"), "pack.family"
        )
        verified_links = self.solve(
            ~col("pack.is_tied"), _reduce_to_spanning_forest, "one long, other long"
        )
        links = store(
            verified_links.union(leader_links)
            .filter(col("one") != col("other"))
            .distinct(),
            "links",
        )
        return connected_components(links, "one", "other").withColumnRenamed(
            "node", "doc_id"
        )

    def solve(
        self,
        compare_within_family: Column,
        reduce_links: Callable[[np.ndarray], np.ndarray],
        schema: str,
    ) -> DataFrame:
        """Find the similar pairs between packs and apply `reduce_links` to them in batches of bounded size."""
        threshold = self.threshold
        token_order = self.order

        def iter_packs(tiles: pa.RecordBatch, side: str) -> Iterator[FamilyPack]:
            texts = tiles[f"{side}_base"].dictionary_encode()
            bases = to_list_array(*token_order.value.sets(texts.dictionary))
            return map(
                FamilyPack.of,
                (bases[index] for index in texts.indices.to_pylist()),
                tiles[f"{side}_members"],
            )

        def compare_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            buffer, buffer_size = [], 0
            for tiles in batches:
                for left, right in zip(
                    iter_packs(tiles, "left"), iter_packs(tiles, "right"), strict=True
                ):
                    buffer.append(_find_similar_pairs(left, right, threshold))
                    buffer_size += buffer[-1].shape[1] + 1
                    if buffer_size > _LINKS_PER_BATCH:
                        yield reduce_links(np.hstack(buffer))
                        buffer, buffer_size = [], 0
            if buffer:
                yield reduce_links(np.hstack(buffer))

        return map_arrow_partitions(
            self._tiles(compare_within_family), compare_packs, schema
        )

    def _tiles(self, compare_within_family: Column) -> DataFrame:
        """Return the bases and members of each pack pair to compare, across candidate families and within a family."""

        def select_pack_keys(side: str, packs: DataFrame) -> DataFrame:
            return packs.select(
                col("pack.family").alias(side), col("pack").alias(f"{side}_pack")
            )

        within_family = select_pack_keys(
            "left", self.packs.filter(compare_within_family)
        ).withColumn("right", col("left"))
        tiles = self.candidates.join(
            select_pack_keys("left", self.packs), "left"
        ).unionByName(within_family)
        tiles = tiles.join(select_pack_keys("right", self.packs), "right").filter(
            col("left_pack") <= col("right_pack")
        )
        for side in ("left", "right"):
            tiles = tiles.join(self.bases.toDF(side, f"{side}_base"), side)
            tiles = tiles.join(
                self.packs.toDF(f"{side}_pack", f"{side}_members"), f"{side}_pack"
            )
        return tiles.select("left_base", "left_members", "right_base", "right_members")


def _compute_set_summaries(
    texts: DataFrame, token_order: Broadcast, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each set's size, prefix, signature, MinHash bands and `novelty` (its fraction of rare tokens)."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        tokens, sizes = token_order.value.sets(batch["text"])
        offsets = lengths_to_offsets(sizes)
        prefix_lengths = threshold.prefix_length(sizes)
        novelty = np.diff(
            lengths_to_offsets(tokens < FIRST_COMMON_TOKEN)[offsets]
        ) / np.maximum(sizes, 1)
        prefixes = to_list_array(
            tokens[concat_ranges(offsets[:-1], prefix_lengths)], prefix_lengths
        )
        return (
            batch["doc_id"],
            sizes,
            prefixes,
            compute_signatures(tokens, sizes),
            compute_minhash_bands(tokens, sizes),
            novelty,
        )

    schema = "doc_id long, size int, prefix array<long>, signature binary, bands array<long>, novelty double"
    return map_text_batches(texts, summarize_batch, schema)


def _build_token_sets(texts: DataFrame, token_order: Broadcast) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        doc_tokens, base_tokens = (
            to_list_array(*token_order.value.sets(batch[column]))
            for column in ("text", "base")
        )
        return batch["doc_id"], batch["family"], doc_tokens, base_tokens

    return map_text_batches(
        texts,
        tokenize_batch,
        "doc_id long, family long, tokens array<long>, base array<long>",
    )


def _build_prefix_postings(
    leader_summaries: DataFrame, follower_summaries: DataFrame, store: Materializer
) -> DataFrame:
    """Build postings for all prefix tokens, merging a family's same-size followers at each token's minimum position."""
    posting_columns = "family", "size", posexplode("prefix").alias("position", "token")
    follower_postings = (
        follower_summaries.select(*posting_columns)
        .groupBy("family", "size", "token")
        .agg(F.min("position").alias("position"))
    )
    return leader_summaries.select(*posting_columns).unionByName(
        store(follower_postings, "family-postings")
    )


def _get_leader_texts(texts: DataFrame, families: DataFrame) -> DataFrame:
    """Return the `texts` of each family's leader. There is exactly one unless several rows share the leader's id."""
    prefiltered_texts = filter_possible_matches(
        texts.withColumnRenamed("doc_id", "family"), families, ["family"]
    )
    return (
        prefiltered_texts.join(families.distinct(), "family")
        .groupBy("family")
        .agg(collect_set("text").alias("texts"))
    )


def _find_similar_pairs(
    left: FamilyPack, right: FamilyPack, threshold: JaccardThreshold
) -> np.ndarray:
    """Return the smaller id, larger id, intersection size and union size of each similar pair across two packs."""
    overlaps = left.overlaps(right)
    is_match = threshold.is_met(overlaps, left.sizes[:, None], right.sizes) & (
        left.ids[:, None] != right.ids
    )
    left_idx, right_idx = is_match.nonzero()
    ids = np.sort([left.ids[left_idx], right.ids[right_idx]], axis=0)
    intersections = overlaps[left_idx, right_idx]
    return np.vstack(
        [
            ids,
            intersections,
            left.sizes[left_idx] + right.sizes[right_idx] - intersections,
        ]
    )


def _reduce_to_spanning_forest(links: np.ndarray) -> np.ndarray:
    """Reduce `links` to a spanning forest that links each document to the smallest id in its component."""
    ids, endpoints = np.unique(links[:2], return_inverse=True)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([ids, ids[root]])
