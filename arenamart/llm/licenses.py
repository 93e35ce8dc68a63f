"""Licence notice detection by n-gram diagonal voting, using only DataFrame operations.

Each word n-gram in a document is hashed and joined to the template n-grams. A match at document position p and
template position t votes for the diagonal p - t. An exact notice puts all its votes on one diagonal, while an inserted
or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged into a candidate span,
which is then verified word by word. The documents are scanned once and only the matches are shuffled.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from arenamart.llm.tables import select_texts

# A word is a sequence of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Limit on the total word count across all templates, because they are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000

# Columns that identify an input row and are carried through every aggregation.
_ROW_KEY = ("doc_id", "text_hash", "row_no", "n_words")


class Template(NamedTuple):
    label: str
    text: str


# Phrases that indicate a licence family, or that no licence is granted.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Standard notices and opening phrases of common public licences.
LICENSE_NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2.0", "General Public License, version 2"),
    Template("gpl-3.0", "General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Template("mpl-2.0", "Mozilla Public License, v. 2.0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + LICENSE_NOTICES,
    gram: int = 2,
    max_drift: int = 3,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the `spans` that match a template for each row, with spans in text order.

    Each span has its zero-based `first_word` and `last_word`, the `template` index and `label`, the fraction of
    template words matched in order (`coverage`), and the start positions of exact matches (`exact_starts`). Up to
    `max_drift` consecutive words may be inserted or deleted. Null and empty texts have no words and no spans. Rows
    with a null or duplicate id are scanned like any other row.
    """
    templates_df = _tokenize_templates(docs.sparkSession, templates, gram)
    spans = _merge_diagonals(
        _count_diagonal_votes(_match_ngrams(docs, templates_df, gram), gram), max_drift
    )
    has_enough_votes = col("votes") * gram >= col("template_words") * min_coverage
    spans = spans.withColumn(
        "chain", when(has_enough_votes, _longest_chain(col("matches"), gram))
    )
    coverage = col("chain.covered") / col("template_words")
    span = struct(
        col("chain.first").cast("long").alias("first_word"),
        (col("chain.position") + gram - 1).cast("long").alias("last_word"),
        "template",
        "label",
        coverage.alias("coverage"),
        "exact_starts",
    )
    verified_spans = sort_array(collect_list(when(coverage >= min_coverage, span)))
    return (
        spans.groupBy(*_ROW_KEY)
        .agg(verified_spans.alias("spans"))
        .select("doc_id", "n_words", "spans")
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template], gram: int
) -> DataFrame:
    word_counts = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if min(word_counts) < gram or sum(word_counts) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need at least {gram} words each, and at most {MAX_TEMPLATE_WORDS} together."
        )
    template_array = array(
        *(
            struct(lit(label).alias("label"), lit(text).alias("text"))
            for label, text in templates
        )
    )
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "given")
    )
    return templates_df.select(
        "template", "given.label", _tokenize(col("given.text")).alias("words")
    )


def _match_ngrams(docs: DataFrame, templates_df: DataFrame, gram: int) -> DataFrame:
    """Join document n-grams (`position`) to template n-grams (`place`) by hash, keeping at least one row per text."""
    template_ngrams = templates_df.select(
        "template",
        "label",
        size("words").alias("template_words"),
        _explode_ngrams(gram).alias("place", "template_gram"),
    )
    texts = select_texts(docs).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        monotonically_increasing_id().alias("row_no"),
        _tokenize(col("text")).alias("words"),
    )
    texts = texts.withColumn("n_words", size("words").cast("long"))
    doc_ngrams = texts.select(
        *_ROW_KEY, _explode_ngrams(gram).alias("position", "gram")
    )
    matches = doc_ngrams.join(
        broadcast(template_ngrams),
        xxhash64("gram") == xxhash64("template_gram"),
        "left",
    )
    matches = matches.filter(
        col("template").isNotNull() | (coalesce("position", lit(0)) == 0)
    )
    matches = matches.withColumn(
        "same_words", col("gram") == col("template_gram")
    ).drop("gram", "template_gram")
    # This is the only shuffle. The partition key excludes `row_no`, which may change when a task is retried.
    return matches.repartition("doc_id", "text_hash")


def _count_diagonal_votes(matches: DataFrame, gram: int) -> DataFrame:
    diagonal = (col("position") - col("place")).cast("long").alias("diagonal")
    diagonals = matches.groupBy(
        *_ROW_KEY, "template", "label", "template_words", diagonal
    ).agg(
        count("place").alias("votes"),
        collect_list(when(col("same_words"), struct("position", "place"))).alias(
            "matches"
        ),
    )
    return diagonals.withColumn(
        "is_exact", size("matches") == col("template_words") - gram + 1
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    window_spec = Window.partitionBy(*_ROW_KEY, "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window_spec) > max_drift
    banded = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", count_if("is_apart").over(window_spec)
    )
    return banded.groupBy(*_ROW_KEY, "template", "label", "template_words", "band").agg(
        F.sum("votes").alias("votes"),
        flatten(collect_list("matches")).alias("matches"),
        sort_array(collect_list(when(col("is_exact"), col("diagonal")))).alias(
            "exact_starts"
        ),
    )


def _longest_chain(matches: Column, gram: int) -> Column:
    """Greedily chain the matches that advance in both document and template, counting the template words covered.

    If the span contains an exact match, only that diagonal is used, so spurious matches cannot break the chain.
    """

    def build_chain(
        first_position: Column, match: Column, covered_words: Column
    ) -> Column:
        position_cols = match["position"].alias("position"), match["place"].alias(
            "place"
        )
        return struct(
            first_position.alias("first"),
            *position_cols,
            covered_words.alias("covered"),
        )

    def extend_chain(chain: Column, match: Column) -> Column:
        new_words = least(
            match["position"] - chain["position"],
            match["place"] - chain["place"],
            lit(gram),
        )
        return when(
            new_words > 0,
            build_chain(chain["first"], match, chain["covered"] + new_words),
        ).otherwise(chain)

    def is_candidate(match: Column) -> Column:
        return (size("exact_starts") == 0) | (
            match["position"] - match["place"] == get("exact_starts", 0)
        )

    candidates = F.filter(matches, is_candidate)
    first_match = array_min(candidates)
    return aggregate(
        sort_array(candidates),
        build_chain(first_match["position"], first_match, lit(gram)),
        extend_chain,
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def _explode_ngrams(gram: int) -> Column:
    """Explode `words` into (position, n-gram) rows for n = `gram`, or one row of nulls if there are no n-grams."""
    num_ngrams = greatest(size("words") - gram + 1, lit(0))
    return posexplode_outer(
        arrays_zip(
            *(F.slice("words", offset + 1, num_ngrams) for offset in range(gram))
        )
    )
