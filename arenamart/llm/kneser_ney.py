"""Per-class interpolated Kneser-Ney bigram models, stored as Spark tables.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). Each class's bigram
probabilities back off to its continuation counts, then to the continuation counts pooled over all classes, and finally
to a uniform distribution. The tables are materialized so that Spark knows their sizes and broadcasts them only when
they are small.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
)

from arenamart.operators.joins import null_safe_join
from arenamart.scratch import materialize

DISCOUNT = 0.75


@dataclass(frozen=True)
class KneserNey:
    """A model of bigram `counts`, per-context totals (`contexts`) and continuation probabilities (`continuations`)."""

    classes: Sequence[str]
    counts: DataFrame
    contexts: DataFrame
    continuations: DataFrame

    @classmethod
    def estimate(
        cls, counts: DataFrame, vocabulary: DataFrame, classes: Sequence[str]
    ) -> Self:
        """Estimate the model from bigram counts.

        `counts` has one row per (`previous`, `word`) and one count column per class. `vocabulary` lists every `word`.
        """

        def count_nonzero(class_name: str) -> Column:
            return count_if(col(class_name) > 0)

        def aggregate_totals(class_name: str) -> Column:
            return struct(
                F.sum(class_name).alias("total"),
                count_nonzero(class_name).alias("kinds"),
            ).alias(f"{class_name}_mass")

        counts = materialize(
            counts.select("previous", "word", *classes), "bigram-counts"
        )
        contexts = materialize(
            counts.groupBy("previous").agg(*map(aggregate_totals, classes)),
            "bigram-contexts",
        )

        count_columns = "shared", *classes
        continuation_counts = counts.withColumn(
            "shared", sum(map(col, classes))
        ).groupBy("word")
        continuation_counts = continuation_counts.agg(
            *(count_nonzero(column).alias(column) for column in count_columns)
        )
        continuation_counts = (
            vocabulary.select("word")
            .join(continuation_counts, "word", "left")
            .fillna(0)
        )
        vocab_size, *totals = continuation_counts.agg(
            F.count("*"), *map(aggregate_totals, count_columns)
        ).first()
        totals_by_class = dict(zip(count_columns, totals, strict=True))

        def continuation_probability(class_name: str, backoff: Column) -> Column:
            return _discounted_probability(
                col(class_name), *map(lit, totals_by_class[class_name]), backoff
            )

        shared_prob = continuation_probability("shared", lit(1 / max(vocab_size, 1)))
        class_probs = (
            continuation_probability(class_name, shared_prob).alias(
                f"{class_name}_continuation"
            )
            for class_name in classes
        )
        return cls(
            tuple(classes),
            counts,
            contexts,
            materialize(
                continuation_counts.select("word", *class_probs), "continuations"
            ),
        )

    def probabilities(self, bigrams: DataFrame) -> DataFrame:
        """Return the in-vocabulary `bigrams` with one P(`word` | `previous`, class) column per class."""
        joined = null_safe_join(bigrams, self.counts, ["previous", "word"], "left")
        joined = null_safe_join(
            null_safe_join(joined, self.contexts, ["previous"], "left"),
            self.continuations,
            ["word"],
        )

        def conditional_probability(class_name: str) -> Column:
            context_totals = col(f"{class_name}_mass")
            return _discounted_probability(
                col(class_name),
                context_totals["total"],
                context_totals["kinds"],
                col(f"{class_name}_continuation"),
            ).alias(class_name)

        return joined.select(
            *bigrams.columns, *map(conditional_probability, self.classes)
        )


def _discounted_probability(
    count: Column, total: Column, num_types: Column, backoff: Column
) -> Column:
    """Return `count` / `total` with absolute discounting, interpolated with `backoff`.

    Each of the `num_types` observed word types contributes DISCOUNT to the backoff weight. Nulls are treated as zero.
    """
    discounted_count = greatest(count - DISCOUNT, lit(0.0))
    return coalesce(
        try_divide(discounted_count + DISCOUNT * num_types * backoff, total), backoff
    )
