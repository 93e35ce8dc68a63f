"""Training labels and the held-out fold for the classifiers."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, when, xxhash64

from arenamart.llm.tables import doc_id


class HeldOutFold(NamedTuple):
    """The fold of documents for which the CRC-32 of the id string, modulo `folds`, equals `remainder`."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        """Return a predicate for membership in this fold. Null ids belong to no fold."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )

    def training_labels(self, labels: DataFrame, label_column: str) -> DataFrame:
        """Return `doc_id` and `label` (read from `label_column`) for the rows outside this fold."""
        return labels.filter(~self.contains()).select(
            "doc_id", col(label_column).alias("label")
        )


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls, other values and ids with conflicting labels."""
    binary_labels = (
        labels.select(doc_id(), col("label").cast("int"))
        .dropna()
        .filter(col("label").isin(0, 1))
    )
    consistent_label = when(F.min("label") == F.max("label"), F.min("label"))
    return binary_labels.groupBy("doc_id").agg(consistent_label.alias("label")).dropna()


def sample_training_labels(
    labels: DataFrame, docs: DataFrame, max_rows: int
) -> DataFrame:
    """Return the valid labels of up to `max_rows` of the `docs`, sampled by id hash, with a broadcast hint."""
    matched_labels = filter_valid_labels(labels).join(
        docs.select(doc_id()), "doc_id", "left_semi"
    )
    return broadcast(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
