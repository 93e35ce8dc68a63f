"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Null IDs, null texts, duplicate rows and extra columns are handled as documented by the
stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from arenamart.llm.exact_dedup import drop_exact_duplicates
from arenamart.llm.jaccard import JaccardJoin
from arenamart.llm.queries import build_packing_manifest, quality_model
from arenamart.llm.repeats import strip_repeats_from_text
from arenamart.llm.tables import read_table
from arenamart.scratch import materialize, workspace

# A repeated passage is removed if it reaches either of these lengths.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the labels in `sf_dir`."""
    return quality_model(spark, sf_dir).keep_good(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(width=5, similarity=0.8).drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least PASSAGE_WORDS or PASSAGE_BYTES and recompute `n_chars`. Keeps all rows."""
    stripped_docs = strip_repeats_from_text(docs, PASSAGE_BYTES, words=PASSAGE_WORDS)
    return stripped_docs.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return a manifest of each chunk's position in the training sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as store:
        for name, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
