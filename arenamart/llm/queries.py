"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    flatten,
    floor,
    length,
    lit,
    log2,
    sha2,
    size,
    sort_array,
)

from arenamart.llm.bpe import BpeCodec, get_tokenizer_path
from arenamart.llm.exact_dedup import find_exact_duplicates
from arenamart.llm.html_text import extract_main_text
from arenamart.llm.jaccard import JaccardJoin
from arenamart.llm.knn import quantize, top_k_inner_product
from arenamart.llm.labels import HeldOutFold
from arenamart.llm.licenses import BASE_PHRASES, LICENSE_NOTICES, scan_licenses
from arenamart.llm.packing import split_into_pieces, pack_pieces
from arenamart.llm.quality import QualityModel
from arenamart.llm.repeats import remove_repeats
from arenamart.llm.tables import read_table
from arenamart.llm.toxicity import ToxicityModel

TOXICITY_FOLD = HeldOutFold(folds=4, remainder=2)
QUALITY_FOLD = HeldOutFold(folds=3, remainder=1)
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 2


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, with vectors quantized to 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_k_inner_product(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, base phrase positions, and highest match coverage as `score`."""

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    def is_exact_base_match(span: Column) -> Column:
        return (span["template"] < len(BASE_PHRASES)) & (size(span["exact_starts"]) > 0)

    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), BASE_PHRASES + LICENSE_NOTICES
    )
    base_starts = flatten("base.exact_starts")
    return scanned.withColumn("base", F.filter("spans", is_exact_base_match)).select(
        "doc_id",
        "n_words",
        size(base_starts).cast("long").alias("n_base"),
        array_min(base_starts).alias("first_word"),
        array_max(base_starts).alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("spans.label").alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = BpeCodec.for_corpus(docs, get_tokenizer_path()).encode_and_decode(docs)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return JaccardJoin(width=3, similarity=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, flagging scores of at least 0.3. A quarter of the labels are held out."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs,
        TOXICITY_FOLD.training_labels(read_table(spark, data_dir, "labels"), "toxic"),
    )
    return _scores_to_predictions(model.score(docs), TOXICITY_FOLD, 0.3)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 4,096-token training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as the one to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, accepting scores of at least 0.5. A third of the labels are held out."""
    scores = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _scores_to_predictions(scores, QUALITY_FOLD, 0.5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return each document's removal counts and a digest of what remains."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"), window=400)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in `data_dir`, using the log2 bucket of `n_chars` as a metadata feature."""
    labels = QUALITY_FOLD.training_labels(
        read_table(spark, data_dir, "labels"), "quality"
    )
    return QualityModel.fit(
        read_table(spark, data_dir, "documents"),
        labels,
        metadata=[floor(log2("n_chars"))],
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Split and pack `docs`, replacing each piece's token ids with a CRC32 checksum."""
    pieces = split_into_pieces(
        docs,
        BpeCodec.for_corpus(docs, get_tokenizer_path()),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )
    piece_checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(piece_checksums, SEQUENCE_LENGTH)


def _scores_to_predictions(
    scores: DataFrame, fold: HeldOutFold, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        fold.contains().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
