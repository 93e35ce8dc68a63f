"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key owner size score label words tokens spans kept family length offset ids metadata".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, some non-ASCII. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    syllables = "ka lo mi ré tu shen bra vo ül ny dor pa zi qua fen".split()
    stop_words = "the of and a to in".split()

    def random_word() -> str:
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        return word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]

    return "".join(random_word() for _ in range(num_words)).strip()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit}"
        ] * rng.choice([0, 1, 1])
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case documents.

    Covers null, empty and blank texts, a very long text and word, null, negative and duplicate IDs, and a duplicate row.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, "one"),
        (9005, generate_text(9005, 30_000)),
        (9006, "x" * 5_000),
        (9007, "Ünï ΣΑΣ 東京 😀 \x00 end"),
        (None, generate_text(9008, 80)),
        (None, None),
        (-5, generate_text(9009, 80)),
        (9010, generate_text(9010, 80)),
        (9010, generate_text(9010, 80)),
        (9011, generate_text(9011, 80)),
        (9011, generate_text(9012, 80)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose name collisions in the operators."""
    df = make_typed_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_typed_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(2)


def load_sample_texts(data_dir: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()
