import shutil
import string

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from arenamart.llm.tables import read_table
from arenamart.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal


def write_data_dir(output_dir, small_dir: str, rows: list[dict]) -> str:
    schema = pq.read_schema(f"{small_dir}/documents.parquet").append(
        pa.field("score", pa.string())
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / "documents.parquet")
    shutil.copyfile(f"{small_dir}/labels.parquet", output_dir / "labels.parquet")
    return str(output_dir)


def test_each_stage_removes_its_injected_bad_data(spark, small_dir, tmp_path):
    passage = generate_text(4, 51)
    injected_texts = {
        1001: generate_text(1, 300),
        1002: "BUY!! NOW!! " * 100,
        1003: generate_text(2, 300),
        1004: generate_text(2, 300),
        1005: generate_text(3, 300),
        1006: apply_random_edits(generate_text(3, 300), 0, 3),
        1007: f"{generate_text(5, 200)}<{passage}",
        1008: f"{passage}>{generate_text(6, 200)}",
    }
    extra_rows = [
        dict(doc_id=doc_id, text=text, n_chars=len(text or ""))
        for doc_id, text in (*injected_texts.items(), *edge_case_rows())
    ]
    data_dir = write_data_dir(
        tmp_path,
        small_dir,
        pq.read_table(f"{small_dir}/documents.parquet").to_pylist() + extra_rows,
    )
    docs, remaining_ids = read_table(spark, data_dir, "documents"), set(injected_texts)
    input_dtypes = docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], [{1002}, {1003}, {1006}, set()], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir), name),
            remaining_ids - dropped_ids,
        )
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        assert (
            docs.dtypes == input_dtypes
            and rows_by_id.keys() & injected_texts.keys() == remaining_ids
        )

    expected = injected_texts | {
        1007: f"{generate_text(5, 200)}<",
        1008: f">{generate_text(6, 200)}",
    }
    assert all(
        (rows_by_id[doc_id].text, rows_by_id[doc_id].n_chars)
        == (expected[doc_id], len(expected[doc_id]))
        for doc_id in remaining_ids
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert pieces.filter("start = 0").count() == docs.count()


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(
    spark, small_dir
):
    letters = " ".join(string.ascii_letters[:51])
    fifty_words = " ".join(map(str, range(50)))
    long_passage = f"{generate_text(1, 60)} {letters} {generate_text(2, 60)}"
    cases = [
        (f"één {letters} two", "één  two"),
        (letters, ""),
        (f"<{long_passage}>", "<>"),
        (f"[{long_passage}]", "[]"),
    ]
    cases += [
        (text, text)
        for text in (
            f"one {fifty_words}",
            f"{fifty_words} two",
            letters[::-1],
            "",
            None,
        )
    ]
    docs = make_documents_df(spark, enumerate(text for text, _ in cases))
    result = corpus_pipeline.cut_repeated_passages(spark, docs, small_dir)
    assert_rows_equal(
        result.select("doc_id", "text"),
        list(enumerate(expected for _, expected in cases)),
    )


def test_empty_corpus_returns_no_sequences(spark, small_dir, tmp_path):
    result = corpus_pipeline.run(spark, write_data_dir(tmp_path, small_dir, []))
    assert "sequence_id" in result.columns and result.isEmpty()
