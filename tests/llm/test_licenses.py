from operator import attrgetter

import pytest

from arenamart.llm.licenses import Template, scan_licenses
from arenamart.llm.queries import license_labels
from tests.llm import brute_force
from tests.llm.support import make_documents_df, edge_case_rows, load_sample_texts
from tests.support import assert_rows_equal, executed_plan

# Synthetic license notice, made up for these tests.
LICENSE_NOTICE = "anyone may copy this text and change it as long as the name of its author stays with it"


def test_base_phrases_match_brute_force(spark, small_dir, tmp_path):
    edge_case_texts = [
        "cc by cc by CC-BY cc cc by by",
        "ALL\nrights...Reserved; the GNU General_Public_License",
        "all rights are reserved, general license public",
        "all rights rights reserved",
        "all rİghts reserved cc byé cc by",
        "cc",
        "cc by " * 3_000,
    ]
    rows = [
        *load_sample_texts(small_dir),
        *edge_case_rows(),
        *enumerate(edge_case_texts, 5_000),
        (5_000, edge_case_texts[0]),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = license_labels(spark, str(tmp_path))
    assert_rows_equal(
        result.drop("labels", "score"),
        [(doc_id, *brute_force.match_base_phrases(text)) for doc_id, text in rows],
    )
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    plan = executed_plan(result)
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hashpartitioning"),
        plan.count("Python"),
    ) == (1, 1, 0)


def test_matches_notices_with_small_insertions_and_deletions(spark):
    texts = [
        f"before {LICENSE_NOTICE} after",
        LICENSE_NOTICE.replace("change it", "freely change it"),
        LICENSE_NOTICE.replace("this text", "text"),
        LICENSE_NOTICE.replace("change it", "then, if they really want to, change it"),
        " ".join(reversed(LICENSE_NOTICE.split())),
    ]
    rows = scan_licenses(
        make_documents_df(spark, enumerate(texts)), [Template("own", LICENSE_NOTICE)]
    ).collect()
    get_span_fields = attrgetter("first_word", "last_word", "coverage", "exact_starts")
    spans_by_id = {row.doc_id: list(map(get_span_fields, row.spans)) for row in rows}
    assert spans_by_id == {
        0: [(1, 19, 1.0, [1])],
        1: [(0, 19, 1.0, [])],
        2: [(0, 17, 18 / 19, [])],
        3: [],
        4: [],
    }


def test_labels_common_license_notices(spark):
    texts = [
        "Released under the MIT License.",
        "CC BY-NC 4.0",
        "Licensed under the Apache License, Version 2.0.",
    ]
    labels = scan_licenses(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", "spans.label"
    )
    assert_rows_equal(
        labels, [(0, ["mit"]), (1, ["cc-by", "cc-by-nc"]), (2, ["apache-2.0"])]
    )


def test_empty_input_returns_no_spans(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_rejects_template_shorter_than_one_ngram(spark):
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [Template("own", "copyleft")])
