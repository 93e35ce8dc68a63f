from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, xxhash64

from arenamart.llm.exact_dedup import (
    MAX_DEPTH,
    Bucket,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_hash_directory,
)
from tests.llm.support import make_documents_df, edge_case_rows
from tests.support import assert_rows_equal, executed_plan

ROWS = [
    *edge_case_rows(),
    *((i, "a third of all rows") for i in range(40)),
    *((100 + i, f"text {i % 45}") for i in range(60)),
    (200, "Text 1"),
    (201, "text 1 "),
]


def expected_dedup_rows(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


def colliding_key(text):
    return xxhash64(length(text) % 5)


@pytest.mark.parametrize("key_of", [xxhash64, colliding_key])
def test_groups_by_exact_text_despite_hash_collisions(spark, key_of):
    result = find_exact_duplicates(
        make_documents_df(spark, ROWS), bucket_keys=2, key_of=key_of
    )
    assert_rows_equal(result, expected_dedup_rows(ROWS))
    assert "Python" not in executed_plan(result)


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "key"),
        [(row[0], "key") for row in expected_dedup_rows(ROWS) if row[3]],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_hash_directory_splits_only_overflowing_buckets():
    loads = [0] * (1 << MAX_DEPTH)
    loads[0] = loads[len(loads) // 4] = loads[-1] = 3
    assert build_hash_directory(loads, 9) == [Bucket(0, 0)]
    assert build_hash_directory(loads, 3) == [
        Bucket(0, 2),
        Bucket(1, 2),
        Bucket(1, 1),
        Bucket(1, 1),
    ]
    assert len(build_hash_directory(loads, 2)) == 1 << MAX_DEPTH
