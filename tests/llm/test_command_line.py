from arenamart.llm.__main__ import QUERIES, main


def test_writes_query_result_to_output_directory(spark, small_dir, tmp_path):
    main(["license_labels", "--data", small_dir, "--output", str(tmp_path / "labels")])
    assert len(QUERIES) == 10
    assert spark.read.parquet(str(tmp_path / "labels")).count() == 200
