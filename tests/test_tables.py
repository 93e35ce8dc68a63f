import os
from dataclasses import replace
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    date_add,
    input_file_name,
    lit,
    pmod,
    when,
    xxhash64,
)

from arenamart import scratch
from arenamart.functions.times import utc
from arenamart.scratch import CHECKPOINT_DIR_SETTING, materialize, workspace
from arenamart.session import temporary_settings
from arenamart.sources import files
from arenamart.sources.inputs import filter_arrived_by, scan_events
from arenamart.sources.schemas import LOGGED_EVENT_SCHEMA
from arenamart.sources.sinks import write_table
from arenamart.sources.tables import BatchLog, DayTable, KeyedTable, TableSpec
from arenamart.streaming.live_table import LiveTable
from tests.story import EVENTS
from tests.support import assert_rows_equal, list_data_files, make_events_df, make_df

D1, D2, D3 = (date(2024, 3, day) for day in (1, 2, 3))
DAYS_SPEC = TableSpec(
    "days",
    "date_utc date, name string",
    keys=("date_utc", "name"),
    cluster_by=("name",),
)
ITEMS_SPEC = TableSpec(
    "items", "name string, amount bigint", keys=("name",), cluster_by=("name",)
)
DATED_ITEMS_SPEC = replace(
    DAYS_SPEC, name="dated_items", keys=("name",), storage_day=lambda: col("date_utc")
)


def test_partition_overwrite_preserves_other_partitions_and_updates_catalog(
    spark, tmp_path
):
    table = DayTable(spark, DAYS_SPEC, str(tmp_path), "shelf")
    table.replace(make_df(spark, date_utc=[D1, D2, None], name=["old"] * 3))
    unaffected_files = {
        file for file in list_data_files(table.path) if str(D2) not in str(file)
    }
    assert spark.table("shelf.days").count() == 3

    table.overwrite_days(make_df(spark, date_utc=[D2, D3], name=["new"] * 2))
    expected = [(D1, "old"), (None, "old"), (D2, "new"), (D3, "new")]
    assert unaffected_files <= list_data_files(table.path)
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.read([None, D3]), [(None, "old"), (D3, "new")])
    assert_rows_equal(spark.table("shelf.days").select(*DAYS_SPEC.columns), expected)


def test_replace_drops_old_partitions_and_sorts_within_files(spark, tmp_path):
    table = DayTable(spark, DAYS_SPEC, str(tmp_path))
    table.replace(make_df(spark, date_utc=[D1], name=["old"]))
    table.replace(make_df(spark, date_utc=[D2] * 4, name=list("cadb")))
    (file,) = list_data_files(table.path)
    assert pq.ParquetFile(file).read()["name"].to_pylist() == list("abcd")


@pytest.mark.parametrize("layout", [DayTable, KeyedTable])
def test_catalog_resolves_relative_path_with_special_characters(
    spark, tmp_path, layout
):
    table = layout(
        spark,
        replace(DAYS_SPEC, name=layout.__name__),
        os.path.relpath(tmp_path / "it's here"),
        "shelf",
    )
    table.replace(make_df(spark, date_utc=[D1], name=["a"]))
    assert list_data_files(tmp_path) and table.exists()
    assert_rows_equal(spark.table(table.catalog_name).select("name"), [("a",)])


def test_write_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(make_df(spark, amount=[1]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_uncommitted_write_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, ITEMS_SPEC, str(tmp_path), "shelf")
    table.merge(make_df(spark, name=["a", "b"], amount=[1, 1]))
    first_version_df = table.read()
    uncommitted_writer = make_df(spark, name=["a"], amount=[99]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{table.path}/version=2")
    assert_rows_equal(table.read(), [("a", 1), ("b", 1)])

    table.merge(make_df(spark, name=["b", "c"], amount=[2, 2]))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2), ("c", 2)])
    assert_rows_equal(
        spark.table("shelf.items").select(*ITEMS_SPEC.columns), table.read()
    )
    assert_rows_equal(first_version_df, [("a", 1), ("b", 1)])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(spark, DATED_ITEMS_SPEC, str(tmp_path), "shelf")
    table.replace(
        make_df(spark, date_utc=[D1, D2, D3], name=["stays", "moves", "gets company"])
    )
    assert spark.table("shelf.dated_items").count() == 3
    table.merge(make_df(spark, date_utc=[None, D3], name=["moves", "new"]))
    expected = [(D1, "stays"), (None, "moves"), (D3, "gets company"), (D3, "new")]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(
        spark.table("shelf.dated_items"), [(*row, row[0]) for row in expected]
    )
    assert [path.split("/")[-2] for path in table.current_folders()] == [
        "version=1",
        "version=2",
        "version=2",
    ]


def test_clustered_write_has_disjoint_key_ranges_and_splits_hot_key_across_files(
    spark, tmp_path
):
    player_col = (
        when(col("id") % 3 == 0, 500)
        .otherwise(pmod(xxhash64("id"), 1000))
        .alias("player")
    )
    skewed_df = spark.range(60_000).select(
        date_add(lit(D1), (col("id") % 2).cast("int")).alias("day"), player_col, "id"
    )
    many_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with temporary_settings(spark, many_files_conf):
        write_table(
            skewed_df, str(tmp_path), partition_by=["day"], cluster_by=["player", "id"]
        )
    for day in (D1, D2):
        players_per_file = [
            pq.ParquetFile(file).read()["player"].to_pylist()
            for file in list_data_files(tmp_path / f"day={day}")
        ]
        key_ranges = sorted(
            (min(players), max(players)) for players in players_per_file
        )
        assert len(key_ranges) >= 10 and all(
            prev_range[1] <= next_range[0]
            for prev_range, next_range in pairwise(key_ranges)
        )
        assert sum(500 in players for players in players_per_file) >= 3


def test_workspace_is_cleaned_up_on_exit(spark):
    with workspace(spark, "test") as store:
        (file,) = store(spark.range(1).coalesce(1), "one").inputFiles()
        assert files.exists(spark, file)
    assert not files.exists(spark, file)


def test_batch_log_add_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, DAYS_SPEC.schema, str(tmp_path))
    for batch_id in (0, 1, 1):
        log.add(batch_id, make_df(spark, date_utc=[D1, None], name=["x", "x"]))
    assert_rows_equal(
        log.read().select("date_utc", "batch_id"),
        [(D1, 0), (D1, 1), (None, 0), (None, 1)],
    )


def test_live_table_preserves_rows_across_snapshots_and_retries(spark, tmp_path):
    table = LiveTable(spark, ITEMS_SPEC, str(tmp_path), snapshot_every=2)
    batches = [{"a": 1, None: 1}, {"b": 2}, {"a": None}, {None: 3, "b": None}, {"a": 4}]
    expected = {}
    for batch_id, batch in enumerate(batches):
        delete_flags = [amount is None for amount in batch.values()]
        changes_df = make_df(
            spark,
            name=list(batch),
            amount=[amount or 0 for amount in batch.values()],
            deleted=delete_flags,
        )
        table.merge(batch_id, changes_df)
        assert_rows_equal(table.read(before=batch_id), expected.items())
        table.merge(batch_id, changes_df)
        expected = {
            name: amount for name, amount in (expected | batch).items() if amount
        }
        assert_rows_equal(table.read(), expected.items())
    assert len(list(tmp_path.glob("items/snapshot=*"))) == 2


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(1), "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        checkpoint_dir.removeprefix("file:")
        in materialized_df.select(input_file_name()).first()[0]
    )


def test_materialize_raises_on_cluster_without_shared_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR_SETTING", "spark.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        materialize(spark.range(1), "test")


def test_arrival_filter_keeps_all_rows_of_catalog_table_without_arrived_at(
    spark, tmp_path
):
    write_table(
        make_events_df(spark, EVENTS).drop("arrived_at"),
        str(tmp_path),
        catalog_name="shelf.events",
    )
    events_df = scan_events(spark, "shelf.events")
    assert events_df.schema == LOGGED_EVENT_SCHEMA
    assert filter_arrived_by(events_df, utc("2000-01-01")).count() == len(EVENTS)
