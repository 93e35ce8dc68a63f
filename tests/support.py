"""Test helpers for building small event logs and comparing results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from arenamart.functions.times import utc
from arenamart.sources.schemas import LOGGED_EVENT_SCHEMA

TABLES = ("game_events", "event_csv_lines", "refresh_runs")


def make_event(
    kind: str | None,
    time: str | None,
    player: str | None,
    room: str | None = None,
    **values,
) -> dict:
    """Build an event, deriving `date_utc` and `arrived_at` from `time` unless overridden in `values`."""
    timestamp = time and utc(time)
    defaults = {
        "date_utc": timestamp and timestamp.date(),
        "arrived_at": timestamp or utc("2024-03-01"),
    }
    return {
        "event_name": kind,
        "timestamp_utc": timestamp,
        "player_id": player,
        "room_id": room,
        **defaults,
        **values,
    }


def make_events_table(events: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(events), to_arrow_schema(LOGGED_EVENT_SCHEMA))


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_events_table(events), LOGGED_EVENT_SCHEMA)


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_rows_equal(
    result: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring row order and floating-point rounding errors."""
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sorted(expected, key=_sort_key)
    )
    actual_rows = collect_sorted_rows(result)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_values_match, row, expected_row)) and len(row) == len(
            expected_row
        ), f"{row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data: str | pa.Table) -> None:
    """Assert that `result` matches the schema and rows of `sql` run on a data directory or an events table."""
    expected = run_sql(sql, data)
    assert result.columns == expected.column_names
    assert to_arrow_schema(result.schema).types == expected.schema.types
    assert_rows_equal(result, expected)


def run_sql(sql: str, data: str | Path | pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        if isinstance(data, pa.Table):
            conn.from_arrow(data).create("game_events")
        else:
            for name in TABLES:
                conn.read_parquet(f"{data}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_shuffle_rows(df: DataFrame) -> int:
    """Execute `df` and return the largest number of rows written by a single shuffle."""
    return max(shuffle_row_counts(df))


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of shuffle records written by each plan node."""

    def collect_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_counts = (
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        )
        return [metric.get().value() if metric.isDefined() else 0, *child_counts]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def corrupt_data_pages(path: Path) -> None:
    """Zero out a Parquet file's data pages so that only the footer metadata and statistics remain readable."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-14)
    return found == wanted
