"""Check that every built-in query with a reference SQL statement returns exactly the same rows as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from arenamart.analytics import queries as analytics
from arenamart.facts import metrics
from arenamart.facts import queries as facts
from arenamart.opponents import queries as opponents
from arenamart.plans import queries as plans
from arenamart.quality import queries as quality
from arenamart.sketches import queries as sketches
from arenamart.sources import queries as sources
from arenamart.sqlspec import load_statement
from tests.support import assert_matches_sql

QUERIES = {
    name: function
    for module in (
        sources,
        facts,
        metrics,
        plans,
        quality,
        analytics,
        opponents,
        sketches,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and (Path(module.__file__).parent / "sql" / f"{name}.sql").exists()
}

SORT_AGGREGATE_QUERIES = (
    "streak_groups",
    "daily_max_streaks",
    "arrival_delays",
    "balance_ledger_breaks",
    "room_position_audit",
    "score_outliers",
    "entry_fee_transitions",
    "spender_deciles",
    "purchase_after_result",
    "room_fill_times",
    "concurrent_open_rooms",
)


def compare(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_statement(name), data_dir)


@pytest.fixture(scope="class")
def comparisons(request, spark, awkward_dir):
    """Yield a future for each selected comparison, run concurrently because one small query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, spark, awkward_dir, name) for name in query_names
        }


class TestEveryQuery:
    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize("name", SORT_AGGREGATE_QUERIES)
def test_splitting_hot_keys_preserves_results(spark, sliced, awkward_dir, name):
    compare(spark, awkward_dir, name)
