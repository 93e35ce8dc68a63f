import pytest

from arenamart.sketches import queries
from tests.support import collect_sorted_rows, run_sql

ACTIVE_PLAYERS_SQL = """
    WITH active AS (
        SELECT DISTINCT tournament_id, date_utc, player_id FROM game_events
        WHERE tournament_id IS NOT NULL AND date_utc IS NOT NULL AND player_id IS NOT NULL
    )
    SELECT tournament_id, day, count(DISTINCT player_id) FILTER (date_utc = day),
           count(DISTINCT player_id) FILTER (date_utc >= day - 6), count(DISTINCT player_id)
    FROM (SELECT DISTINCT tournament_id, date_utc AS day FROM active) JOIN active USING (tournament_id)
    WHERE date_utc BETWEEN day - 27 AND day
    GROUP BY tournament_id, day
"""
OVERLAPS_SQL = """
    WITH audiences AS (
        SELECT tournament_id, list(DISTINCT player_id) AS players FROM game_events
        WHERE event_name = 'tournamentJoined' AND player_id IS NOT NULL GROUP BY ALL
    )
    SELECT a.tournament_id, b.tournament_id, list_unique(a.players || b.players),
           len(list_intersect(a.players, b.players))
    FROM audiences AS a JOIN audiences AS b ON a.tournament_id < b.tournament_id
"""
METRIC_VALUES_SQL = """
    SELECT tournament_id, name, list(value)
    FROM (UNPIVOT (FROM game_events WHERE event_name = 'tournamentFinished') ON score, play_duration)
    WHERE tournament_id IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(params=["few awkward rows", "many rows"])
def data_dir(request, awkward_dir, sample_root):
    return (
        awkward_dir
        if request.param == "few awkward rows"
        else str(sample_root / "sf0.1")
    )


def test_active_players_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(queries.approx_active_players(spark, data_dir))
    exact_results = run_sql(ACTIVE_PLAYERS_SQL, data_dir)
    for estimated, exact in zip(
        estimates, collect_sorted_rows(exact_results), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
        assert min(estimated[2:]) >= 1


def test_overlaps_are_within_five_percent_of_the_union(spark, data_dir):
    estimates = collect_sorted_rows(queries.approx_audience_overlap(spark, data_dir))
    exact_results = run_sql(OVERLAPS_SQL, data_dir)
    for estimated, exact in zip(
        estimates, collect_sorted_rows(exact_results), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], abs=max(2, 0.05 * exact[2]))
        assert 0 <= estimated[3] <= estimated[2]


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    values_by_key = {
        (tournament_id, metric): values
        for tournament_id, metric, values in collect_sorted_rows(
            run_sql(METRIC_VALUES_SQL, data_dir)
        )
    }
    estimates = collect_sorted_rows(queries.approx_score_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*key, percentile) for key in values_by_key for percentile in (10, 50, 90, 99)
    ]
    for tournament_id, metric, percentile, count, estimate in estimates:
        values = values_by_key[tournament_id, metric]
        assert count == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(value <= estimate for value in values)
            >= (percentile - 0.5) * count
        )
