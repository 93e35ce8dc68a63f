"""Evaluate the models on the holdout period after their cutoff, which must not leak into training."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from arenamart.defaults import FORECAST_START, LAST_HISTORY_DAY
from arenamart.functions.events import CLOSE, FINISH, JOIN, PURCHASE, is_kind
from arenamart.models import queries
from arenamart.models.demand import hourly_demand_forecast
from arenamart.models.next_week import churn_scores, purchase_propensity
from arenamart.models.recommendations import tournament_recommendations
from arenamart.models.segments import MEASURES, player_segments
from arenamart.models.suspicion import suspicious_player_scores
from arenamart.models.winning import win_probability
from arenamart.sources.inputs import read_events
from arenamart.sqlspec import load_statement
from tests.support import (
    assert_rows_equal,
    make_event,
    make_events_df,
    collect_sorted_rows,
    run_sql,
)

LABELS_SQL = {
    "churn_scores": """
        SELECT player_id, (count(*) FILTER (date_utc BETWEEN '2024-01-07' AND '2024-01-13') = 0)::BIGINT
        FROM game_events WHERE event_name = 'tournamentJoined' AND player_id IS NOT NULL
        GROUP BY player_id HAVING min(date_utc) <= '2024-01-06'
    """,
    "purchase_propensity": """
        SELECT player_id, (count(*) FILTER (
            event_name = 'purchase' AND price_usd > 0 AND date_utc BETWEEN '2024-01-07' AND '2024-01-13'
        ) > 0)::BIGINT
        FROM game_events WHERE player_id IS NOT NULL GROUP BY player_id HAVING min(date_utc) <= '2024-01-06'
    """,
    "win_probability": """
        SELECT player_id, room_id, (max(position) FILTER (event_name = 'tournamentRoomClosed') = 0)::BIGINT AS won
        FROM game_events WHERE player_id IS NOT NULL AND room_id IS NOT NULL GROUP BY player_id, room_id
        HAVING won IS NOT NULL AND min(date_utc) FILTER (event_name = 'tournamentJoined') >= '2024-01-07'
    """,
}
FIRST_JOINS_SQL = """
    SELECT player_id, tournament_id, min(date_utc) <= '2024-01-06' AS in_history FROM game_events
    WHERE event_name = 'tournamentJoined' AND player_id IS NOT NULL AND tournament_id IS NOT NULL
      AND date_utc IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(scope="module")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


def area_under_curve(probability: pd.Series, label: pd.Series) -> float:
    positives = label.sum()
    return (probability.rank()[label == 1].mean() - (positives + 1) / 2) / (
        len(label) - positives
    )


def log_loss(probability, label: pd.Series) -> float:
    return -np.log(np.where(label == 1, probability, 1 - probability)).mean()


@pytest.mark.parametrize(
    ("name", "least_area", "most_loss"),
    [
        ("churn_scores", 0.78, 1.0),
        ("purchase_propensity", 0.8, 0.8),
        ("win_probability", 0.73, 1.0),
    ],
)
def test_classifiers_outperform_constant_baseline(
    spark, large_dir, name, least_area, most_loss
):
    scores = getattr(queries, name)(spark, large_dir).toArrow().to_pandas()
    probability = scores.iloc[:, -2]
    label = scores.iloc[:, -1]
    assert area_under_curve(probability, label) >= least_area
    assert log_loss(probability, label) < most_loss * log_loss(label.mean(), label)


@pytest.mark.parametrize("model", [churn_scores, purchase_propensity, win_probability])
def test_classifiers_score_all_eligible_rows_without_data_leakage(
    spark, awkward_dir, model
):
    events = read_events(spark, awkward_dir)
    scores = model(events, LAST_HISTORY_DAY)
    *keys, probability_col, label_col = scores.columns
    assert_rows_equal(
        scores.drop(probability_col), run_sql(LABELS_SQL[model.__name__], awkward_dir)
    )

    in_history = col("date_utc") <= LAST_HISTORY_DAY
    if model is win_probability:
        flipped_position = when(in_history, col("position")).otherwise(
            1 - col("position")
        )
        perturbed_events = events.withColumn("position", flipped_position).where(
            in_history | is_kind(JOIN, CLOSE)
        )
    else:
        perturbed_events = events.where(in_history)
    before = collect_sorted_rows(scores.drop(label_col))
    after = collect_sorted_rows(
        model(perturbed_events, LAST_HISTORY_DAY).drop(label_col)
    )
    assert all(0 <= row[-1] <= 1 for row in before)
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], abs=1e-9
    )


def test_churn_probability_defaults_to_half_without_training_data(spark):
    events = make_events_df(
        spark, [make_event(JOIN, f"{LAST_HISTORY_DAY} 10:00", "a", "r")]
    )
    assert_rows_equal(churn_scores(events, LAST_HISTORY_DAY), [("a", 0.5, 1)])


def test_segments_have_low_inertia_and_assign_players_to_nearest_centroid(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.01")
    players = run_sql(load_statement("player_lifetime"), data_dir).to_pandas()
    players = players.merge(
        queries.player_segments(spark, data_dir).toArrow().to_pandas(),
        how="left",
        validate="1:1",
    )
    log_features = np.log1p(players[list(MEASURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(players.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (
        players.groupby("segment").segment.transform("size") == players.segment_size
    ).all()
    assert (
        squared_distances[players.index, players.segment].sum()
        <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == players.segment).mean() >= 0.95


def test_each_distinct_feature_vector_gets_own_segment_when_fewer_than_k(spark):
    days_played = {"a": 1, "b": 1, "c": 2}
    events = [
        make_event("login", f"2024-03-0{day + 1}", name)
        for name, days in days_played.items()
        for day in range(days)
    ]
    assert_rows_equal(
        player_segments(make_events_df(spark, events)),
        [("a", 0, 2), ("b", 0, 2), ("c", 1, 1)],
    )


def test_no_segment_is_empty_with_extreme_outlier(spark):
    amounts = ["0.01", "0.02", "0.04", "0.5", "0.51", "1000000000"]
    events = [
        make_event(PURCHASE, "2024-03-01", amount, price_usd=Decimal(amount))
        for amount in amounts
    ]
    assert_rows_equal(
        player_segments(make_events_df(spark, events)).select("segment").distinct(),
        [(n,) for n in range(5)],
    )


def test_recommendations_return_up_to_three_unplayed_tournaments(spark, awkward_dir):
    history = run_sql(FIRST_JOINS_SQL, awkward_dir).to_pandas().query("in_history")
    recs = queries.tournament_recommendations(spark, awkward_dir).toArrow().to_pandas()
    assert set(recs.player_id) <= set(history.player_id)
    for player, played in history.groupby("player_id").tournament_id:
        unplayed = set(history.tournament_id) - set(played)
        player_recs = recs[recs.player_id == player]
        assert sorted(player_recs.place) == [1, 2, 3][: len(unplayed)]
        assert (
            player_recs.tournament_id.is_unique
            and set(player_recs.tournament_id) <= unplayed
        )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    joins = run_sql(FIRST_JOINS_SQL, large_dir).to_pandas()
    history = joins.query("in_history")
    holdout = joins.query("not in_history")
    popular = list(history.tournament_id.value_counts().index)
    played_by_player = history.groupby("player_id").tournament_id.agg(set)
    baseline = (
        played_by_player.map(
            lambda played: [name for name in popular if name not in played][:3]
        )
        .explode()
        .reset_index()
    )
    events = read_events(spark, large_dir).where(col("date_utc") <= LAST_HISTORY_DAY)
    recs = tournament_recommendations(events, LAST_HISTORY_DAY).toArrow().to_pandas()
    assert (
        recs.merge(holdout).player_id.nunique()
        >= 1.05 * baseline.merge(holdout).player_id.nunique()
    )


def test_forecast_outperforms_hourly_mean_baseline(spark, large_dir):
    baseline_sql = """
        SELECT tournament_id, count(*) / 504 AS mean_joins FROM game_events
        WHERE event_name = 'tournamentJoined' AND timestamp_utc < '2024-01-05 00:00:00+00' GROUP BY ALL
    """
    forecast = queries.hourly_demand_forecast(spark, large_dir).toArrow().to_pandas()
    forecast = forecast.merge(run_sql(baseline_sql, large_dir).to_pandas())
    assert (forecast.groupby("tournament_id").hour_start.nunique() == 168).all()
    squared_errors = (
        forecast[["forecast_joins", "mean_joins"]]
        .sub(forecast.actual_joins, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.forecast_joins <= 0.85 * squared_errors.mean_joins


def test_forecast_uses_holdout_joins_only_as_actuals(spark):
    times = [
        "2024-01-04 10:30",
        "2024-01-05 00:00",
        "2024-01-05 00:59:59.999999",
        "2024-01-12 00:00",
    ]
    joins = [make_event(JOIN, time, "a", "r", tournament_id="t") for time in times]
    forecast = hourly_demand_forecast(make_events_df(spark, joins), FORECAST_START)
    history_only_forecast = hourly_demand_forecast(
        make_events_df(spark, joins[:1]), FORECAST_START
    )
    assert_rows_equal(
        forecast.drop("actual_joins"), history_only_forecast.drop("actual_joins")
    )
    assert_rows_equal(
        forecast.where("actual_joins > 0").select("hour_start", "actual_joins"),
        [(FORECAST_START, 2)],
    )


def test_forecast_is_positive_for_tournament_without_recent_joins(spark):
    joins = [make_event(JOIN, "2023-12-21 10:30", "a", "r", tournament_id="t")] * 5
    assert (
        hourly_demand_forecast(make_events_df(spark, joins), FORECAST_START)
        .agg({"forecast_joins": "sum"})
        .first()[0]
        > 0
    )


def test_injected_cheaters_rank_among_most_suspicious_accounts(spark, sample_root):
    # Inject five synthetic accounts into the sample data, each with a different cheating pattern.
    injected_events = []
    for game in range(28):
        day, room = f"2024-02-{game + 1:02}", f"planted {game}"
        event_time = f"{day} 20:00"
        injected_events += [
            make_event(JOIN, f"{day} {hour:02}:30", "sleepless", room)
            for hour in range(24)
        ]
        injected_events += [
            make_event(
                FINISH,
                event_time,
                "rusher",
                room,
                tournament_id="t01_amber_dash",
                play_duration=2,
            ),
            make_event(
                FINISH,
                event_time,
                "record breaker",
                room,
                tournament_id="t01_amber_dash",
                score=10**6,
            ),
            make_event("login", event_time, "coin printer", balance_before=1000 * game),
            make_event(CLOSE, event_time, "win trader", room, position=0),
            make_event(CLOSE, event_time, "accomplice", room, position=1),
        ]
    events = read_events(spark, str(sample_root / "sf0.01")).union(
        make_events_df(spark, injected_events)
    )
    scores = (
        suspicious_player_scores(events).toArrow().to_pandas().set_index("player_id")
    )
    top_player_signals = scores.nlargest(
        len(scores) // 50, "suspicion_score"
    ).main_signal.to_dict()
    cheaters = ("sleepless", "rusher", "record breaker", "coin printer", "win trader")
    assert [top_player_signals.get(cheater) for cheater in cheaters] == [
        "stamina",
        "pace",
        "scores",
        "balances",
        "opponents",
    ]
    assert scores.index.is_unique and (scores.suspicion_score >= 0).all()
