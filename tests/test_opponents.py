"""Compare each job with a brute-force pairwise reference, with no, some and all rooms treated as large."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from arenamart.functions.events import CLOSE, JOIN
from arenamart.opponents import meetings
from arenamart.opponents.pairs import coplay_rings, head_to_head
from arenamart.opponents.skill import daily_skill_ratings
from arenamart.opponents.win_rank import player_win_rank
from arenamart.sqlspec import load_statement
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_event,
    make_events_df,
    make_events_table,
)


def generate_game_events() -> list[dict]:
    """Generate rooms of varying sizes with overlapping players, including draws, corrected close events and nulls."""
    rng = random.Random(3)
    events = []
    for room in range(70):
        first_player = rng.randrange(0, 60, 4)
        day = rng.randint(1, 4)
        for player_num in range(
            first_player, first_player + rng.choice([1, 2, 2, 3, 3, 4, 5, 9])
        ):
            for event_name in (JOIN, CLOSE, *[CLOSE] * (rng.random() < 0.2)):
                time = f"2024-03-0{day + (rng.random() < 0.05)} 10:00"
                row = make_event(
                    event_name,
                    time,
                    f"p{player_num}",
                    f"r{room}",
                    position=(player_num + rng.randint(0, 1)) % 4,
                )
                events.append(
                    row | {rng.choice(list(row)): None} if rng.random() < 0.1 else row
                )
    return events


GAME_EVENTS = generate_game_events()


def get_positions_by_room(events: list[dict]) -> dict[str, dict[str, int]]:
    rooms = defaultdict(dict)
    for row in filter_valid_close_events(events):
        positions = rooms[row["room_id"]]
        positions[row["player_id"]] = max(
            row["position"], positions.get(row["player_id"], row["position"])
        )
    return rooms


def filter_valid_close_events(events: list[dict]) -> list[dict]:
    required_columns = ("room_id", "player_id", "position")
    return [
        row
        for row in events
        if row["event_name"] == CLOSE
        and all(row[name] is not None for name in required_columns)
    ]


def win_ranks_by_brute_force(events: list[dict], iterations: int) -> list[tuple]:
    rooms = get_positions_by_room(events).values()
    losses = {player: Counter() for positions in rooms for player in positions}
    for positions in rooms:
        for loser, winner in permutations(positions, 2):
            if positions[winner] < positions[loser]:
                losses[loser][winner] += 1
    ranks = dict.fromkeys(losses, 1 / len(losses))
    for _ in range(iterations):
        contributions = Counter()
        for loser, winners in losses.items():
            weights = winners or Counter(list(losses))
            for winner, weight in weights.items():
                contributions[winner] += ranks[loser] * weight / weights.total()
        ranks = {
            player: 0.15 / len(losses) + 0.85 * contributions[player]
            for player in losses
        }
    return [
        (player, rank, sum(player in winners for winners in losses.values()))
        for player, rank in ranks.items()
    ]


def ratings_by_brute_force(events: list[dict]) -> list[tuple]:
    close_events = sorted(
        (row for row in filter_valid_close_events(events) if row["date_utc"]),
        key=lambda row: row["date_utc"],
    )
    room_days = {row["room_id"]: row["date_utc"] for row in close_events}
    ratings, history = defaultdict(lambda: 1500.0), []
    for day in sorted(set(room_days.values())):
        residuals = defaultdict(list)
        for room, positions in get_positions_by_room(close_events).items():
            for player_id, opponent_id in (
                permutations(positions, 2) if room_days[room] == day else ()
            ):
                outcome = (
                    0.5
                    if positions[player_id] == positions[opponent_id]
                    else float(positions[player_id] < positions[opponent_id])
                )
                residuals[player_id].append(
                    outcome
                    - 1
                    / (1 + 10 ** ((ratings[opponent_id] - ratings[player_id]) / 400))
                )
        for player, values in residuals.items():
            ratings[player] += 32 * sum(values) / len(values)
            history.append((player, day, len(values), ratings[player]))
    return history


@pytest.mark.parametrize("ordinary_size", [100, 3, 1])
@pytest.mark.parametrize("job", [head_to_head, coplay_rings])
def test_pairwise_jobs_match_sql(spark, job, ordinary_size):
    assert_matches_sql(
        job(make_events_df(spark, GAME_EVENTS), ordinary_size),
        load_statement(job.__name__),
        make_events_table(GAME_EVENTS),
    )


def test_head_to_head_falls_back_to_lookup_for_players_in_many_large_rooms(
    spark, monkeypatch
):
    monkeypatch.setattr(meetings, "CARRIED_SEATS", 4)
    assert_matches_sql(
        head_to_head(make_events_df(spark, GAME_EVENTS), 2),
        load_statement("head_to_head"),
        make_events_table(GAME_EVENTS),
    )


@pytest.mark.parametrize(("ordinary_size", "iterations"), [(100, 20), (3, 3), (1, 2)])
def test_win_rank_matches_brute_force(spark, ordinary_size, iterations):
    ranks_df = player_win_rank(
        make_events_df(spark, GAME_EVENTS), iterations, ordinary_size
    )
    assert_rows_equal(ranks_df, win_ranks_by_brute_force(GAME_EVENTS, iterations))


@pytest.mark.parametrize("ordinary_size", [100, 3])
def test_skill_ratings_match_brute_force(spark, ordinary_size):
    assert_rows_equal(
        daily_skill_ratings(make_events_df(spark, GAME_EVENTS), ordinary_size),
        ratings_by_brute_force(GAME_EVENTS),
    )


@pytest.mark.parametrize(
    "job", [head_to_head, coplay_rings, player_win_rank, daily_skill_ratings]
)
def test_returns_no_rows_without_game_events(spark, job):
    assert_rows_equal(
        job(make_events_df(spark, [make_event("login", "2024-03-01 10:00", "a")])), []
    )
