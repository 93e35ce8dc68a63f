"""Synthetic edge-case data with nulls, duplicates, ties and boundary timestamps."""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from arenamart.functions.events import CLOSE, GAME_STAGES, JOIN, PURCHASE
from arenamart.functions.times import utc

_PLAYERS = ["hot"] * 6 + ["a", "A", "a ", "", "ü", "～", "\U0001f3b2", "b", "c", "d"]
_ROOMS = (
    ["crowd"] * 8
    + ["", "r1 ", "R1", "～", "\U0001f3b2"]
    + [f"r{number}" for number in range(40)]
)
_EVENT_NAMES = [
    *GAME_STAGES * 3,
    JOIN,
    CLOSE,
    PURCHASE,
    PURCHASE,
    "login",
    "",
    JOIN.upper(),
]
_HOURS = [
    *(
        "1969-12-31 23:00",
        "2023-12-31 23:00",
        "2024-01-01 00:00",
        "2024-01-03 00:00",
        "2024-01-07 00:00",
    ),
    *("2024-01-11 23:00", "2024-01-12 21:00", "2024-01-12 22:00"),
    *("2024-01-12 23:00", "2024-01-13 00:00", "2024-01-13 01:00") * 2,
]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    1e-6,
    -1e-6,
    0.9,
    2.1,
    300,
    900,
    900.000001,
    1799.999999,
    1800,
    2700,
]
_DELAY_SECONDS = [
    0,
    0,
    1.5,
    -0.5,
    -4000,
    300,
    900,
    7200,
    7200.5,
    7201,
    86401,
    9 * 86400,
]


def events(count: int, seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        event_time = utc(rng.choice(_HOURS)) + timedelta(
            seconds=rng.choice(_OFFSET_SECONDS)
        )
        values = {
            "timestamp_utc": event_time,
            "date_utc": event_time.date()
            + timedelta(days=rng.choice([0] * 10 + [-1, 1])),
            "event_name": rng.choice(_EVENT_NAMES),
            "player_id": rng.choice(_PLAYERS),
            "tournament_id": rng.choice(["t1", "t1", "t2", "T1", "～", "\U0001f3b2"]),
            "room_id": rng.choice(_ROOMS),
            "balance_before": rng.choice([0, 10, 20, -10, 2**40]),
            "entry_fee": rng.choice([0, 10, 10, 20]),
            "coins_spent": rng.choice([0, 10, 20]),
            "players_capacity": rng.choice([0, 1, 2, 3, 3, 5, 5, 50]),
            "play_duration": rng.choice([-5, 0, 60, 61]),
            "score": rng.choice([-1, 0, 10, 10, 20, 30, 40, 50, 60, 10**12]),
            "position": rng.choice([0, 0, 0, 1, 1, 2, 7, -1]),
            "reward": rng.choice([0, 10, 30, -1]),
            "coins_claimed": rng.choice([0, 10, 30, -10]),
            "price_usd": Decimal(
                rng.choice(["0.00", "0.99", "0.99", "-0.99", "99.99"])
            ),
        }
        row = {
            name: None if rng.random() < 0.08 else value
            for name, value in values.items()
        }
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
            rows.append(
                row
                | {
                    "arrived_at": event_time
                    + timedelta(seconds=rng.choice(_DELAY_SECONDS))
                }
            )
    return rows


def generate_refresh_runs(count: int, seed: int = 0) -> list[dict]:
    """Generate refresh runs with explicit window bounds, some reversed or not aligned to the hour."""
    rng = random.Random(seed)

    def random_timestamp():
        return utc(rng.choice(_HOURS[1:])) + timedelta(
            seconds=rng.choice(_OFFSET_SECONDS)
        )

    rows = []
    for run_id in range(count):
        bounds = {
            "start_date": random_timestamp().date(),
            "end_date": random_timestamp().date(),
        }
        bounds |= {"start_time": random_timestamp(), "end_time": random_timestamp()}
        run = {
            "run_id": run_id,
            "selector": rng.choice(["hourly", "daily", "Hourly"]),
            "started_at": random_timestamp(),
        }
        run["status"] = rng.choice(["success", "success", "failed", None])
        rows.append(run | dict(rng.sample(list(bounds.items()), rng.randint(1, 4))))
    return rows


def corrupt_lines(lines: list[str], seed: int = 0) -> list[dict]:
    """Return one row per line, with a few characters inserted, replaced or deleted at a random position."""
    rng = random.Random(seed)
    rows = []
    for line_no, line in enumerate(lines, start=1):
        position = rng.randrange(len(line) + 1)
        replacement = rng.choice(
            ['"', '""', ",", '","', " ", "-", "9", "0", ".", "٣", "\\", ""]
        )
        text = (
            line[:position] + replacement + line[position + rng.choice([0, 1, 1, 2]) :]
        )
        rows.append({"file_name": "damaged.csv", "line_no": line_no, "line_text": text})
    return rows


def write_tables(sample_dir: Path, output_dir: Path) -> None:
    lines = pq.read_table(sample_dir / "event_csv_lines.parquet")[
        "line_text"
    ].to_pylist()
    extra_rows = {
        "game_events": events(1500),
        "refresh_runs": generate_refresh_runs(40),
        "event_csv_lines": corrupt_lines(lines * 4),
    }
    for name, rows in extra_rows.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet")
