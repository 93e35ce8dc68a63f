"""Two days of synthetic game events whose expected fact rows were calculated by hand.

Players a and b fill room r1 in the morning. Room r2 opens before midnight and closes after it, and its
reward is claimed hours later. Room r3 never fills.
"""

from datetime import date
from decimal import Decimal

from arenamart.functions.events import CLAIM, CLOSE, FINISH, JOIN, PURCHASE
from tests.support import make_event

D1, D2 = date(2024, 3, 1), date(2024, 3, 2)

_ROOM1_FIELDS = {
    "tournament_id": "t1",
    "entry_fee": 10,
    "coins_spent": 10,
    "players_capacity": 2,
}
_ROOM2_FIELDS = {
    "tournament_id": "t2",
    "entry_fee": 20,
    "coins_spent": 20,
    "players_capacity": 3,
}

EVENTS = [
    make_event(JOIN, f"{D1} 10:00", "a", "r1", balance_before=100, **_ROOM1_FIELDS),
    make_event(JOIN, f"{D1} 10:01", "b", "r1", balance_before=50, **_ROOM1_FIELDS),
    make_event(
        FINISH,
        f"{D1} 10:02",
        "a",
        "r1",
        balance_before=90,
        play_duration=120,
        score=500,
    ),
    make_event(
        FINISH,
        f"{D1} 10:04",
        "b",
        "r1",
        balance_before=40,
        play_duration=180,
        score=300,
    ),
    make_event(
        CLOSE,
        f"{D1} 10:04:30",
        "a",
        "r1",
        balance_before=90,
        score=500,
        position=0,
        reward=18,
    ),
    make_event(
        CLOSE,
        f"{D1} 10:04:30",
        "b",
        "r1",
        balance_before=40,
        score=300,
        position=1,
        reward=0,
    ),
    make_event(
        CLAIM,
        f"{D1} 10:06",
        "a",
        "r1",
        balance_before=90,
        score=500,
        position=0,
        reward=18,
        coins_claimed=18,
    ),
    make_event(
        PURCHASE,
        f"{D1} 11:00",
        "b",
        balance_before=40,
        coins_claimed=100,
        price_usd=Decimal("1.99"),
    ),
    make_event(JOIN, f"{D1} 23:50", "a", "r2", balance_before=108, **_ROOM2_FIELDS),
    make_event(
        FINISH,
        f"{D1} 23:52",
        "a",
        "r2",
        balance_before=88,
        play_duration=100,
        score=200,
    ),
    make_event(JOIN, f"{D2} 00:10", "b", "r2", balance_before=140, **_ROOM2_FIELDS),
    make_event(
        FINISH,
        f"{D2} 00:13",
        "b",
        "r2",
        balance_before=120,
        play_duration=140,
        score=400,
    ),
    make_event(
        CLOSE,
        f"{D2} 00:20",
        "a",
        "r2",
        balance_before=88,
        score=200,
        position=1,
        reward=0,
    ),
    make_event(
        CLOSE,
        f"{D2} 00:20",
        "b",
        "r2",
        balance_before=120,
        score=400,
        position=0,
        reward=36,
    ),
    make_event(
        CLAIM,
        f"{D2} 05:30",
        "b",
        "r2",
        balance_before=120,
        score=400,
        position=0,
        reward=36,
        coins_claimed=36,
    ),
    make_event(
        JOIN,
        f"{D2} 09:00",
        "c",
        "r3",
        balance_before=30,
        **_ROOM1_FIELDS | {"coins_spent": 0},
    ),
    make_event(
        PURCHASE,
        f"{D2} 12:00",
        "d",
        balance_before=0,
        coins_claimed=500,
        price_usd=Decimal("4.99"),
    ),
]
