"""Small test tables dense in edge cases: ties, boundary values, nulls, duplicates and cycles.

All keys, names and malformed feed lines are synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

FULL_KEYS = ["0x" + digit * 96 for digit in "0123456789abcdef"]
HOT_KEY = FULL_KEYS[10]
# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_KEYS = [
    "",
    " ",
    "abc",
    "others",
    "0x",
    "～",
    "😀",
    HOT_KEY.upper(),
    f" {HOT_KEY[2:]} ",
]
KEYS = FULL_KEYS + EDGE_CASE_KEYS
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "others",
    "é",
    "é",
    "a|b\n'c'",
    "😀",
    "～",
    "abc..abc",
]
NAMES = EDGE_CASE_NAMES + [
    f"{org}-{n}" for org in ("alpha", "ALPHA", "beta", "ring") for n in range(4)
]
ALIASES = {
    "alpha-1": "alpha-2",
    "alpha-2": "alpha-3",
    "alpha-3": "alpha",
    "beta-1": "beta-1",
    "beta-2": "",
    " ": "blank",
    "ring-0": "ring-2",
    "ring-1": "ring-2",
    "ring-2": "ring-3",
    "ring-3": "ring-1",
}
MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    deliveries = _generate_deliveries(rng)
    return {
        "deliveries": deliveries,
        "builders": _generate_builders(rng),
        "aliases": list(ALIASES.items()),
        "block_profits": _generate_measurements(rng, deliveries),
        "builder_changes": _generate_changes(rng),
        "delivery_feed": _generate_feed(rng, deliveries),
        "report_runs": _generate_runs(rng),
    }


def _generate_timestamp(rng: Random) -> datetime:
    day = rng.choice([3, 9, 10, 10, 11, 14, 15, 19, 20, 20, 20, 20, 20, 21, 21, 22, 23])
    hour_start = datetime(2024, 1, day, rng.choice([0, 7, 8, 8, 9, 15, 23]))
    return (
        hour_start
        + rng.choice([0, 0, 1, -1, 1_800_000_000, rng.randrange(10**9)]) * MICROSECOND
    )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _generate_deliveries(rng: Random) -> list[tuple]:
    rows = []
    for delivery_id in range(-200, 2300):
        event_time = _generate_timestamp(rng)
        lag = timedelta(hours=rng.choice([0, 0, 0, -1, 1, 24, 90]))
        key = rng.choice([HOT_KEY, *rng.sample(KEYS, 2)])
        if rng.random() < 0.03:
            key = f"rare-{rng.randrange(40)}"
        block = 2**32 - 1000 + delivery_id + rng.choice([0, 0, 0, 1])
        sizes = rng.choice([0, 5, 200]), rng.randrange(10**7)
        tag = rng.choice(["", " ", "one/v1", "two/v1", "😀"])
        key, nullable_time, *rest = (
            _maybe_null(rng, v) for v in (key, event_time, block, *sizes, tag)
        )
        rows.append((delivery_id, key, nullable_time, event_time + lag, *rest))
    rows.append((9000, HOT_KEY, datetime(1969, 12, 30, 8), event_time, None))
    rows += rng.choices(rows, k=100) + [rows[0]] * 400
    rng.shuffle(rows)
    return rows


def _generate_builders(rng: Random) -> list[tuple]:
    keys = [None, *KEYS[3:-2], *(f"rare-{n}" for n in range(20, 60))]
    rows = [(rng.choice(keys), rng.choice(NAMES)) for _ in range(70)]
    rows += [(HOT_KEY, "alpha-1"), (HOT_KEY, "alpha-1"), (HOT_KEY, "alpha-2")]
    return rows + [(FULL_KEYS[2], f"many {n}") for n in range(25)]


def _generate_measurements(rng: Random, deliveries: list[tuple]) -> list[tuple]:
    rows = []
    for measurement_id, row in enumerate(rng.choices(deliveries, k=500)):
        delay = (
            rng.choice([-1, 0, 60_000_000, 3_600_000_000, 3_600_000_001]) * MICROSECOND
        )
        block = row[4] if rng.random() < 0.9 else rng.randrange(5)
        values = block, (row[2] or row[3]) + delay, rng.randrange(50), rng.randrange(50)
        rows.append((measurement_id, *(_maybe_null(rng, value) for value in values)))
    return rows


def _generate_changes(rng: Random) -> list[tuple]:
    rows = []
    for change_id in range(150):
        key = rng.choice([HOT_KEY, rng.choice(KEYS[8:]), f"new-{rng.randrange(9)}"])
        operation = rng.choice(["upsert", "upsert", "upsert", "delete", "UPSERT"])
        values = key, operation, rng.choice(NAMES), _generate_timestamp(rng)
        rows.append((change_id, *(_maybe_null(rng, value) for value in values)))
    rows += rng.choices(rows, k=20)
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: Random, deliveries: list[tuple]) -> list[tuple]:
    rows = []
    for line_id, row in enumerate(rng.choices(deliveries[:120], k=300)):
        event_time = rng.choice([row[2], row[2], _generate_timestamp(rng)])
        payload = {
            "delivery_id": rng.choice(
                [row[0], row[0], str(row[0]), 2**63 - row[0] % 3]
            ),
            "builder_pubkey": rng.choice([row[1], row[1], FULL_KEYS[0]]),
            "inserted_at": event_time and f"{event_time.isoformat()}Z",
        }
        line = json.dumps(payload)
        malformed_line = rng.choice([None, "", line[:-1], line + line, f"[{line}]"])
        rows.append((line_id, row[3], malformed_line if rng.random() < 0.1 else line))
    return rows


def _generate_runs(rng: Random) -> list[tuple]:
    rows = [(0, "never_succeeds", None, _generate_timestamp(rng), "failed")]
    rows.append((1, "builder_leaderboard", None, datetime(2023, 6, 1), "success"))
    for run_id in range(2, 30):
        report = rng.choice(["builder_leaderboard", "org_share"])
        outcome = rng.choice(["success", "success", "success", "failed", None])
        rows.append(
            (run_id, report, None, _maybe_null(rng, _generate_timestamp(rng)), outcome)
        )
    return rows + [(100 + run_id, *rest) for run_id, *rest in rows[-5:]]
