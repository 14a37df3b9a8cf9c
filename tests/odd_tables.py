"""Edge-case data for all input tables: nulls, duplicates, ties, boundary values and skewed keys.

All rows are synthetic, and the malformed timestamps and payloads are intentional.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.builders import Record, at
from tillwatch.sources import tables

_USERS = [1] * 8 + [None, 0, -(2**63), 2**63 - 1, *range(2, 12)]
_MERCHANTS = [1] * 5 + [None, 0, 2, 3, 4, 5, 2**40]
_NAMES = ["Café One", " CAFÉ  one ", "Café One", "\tCafé One", "", "x" * 3000, None]
_CATEGORIES = ["retail"] * 8 + ["travel"] * 4 + ["Retail", "retail ", "", "旅行", None]
_AMOUNTS = [
    None,
    0.0,
    -0.001,
    -1.0,
    -2.675,
    0.004,
    0.1 + 0.2,
    2.675,
    10.0,
    10.0,
    6e4,
    2500000.005,
]
_INVALID_TIMESTAMPS = [
    *(None, "", "n/a", "2024"),
    *("2024-02-30 10:00:00", " 2024-01-01 00:00:00", "2024-01-01 24:00:00"),
]
_EXTREME_TIMESTAMPS = [
    "0001-01-02 00:00:00",
    "1582-10-10T12:00:00",
    "9999-12-30T23:59:59.999999Z",
]
_JITTER_S = [0, 0, 0, 0, 1e-6, -1e-6, 0.0004]


def build_tables(seed: int = 7) -> dict[tables.Table, list[Record]]:
    """Generate rows for every input table. Rows of streaming tables are in stream order."""
    rng = random.Random(seed)
    history = [_random_payment(rng, _random_history_time(rng)) for _ in range(500)]
    history += rng.sample(history, 30) + [history[0]] * 40
    history += [
        row | {"transaction_id": _random_transaction_id(rng)} for row in history[1:40]
    ]
    events = _generate_events(rng)
    return {
        tables.HISTORY: history,
        tables.DELIVERIES: _generate_deliveries(rng),
        tables.EVENTS: events,
        tables.MESSAGES: _generate_messages(rng),
        tables.SENDS: _generate_sends(rng, events),
        tables.RUNS: [
            {
                "run_id": run,
                "traffic_pattern": pattern,
                "queue_size": size,
                "base_rate": rate,
            }
            | {"started_at": at(run), "duration_s": 300}
            for run, pattern, size, rate in [
                (1, "burst", 10, 1),
                (2, "ramp", 0, 2),
                (3, None, None, None),
                (9, "steady", 5, 1),
            ]
        ],
        tables.MERCHANTS: [
            {
                "merchant_id": merchant_id,
                "merchant_name": name,
                "category": "retail",
                "country": None,
            }
            for merchant_id, name in [
                (0, ""),
                (1, _NAMES[0]),
                (2, None),
                (3, _NAMES[2]),
                (50, "Unused"),
            ]
        ],
    }


def _random_transaction_id(rng: random.Random) -> str | None:
    return rng.choice(
        [None, "", "TXN0000000001", *[f"TXN{rng.randrange(400):010}"] * 12]
    )


def _random_history_time(rng: random.Random) -> datetime:
    day = rng.choice([0, 0, 1, 1, 2, 6, 7, 8, 40])
    seconds = rng.choice([0, 1, 2, 23]) * 3600 + rng.choice([0, 0, 60, 120, 1800])
    return at(day * 86_400 + seconds + rng.choice(_JITTER_S))


def _random_timestamp_text(rng: random.Random, event_time: datetime) -> str | None:
    naive = event_time.replace(tzinfo=None)
    zone = timezone(timedelta(minutes=rng.choice([330, -300, 1439])))
    variants = [
        naive.isoformat(),
        str(naive),
        f"{naive}Z",
        event_time.astimezone(zone).isoformat(),
    ]
    (candidates,) = rng.choices(
        [variants, _INVALID_TIMESTAMPS, _EXTREME_TIMESTAMPS], weights=[90, 8, 2]
    )
    return rng.choice(candidates)


def _random_payment(rng: random.Random, event_time: datetime) -> Record:
    typical_amount = round(rng.lognormvariate(3, 1.7), 2)
    return {
        "transaction_id": _random_transaction_id(rng),
        "user_id": rng.choice(_USERS),
        "merchant_id": rng.choice(_MERCHANTS),
        "merchant_name": rng.choice(_NAMES),
        "category": rng.choice(_CATEGORIES),
        "amount": rng.choice(_AMOUNTS) if rng.random() < 0.25 else typical_amount,
        "currency": rng.choice(["USD"] * 6 + ["EUR", "usd", None]),
        "country": rng.choice(["US"] * 4 + ["JP", "", None]),
        "is_fraud": rng.choice([0] * 6 + [1, 1, None]),
        "hour_of_day": rng.choice([0, 6, 7, 12, 12, 21, 22, 23, 24, -(2**63), None]),
        "day_of_week": rng.choice([0, 1, 2, 3, 4, 5, 6, 7, None]),
        "timestamp": _random_timestamp_text(rng, event_time),
    }


def _generate_deliveries(rng: random.Random) -> list[Record]:
    rows = [_random_payment(rng, _random_history_time(rng)) for _ in range(150)]
    rows += [rows[0] | {"user_id": 77, "amount": None}, rows[1] | {"user_id": 78}]
    change_ids = rng.sample(range(-50, 500), len(rows))
    return [
        row | {"change_id": change_id, "delivery_no": rng.choice([1, 2, 10])}
        for row, change_id in zip(rows, change_ids, strict=True)
    ]


def _generate_events(rng: random.Random) -> list[Record]:
    rows = []
    for seq in [-(2**63), 2**63 - 1, *rng.sample(range(-100, 5_000), 598)]:
        base_s = rng.choice([20, rng.randrange(0, 100, 2), rng.randrange(200, 720, 10)])
        arrival_s = base_s + rng.choice(_JITTER_S)
        delay_s = rng.choice(
            [0, 0.004, 0.004, rng.random(), rng.random(), -3, 2, 10, 60, 70]
        )
        outlier_times = {
            0: at(arrival_s + 500),
            1: datetime.fromisoformat("1970-01-01T00:00:00Z"),
        }
        event_time = outlier_times.get(rng.randrange(150), at(arrival_s - delay_s))
        metadata = {
            "seq": seq,
            "run_id": rng.choice([1, 1, 1, 2, 3, 4]),
            "arrival_ts": at(arrival_s),
        }
        rows.append(_random_payment(rng, event_time) | metadata)
    return sorted(rows, key=lambda row: (row["arrival_ts"], row["seq"]))


def _generate_sends(rng: random.Random, events: list[Record]) -> list[Record]:
    rows = []
    for send_id, event in enumerate(events):
        latency_s = rng.choice([0, 0.001, 0.001, 2, 2.000001, 7, 10, 10.000001, -1e-6])
        txn_id = (
            _random_transaction_id(rng)
            if rng.random() < 0.2
            else event["transaction_id"]
        )
        rows.append(
            {"send_id": send_id, "run_id": event["run_id"], "transaction_id": txn_id}
            | {"sent_at": event["arrival_ts"] - timedelta(seconds=latency_s)}
        )
    return sorted(rows, key=lambda row: row["sent_at"])


def _generate_messages(rng: random.Random) -> list[Record]:
    rows = []
    for message_id in range(120):
        overrides = rng.choice(
            [{}, {}, {"amount": "12"}, {"user_id": 1.5}, {"extra": {"amount": 1}}]
        )
        text = json.dumps(_random_payment(rng, at(message_id)) | overrides)
        malformed_payloads = [None, "", "null", "7", f"[{text}]", text[:-9], text * 2]
        payload = rng.choice([text] * 12 + malformed_payloads)
        rows.append(
            {"message_id": message_id, "arrival_ts": at(message_id), "payload": payload}
        )
    return rows + rng.sample(rows, 30)
