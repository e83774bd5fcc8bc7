"""A small market dataset of edge cases. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketvane.sources.inputs import INPUT_SCHEMAS

MINUTE = timedelta(minutes=1)

# Each symbol's exposure to the market factor. The names differ in case, padding and script, and
# the last two sort differently by code point than by UTF-16 code unit.
BETAS = {
    "HOT": 1.0,
    "UP": 2.0,
    "up": 2.0,
    "UP ": 1.0,
    "DOWN": -2.0,
    "GOLD": -1.5,
    "123": 0.5,
    "(none)": 0.0,
    "": 0.0,
    "Ａ": 1.5,
    "\U0001d400": 1.5,
}
# (start, minutes): sessions cover a midnight boundary, a long gap and a day with a single minute.
HISTORY_SESSIONS = [
    (datetime(2024, 1, 3, 22, 30), 150),
    (datetime(2024, 1, 5, 9, 0), 1),
    (datetime(2024, 1, 8, 10, 0), 110),
]
MESSAGE_SESSIONS = [(datetime(2024, 1, 8, 11, 45), 45)]
RESPONSE_SESSIONS = [(datetime(2024, 1, 8, 12, 20), 50)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us"),
}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        columns = dict(column.split() for column in ddl.split(","))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    edited_at = datetime(2024, 1, 8, 10, 30)
    tables = {
        "quote_history": list(_generate_history(rng)),
        "quote_messages": _shuffle_and_add_ids(rng, _generate_messages(rng)),
        "provider_responses": _shuffle_and_add_ids(rng, _generate_responses(rng)),
        "universe": [
            (1, "HOT", "H/T", 1, 0.04, "currency"),
            (2, "UP", "UP", 1, 0.31, "equity"),
            (3, "UP", "UP", 1, 0.07, "credit"),
            (4, "DOWN", "DOWN", -1, 0.23, "bonds"),
            (5, "GOLD", "GOLD", 1, 0.11, None),
            (6, "123", "123", None, 0.13, "equity"),
            (7, "up", "up", 1, math.nan, "equity"),
            (8, "UP.B", "UP", 2, None, "equity"),
            (9, "Ａ", "A", 1, -0.05, "equity"),
            (10, "NEVER", "NEVER", 0, 0.02, "unquoted"),
            (11, "STUCK", "STUCK", 1, 0.03, "currency"),
        ],
        "basket_members": [
            *[("UP", "risk_on")] * 2,
            ("up", "risk_on"),
            ("up", "risk_off"),
            ("DOWN", "risk_off"),
            ("GOLD", "risk_off"),
            ("NEVER", "risk_on"),
        ],
        "weight_changes": [
            (5, edited_at, "UP", -1, 0.2),
            (2, edited_at, "UP", 1, 0.9),
            (1, edited_at + 20.5 * MINUTE, "UP", None, 0.4),
            (3, datetime(2024, 1, 3, 23, 0), "HOT", 1, 0.1),
            (4, datetime(2020, 1, 1), "UP ", 1, 0.15),
            (6, datetime(2030, 1, 1), "DOWN", 1, None),
        ],
        "score_settings": [
            ("standard", 40, None, None, -0.4),
            ("omitted", None, None, None, None),
            ("shortest", 0, 1, 0.5, -0.5),
            ("overlapping", 9, 70, -0.1, 0.1),
            ("negative", 20, -1, 0.5, -0.5),
        ],
    }
    rng.shuffle(tables["quote_history"])
    return tables


def _generate_quotes(
    rng: random.Random, sessions: list[tuple[datetime, int]]
) -> Iterator[tuple]:
    """Yield valid quotes driven by an autocorrelated market factor. About a third are for HOT."""
    prices = dict.fromkeys(BETAS, 100.0)
    market_factor = 0.0
    for minute in (
        start + offset * MINUTE
        for start, length in sessions
        for offset in range(length)
    ):
        market_factor = 0.7 * market_factor + rng.gauss(0, 0.7)
        for symbol, beta in BETAS.items():
            for tick in range(
                6 if symbol == "HOT" else rng.choices([0, 1, 2], [8, 90, 2])[0]
            ):
                prices[symbol] *= 1 + (beta * market_factor + rng.gauss(0, 1)) / 1000
                ts = minute + timedelta(
                    seconds=9 * tick, microseconds=200_001 * (tick % 2)
                )
                arrival = minute + timedelta(seconds=9 * tick + rng.randrange(1, 4))
                yield ts, minute, symbol, round(prices[symbol], 5), arrival


def _simulate_delivery(rng: random.Random, quotes: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the quotes, injecting late and early arrivals, duplicates and price corrections."""
    for ts, minute, symbol, price, arrival in quotes:
        draw = rng.random()
        if draw < 0.04:
            arrival = minute + rng.choice([1, 1 + 1 / 60, 1.5, 3, 40]) * MINUTE
        elif draw < 0.05:
            arrival -= 2 * MINUTE
        elif draw < 0.08:
            yield ts, minute, symbol, price, arrival + rng.choice([0, 0.1, 25]) * MINUTE
        elif draw < 0.09:
            yield ts, minute, symbol, price + 0.01, arrival + rng.choice(
                [0, 0.1]
            ) * MINUTE
        yield ts, minute, symbol, price, arrival


def _generate_history(rng: random.Random) -> Iterator[tuple]:
    faults = [
        *(
            (3, price)
            for price in (None, math.nan, math.inf, -math.inf, 0.0, -1.0, 250.0)
        ),
        (0, None),
        (0, datetime(2024, 1, 4)),
        (2, None),
    ]
    for quote in _simulate_delivery(rng, _generate_quotes(rng, HISTORY_SESSIONS)):
        row = list(quote)
        if rng.random() < 0.01:
            field_index, value = rng.choice(faults)
            row[field_index] = value
        yield tuple(row)

    start = HISTORY_SESSIONS[0][0]
    # Constant-price runs just below and at the lengths that leave each window with no variation.
    stale_prices = [
        price
        for price, run_length in enumerate((16, 17, 1, 61, 62), start=7)
        for _ in range(run_length)
    ]
    edge_cases = [
        ("STUCK", offset, float(price)) for offset, price in enumerate(stale_prices)
    ]
    edge_cases += [
        ("THIN", offset, 20 + math.sin(offset)) for offset in (3, 50, 51, 140, 6500)
    ]
    edge_cases += [("ONCE", 9, 5.0), ("ZERO", -2, 0.0), ("ZERO", -1, 3.0)]
    edge_cases += [
        ("COPIES", 30, 4.0),
        *[("COPIES", 31, 4.1)] * 400,
        ("COPIES", 32, 4.3),
    ]
    for symbol, offset, price in edge_cases:
        minute = start + offset * MINUTE
        yield minute, minute, symbol, price, minute


def _generate_messages(rng: random.Random) -> Iterator[tuple]:
    timezones = [UTC, UTC, UTC, timezone(timedelta(hours=-9, minutes=-30)), None]
    overrides = [
        *({"price": price} for price in (None, "n/a", "NaN", [1], True, 0, "1.5e2")),
        *({"symbol": symbol} for symbol in (None, 123, ["UP"])),
        *({"ts": ts} for ts in (None, "2024", "2024-02-30T10:00:00Z", 1704708000)),
        {"minute_ts": "2025-01-01T00:00:00Z"},
        {"extra": {"price": 1, "symbol": None}},
    ]
    for ts, minute, symbol, price, arrival in _simulate_delivery(
        rng, _generate_quotes(rng, MESSAGE_SESSIONS)
    ):
        tz = rng.choice(timezones)
        timestamps = [
            t.replace(tzinfo=UTC).astimezone(tz) if tz else t for t in (ts, minute)
        ]
        fields = {
            "ts": timestamps[0].isoformat(),
            "minute_ts": timestamps[1].isoformat(),
            "symbol": symbol,
        }
        fields |= {"price": price, "provider": "test"}
        draw = rng.random()
        if draw < 0.08:
            fields |= rng.choice(overrides)
        elif draw < 0.1:
            name = rng.choice(list(fields))
            fields[name.upper()] = fields.pop(name)
        value = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        if draw > 0.97:
            malformed_values = [
                None,
                b"",
                value[:-1],
                value + b"}",
                b"[" + value + b"]",
                b"\xff" + value,
            ]
            value = rng.choice(malformed_values)
        yield arrival, rng.choice([symbol.encode(), None]), value


def _generate_responses(rng: random.Random) -> Iterator[tuple]:
    overrides = [
        *({"code": code} for code in (429, "0", 0, "", False, None, [])),
        *({"price": price} for price in (0, "0", "n/a", 101.5, {"last": 1})),
        *({"close": close} for close in (None, "", "NaN", 0)),
        {"datetime": "", "timestamp": 1704716400},
        {"datetime": None, "timestamp": 0},
    ]
    for ts, minute, symbol, price, _ in _simulate_delivery(
        rng, _generate_quotes(rng, RESPONSE_SESSIONS)
    ):
        fields = {"close": str(price), "datetime": str(minute)}
        body = json.dumps(
            fields | (rng.choice(overrides) if rng.random() < 0.2 else {})
        )
        status = 200
        if rng.random() < 0.05 or minute.minute in (58, 59, 0):
            failures = [
                (None, None),
                (500, body),
                (400, "<html>"),
                (200, body[:9]),
                (200, "null"),
            ]
            status, body = rng.choice(failures)
        yield ts, {"HOT": "H/T"}.get(symbol, symbol), status, body


def _shuffle_and_add_ids(rng: random.Random, rows: Iterator[tuple]) -> list[tuple]:
    """Shuffle the rows and prepend a sequential ID to each."""
    rows = list(rows)
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]
