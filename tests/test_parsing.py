"""Tests for parsing messages and provider responses. All payloads, valid or not, are synthetic."""

import json

import pytest

from marketvane import schemas
from marketvane.frames import create_local_df
from marketvane.operators.messages import decode_messages, encode_quotes
from marketvane.operators.quotes import QUOTE_COLUMNS
from marketvane.operators.responses import match_instruments, parse_responses
from tests.rows import at, values


def message(**overrides: str | None) -> bytes:
    """Build a message from valid defaults and raw JSON overrides; None removes a field."""
    fields = {
        "ts": '"2024-01-02T10:00:00.200000+00:00"',
        "minute_ts": '"2024-01-02T10:00:00+00:00"',
        "symbol": '"SPY"',
        "price": "100.5",
        "provider": '"test"',
    } | overrides
    pairs = [f'"{name}": {text}' for name, text in fields.items() if text is not None]
    return f"{{{', '.join(pairs)}}}".encode()


EQUIVALENT_MESSAGES = [
    message(),
    message(provider=None),
    message(extra='{"price": 1, "symbol": null}'),
    message(price='"100.5"'),
    message(price='" 1.005e2 "'),
    message(price="1005E-1"),
    message(symbol=r'"SPY"'),
    message(ts='"2024-01-02T10:00:00.2Z"', minute_ts='"2024-01-02T10:00:00"'),
    message(ts='"2024-01-02T12:00:00.200+02:00"', minute_ts='"2024-01-02T00:30-09:30"'),
    b'{"price": 1, ' + message()[1:],
    b"\n " + message().replace(b", ", b",\n\t") + b"\n",
]
REJECTED_MESSAGES = {
    "bad_json": [
        None,
        b"",
        b"{x",
        b"null",
        b'"ping"',
        message()[:-1],
        message() + b" x",
        message() + b"]",
        message() + b",1",
        message() + message(),
        b"[" + message() + b"]",
        message().replace(b'"', b"'"),
        message().replace(b"SPY", b"S\xffY"),
        message().replace(b"SPY", b"S\nY"),
        message(price="NaN"),
        message(price="0100.5"),
    ],
    "missing_key": [
        b"{}",
        *(message(**{name: None}) for name in QUOTE_COLUMNS),
        message(price=None, Price="1"),
        message(ts=None, price="null"),
    ],
    "bad_price": [
        *(message(price=text) for text in ("null", "true", "[1]", "1e999", "9" * 400)),
        *(
            message(price=f'"{text}"')
            for text in ("", "NaN", "-Infinity", "12,5", "1d", "0x1p3")
        ),
        message(price="null", symbol="null", ts="null"),
    ],
    "bad_symbol": [
        *(
            message(symbol=text)
            for text in ("null", "12", "-1.5", "1e999", "true", '["A"]', "{}")
        ),
        message(symbol="null", ts="null"),
    ],
    "bad_timestamp": [
        message(ts="null"),
        message(ts="2024"),
        *(
            message(minute_ts=f'"{text}"')
            for text in ("x", "now", "2024-01-02", "10:00:00", "2024-02-30T10:00:00Z")
        ),
        message(ts='"2024-01-02T25:00:00"'),
        message(ts='"0000-06-01T10:00:00"'),
        message(ts='"9999-12-31T23:00:00-02:00"'),
        message(ts='"2024-01-02T10:00:00 Europe/Paris"'),
    ],
}


@pytest.fixture(scope="module")
def decoded(spark) -> dict:
    payloads = EQUIVALENT_MESSAGES + [
        payload for group in REJECTED_MESSAGES.values() for payload in group
    ]
    messages = create_local_df(
        spark, [(0, at(0), None, p) for p in payloads], schemas.MESSAGES
    )
    rows = decode_messages(messages.repartition(2)).toArrow().to_pylist()
    return {row["msg_value"]: row for row in rows}


@pytest.mark.parametrize("payload", EQUIVALENT_MESSAGES)
def test_equivalent_payloads_decode_to_same_quote(decoded, payload):
    actual = [decoded[payload][name] for name in (*QUOTE_COLUMNS, "reason")]
    assert actual == [at(0, 0.2), at(0), "SPY", 100.5, None]


@pytest.mark.parametrize(
    ("reason", "payload"),
    [(reason, p) for reason, group in REJECTED_MESSAGES.items() for p in group],
)
def test_invalid_message_reports_first_validation_error(decoded, reason, payload):
    assert decoded[payload]["reason"] == reason


def test_quote_serialization_round_trip_is_lossless(spark):
    symbols = [
        "SPY",
        "",
        " a ",
        "123",
        "true",
        "null",
        'q"\\\n\x00',
        "Ø·\U0001d400",
        "x" * 9000,
    ]
    prices = [0.0, -1.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, 123456789.12345679]
    times = [at(0), at(0, 0.000001), at(0, 59.5)]
    rows = sorted((ts, at(0), s, p) for ts in times for s in symbols for p in prices)
    encoded = encode_quotes(create_local_df(spark, rows, schemas.QUOTES), "test")

    assert (
        sorted(values(decode_messages(encoded.select("msg_value")), *QUOTE_COLUMNS))
        == rows
    )
    for ts, minute, symbol, price, key, value in values(encoded, "*"):
        times = {"ts": ts.isoformat(), "minute_ts": minute.isoformat()}
        assert key.decode() == symbol
        assert json.loads(value) == times | {
            "symbol": symbol,
            "price": price,
            "provider": "test",
        }


FETCH_TIME = "2024-01-02T10:00:00.000000"
VALID_RESPONSES = {
    '{"close": "10.5", "datetime": "2024-01-02"}': (10.5, "close", "2024-01-02"),
    '{"close": "10.5", "price": "11", "timestamp": 1704189600}': (
        11.0,
        "price",
        "1704189600",
    ),
    '{"close": "10.5", "price": "n/a"}': (10.5, "close", FETCH_TIME),
    '{"close": 10.5, "price": 0, "datetime": "", "timestamp": 0}': (
        10.5,
        "close",
        FETCH_TIME,
    ),
    '{"close": 3, "price": -0e5, "datetime": true, "timestamp": [1]}': (
        3.0,
        "close",
        FETCH_TIME,
    ),
    '{"close": 10.5, "price": 0.00, "datetime": null, "timestamp": "0"}': (
        10.5,
        "close",
        "0",
    ),
    '{"close": "10.5", "price": "0"}': (0.0, "price", FETCH_TIME),
    '{"price": -2, "x": {"timestamp": 7.0}, "timestamp": 17.50}': (
        -2.0,
        "price",
        "17.50",
    ),
    '{"price": 1, "datetime": 17.0}': (1.0, "price", "17.0"),
    '{"price": 1, "timestamp": 1.7e9}': (1.0, "price", "1.7e9"),
    **{
        f'{{"price": 1, "code": {code}}}': (1.0, "price", FETCH_TIME)
        for code in ("null", "false", "0", "0.0", '""', "[]", "{}")
    },
}
INVALID_RESPONSES = {
    (None, '{"price": 1}'): "http_error",
    (400, '{"price": 1}'): "http_error",
    (200, None): "bad_json",
    (200, "{x"): "bad_json",
    (200, '[{"price": 1}]'): "bad_json",
    (200, '{"price": 1} ok'): "bad_json",
    **{
        (200, f'{{"price": 1, "code": {code}}}'): "provider_error"
        for code in ("429", '"0"', '"false"', '"[]"', '" "', "true", "[0]")
    },
    (399, '{"close": ""}'): "no_price",
    (200, '{"Price": 1, "band": {"price": 1}}'): "no_price",
    (200, '{"close": "NaN", "price": true}'): "no_price",
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict:
    cases = [*((200, body) for body in VALID_RESPONSES), *INVALID_RESPONSES]
    responses = create_local_df(
        spark, [(0, at(0), "A", *case) for case in cases], schemas.RESPONSES
    )
    rows = parse_responses(responses.repartition(2)).collect()
    return {(row.http_status, row.body): row for row in rows}


@pytest.mark.parametrize(("body", "expected"), VALID_RESPONSES.items())
def test_parses_price_and_timestamp_from_valid_response(parsed, body, expected):
    row = parsed[200, body]
    assert (row.price, row.price_field, row.provider_ts, row.reason) == (
        *expected,
        None,
    )


@pytest.mark.parametrize(("response", "reason"), INVALID_RESPONSES.items())
def test_invalid_response_reports_first_validation_error(parsed, response, reason):
    assert parsed[response].reason == reason


def test_only_valid_responses_fan_out_to_matching_instruments(spark):
    instruments = [
        (n, symbol, "A/B", 1, 0.5, None) for n, symbol in enumerate(["AB", "AB.X"])
    ]
    responses = [(1, "A/B", 200), (2, "A/B", 500), (3, "a/b", 200)]
    rows = [
        (n, at(0, 59), symbol, status, '{"price": 2}')
        for n, symbol, status in responses
    ]
    matched = match_instruments(
        parse_responses(create_local_df(spark, rows, schemas.RESPONSES)),
        create_local_df(spark, instruments, schemas.UNIVERSE),
    ).orderBy("response_id", "symbol")
    assert values(matched, "symbol", "reason") == [
        ("AB", None),
        ("AB.X", None),
        (None, "http_error"),
        (None, "unknown_symbol"),
    ]
    assert set(values(matched, "ts", "minute_ts")) == {(at(0, 59), at(0))}
