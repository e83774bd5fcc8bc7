"""End-to-end CLI tests against a small store."""

import math
from pathlib import Path

import pytest

from marketvane import schemas
from marketvane.cli import main
from marketvane.frames import create_local_df
from tests.rows import at, make_quotes_df, values

CONFIG_ARGS = ["--config", str(Path(__file__).parents[1] / "config" / "example.yaml")]


def test_store_lifecycle_end_to_end(spark, store, tmp_path, capsys):
    def run_cli(*args) -> str:
        main([*map(str, args), "--store", store.root])
        return capsys.readouterr().out

    prices = {"SPY": [100 + math.sin(minute) for minute in range(9)]}
    make_quotes_df(spark, prices).write.csv(str(tmp_path / "history"), header=True)
    response_bodies = {"EUR/USD": '{"close": 1.1}', "SPY": '{"price": 120}'}
    responses = [
        (0, at(9), symbol, 200, body) for symbol, body in response_bodies.items()
    ]
    create_local_df(spark, responses, schemas.RESPONSES).write.json(
        str(tmp_path / "landed")
    )
    topic_args = ["--topic-dir", tmp_path / "topic"]

    summary = run_cli(
        "bootstrap", *CONFIG_ARGS, "--history", tmp_path / "history", "--format", "csv"
    )
    assert "regime_contribs" in summary
    run_cli(
        "produce",
        *CONFIG_ARGS,
        *topic_args,
        "--responses",
        tmp_path / "landed",
        "--format",
        "json"
    )
    run_cli("republish", *topic_args)
    run_cli("consume", *CONFIG_ARGS, *topic_args, "--start", "earliest")
    assert store.quotes.read().count() == 9 + 2 + 9
    run_cli("compact")
    assert store.quotes.read().count() == 9 + 2

    # A quote with a far-future timestamp must not be treated as the latest quote.
    store.quotes.append(
        create_local_df(spark, [(at(1e8), at(1e8), "SPY", 1.0)], schemas.QUOTES)
    )
    assert "RISK_ON" in run_cli("refresh", *CONFIG_ARGS, "--hi-threshold", 0.3)
    assert "SPY" in run_cli("contributions")
    assert "2024-01-02" in run_cli("check")
    assert "|9 " in run_cli("sql", "SELECT count(*) FROM regime")
    assert "2024-01-02 10:09:00" in run_cli("curves", *CONFIG_ARGS)
    assert "NEUTRAL" in run_cli("restate", *CONFIG_ARGS, "--hi-threshold", 9)
    run_cli("retain", *CONFIG_ARGS, "--days", 1, "--z-window", 1, "--vol-window", 1)
    assert store.quotes.read().count() == 9 + 2 + 1
    dashboard_path = tmp_path / "view"
    run_cli(
        "dashboard",
        *CONFIG_ARGS,
        "--as-of",
        "2024-01-02T10:09",
        "--hours",
        0.05,
        "--output",
        dashboard_path
    )
    assert sorted(values(spark.read.parquet(str(dashboard_path)), "minute_ts")) == [
        *map(at, (6, 7, 8, 9))
    ]


@pytest.mark.usefixtures("spark")
def test_runs_plan_by_name(store, data_dirs, capsys):
    main(
        [
            "run",
            "message_rejects",
            "--data",
            data_dirs["awkward"],
            "--store",
            store.root,
        ]
    )
    assert "bad_json" in capsys.readouterr().out
    assert not store.message_rejects.read().where("msg_value IS NOT NULL").isEmpty()
