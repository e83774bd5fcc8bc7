"""Load the instrument universe, baskets and score settings from a manually maintained YAML file."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession

from marketvane import schemas
from marketvane.frames import create_local_df
from marketvane.settings import ScoreSettings

# Report baskets used when the config defines none: equity funds versus long bonds and gold.
DEFAULT_BASKETS = {
    "risk_on": ["SPY", "QQQ", "VGK", "EWG"],
    "risk_off": ["TLT", "GLD"],
}


@dataclass(frozen=True)
class Config:
    """A parsed config file, using the ``universe`` and ``basket_members`` table schemas."""

    universe: DataFrame
    basket_members: DataFrame
    settings: ScoreSettings


def read_config(spark: SparkSession, path: str) -> Config:
    """Read the ``universe`` list and the optional ``baskets`` and ``score`` sections."""
    with open(path, encoding="utf-8") as file:
        config = yaml.safe_load(file)
    if not isinstance(config, dict) or not isinstance(config.get("universe"), list):
        raise ValueError(f"{path} has no 'universe' list")
    baskets = config.get("baskets") or DEFAULT_BASKETS
    if unknown := set(baskets) - set(DEFAULT_BASKETS):
        raise ValueError(f"{path} names unknown baskets: {sorted(unknown)}")

    entries = [
        _parse_entry(entry_id, entry)
        for entry_id, entry in enumerate(config["universe"], start=1)
    ]
    members = [
        (_validate_symbol(symbol), name)
        for name, symbols in baskets.items()
        for symbol in symbols
    ]
    return Config(
        universe=create_local_df(spark, entries, schemas.UNIVERSE),
        basket_members=create_local_df(spark, members, schemas.BASKET_MEMBERS),
        settings=ScoreSettings.from_mapping(config.get("score") or {}),
    )


def _parse_entry(entry_id: int, entry: dict[str, Any]) -> tuple:
    name = _validate_symbol(entry.get("name"))
    orientation = entry.get("orientation")
    weight = entry.get("weight")
    return (
        entry_id,
        name,
        _validate_symbol(entry.get("provider_symbol", name)),
        None if orientation is None else int(orientation),
        None if weight is None else float(weight),
        entry.get("asset_class", entry.get("class")),
    )


def _validate_symbol(value: Any) -> str:
    # YAML parses tickers such as ON or 0700 as a boolean or a number unless they are quoted.
    if not isinstance(value, str):
        raise ValueError(f"a symbol must be text (quote it if need be), not {value!r}")
    return value
