"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketvane.plans import (
    ingestion,
    live,
    modelling,
    reports,
    research,
    scoring,
    upkeep,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (ingestion, scoring, reports, live, upkeep, research, modelling)
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
