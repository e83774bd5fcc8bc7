"""Inputs and helpers shared across plans."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketvane.frames import get_time_bounds
from marketvane.jobs.backfill import load_history
from marketvane.operators.features import build_features
from marketvane.operators.quotes import filter_valid_quotes
from marketvane.operators.scoring import score_quotes
from marketvane.scratch import checkpointed, new_scratch_path
from marketvane.sources.inputs import Inputs
from marketvane.sources.store import Store


class Market(Inputs):
    """Input tables, plus datasets derived from the quote history using default settings."""

    @property
    def quotes(self) -> DataFrame:
        """The valid quotes in the quote history."""
        return filter_valid_quotes(self.history)

    def two_loads(
        self, get_cutoff: Callable[[datetime], datetime]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the history into arrivals before ``get_cutoff(latest_arrival)`` and the rest."""
        _, latest_arrival = get_time_bounds(self.history, "arrived_at")
        is_initial_load = F.col("arrived_at") < F.lit(
            latest_arrival and get_cutoff(latest_arrival)
        )
        return self.history.where(is_initial_load), self.history.where(~is_initial_load)

    def features(self) -> DataFrame:
        """Build features from the valid quotes."""
        return build_features(self.quotes)

    def regime(self) -> DataFrame:
        """Eagerly compute and checkpoint the score and label for each minute."""
        return checkpointed(score_quotes(self.quotes, self.universe))


def last_midnight(time: datetime) -> datetime:
    """Truncate ``time`` to the start of the day."""
    return time.replace(hour=0, minute=0, second=0, microsecond=0)


def an_hour_before(time: datetime) -> datetime:
    """Truncate ``time`` to the minute and subtract one hour."""
    return time.replace(second=0, microsecond=0) - timedelta(hours=1)


def open_store(spark: SparkSession, store_dir: str | None) -> Store:
    """Open the store at ``store_dir``, defaulting to a new path in the shared scratch directory."""
    return Store(spark, store_dir or new_scratch_path(spark, "store"))


def run_after_each_load(
    store: Store, loads: tuple[DataFrame, DataFrame], job: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``job`` after each of two loads, as a scheduler would, and return its second result."""
    initial_load, incremental_load = loads
    load_history(store, initial_load)
    job()
    load_history(store, incremental_load)
    return job()


def with_appended_flag(stored_df: DataFrame, appended_df: DataFrame) -> DataFrame:
    """Add an ``appended`` flag marking the rows whose minute appears in ``appended_df``."""
    flags_df = appended_df.select("minute_ts", F.lit(True).alias("appended"))
    return stored_df.join(flags_df, "minute_ts", "left").fillna(False, "appended")
