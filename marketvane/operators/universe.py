"""Operators for the instrument universe, weight changes and settings profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.functions.numbers import is_finite, nan_to_null, zero_if_missing
from marketvane.operators.lookup import lookup
from marketvane.settings import ScoreSettings

STANDARD_PROFILE = "standard"


def get_profile_settings(
    profiles: DataFrame, name: str = STANDARD_PROFILE
) -> ScoreSettings:
    """Return the named profile's settings, or the defaults if it does not exist."""
    row = profiles.where(F.col("profile_name") == name).first()
    return ScoreSettings.from_mapping(row.asDict() if row else {})


def iter_profiles(profiles: DataFrame) -> Iterator[tuple[str, ScoreSettings]]:
    """Yield each profile's name and settings, skipping those with a negative window size."""
    valid_profiles = profiles.where(F.least("z_window", "vol_window", F.lit(0)) == 0)
    for row in valid_profiles.toLocalIterator():
        yield row.profile_name, ScoreSettings.from_mapping(row.asDict())


def validate_universe(universe: DataFrame, settings: ScoreSettings) -> DataFrame:
    """Return every entry with its first validation error (``problem``) and the active settings.

    Missing orientations and weights are filled with 0.
    """
    name_counts = universe.groupBy("name").agg(F.count("*").alias("entries"))
    has_valid_orientation = F.col("orientation").isin(1, -1).eqNullSafe(True)
    has_valid_weight = (is_finite("weight") & (F.col("weight") >= 0)).eqNullSafe(True)
    validation_error = (
        F.when(F.col("entries").isNotNull(), "repeated_name")
        .when(~has_valid_orientation, "bad_orientation")
        .when(~has_valid_weight, "bad_weight")
    )
    return universe.join(
        lookup(name_counts.where(F.col("entries") > 1)), "name", "left"
    ).select(
        "entry_id",
        "name",
        "provider_symbol",
        F.coalesce("orientation", F.lit(0)).alias("orientation"),
        zero_if_missing("weight").alias("weight"),
        "asset_class",
        validation_error.alias("problem"),
        *(F.lit(value).alias(name) for name, value in asdict(settings).items()),
    )


def build_symbol_lookup(universe: DataFrame, *columns: Column | str) -> DataFrame:
    """Build a lookup table of ``columns`` for joining to quotes or features on ``symbol``."""
    return lookup(universe.select(F.col("name").alias("symbol"), *columns))


def signed_weight() -> Column:
    """Return orientation times weight, or 0 if either is missing."""
    return zero_if_missing(F.col("orientation") * F.col("weight"))


def compute_exposures(universe: DataFrame) -> DataFrame:
    """Compute each symbol's exposure as the sum of its signed weights, including duplicates."""
    by_symbol = universe.groupBy(F.col("name").alias("symbol"))
    return lookup(by_symbol.agg(F.sum(signed_weight()).alias("exposure")))


def apply_exposure(zscore_col: str) -> Column:
    """Return z-score times exposure, or null if undefined. Join ``compute_exposures`` first."""
    return nan_to_null(F.col(zscore_col) * F.col("exposure"))


def merge_entries(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert universe entries or weight changes into a previous result, keyed on ``name``.

    Instrument attributes come from the latest entry. Orientation and weight come from the latest
    weight change, falling back to the latest entry. Both are selected with ``max``, so the merge
    is idempotent and order-independent.
    """
    combined_df = current.unionByName(updates, allowMissingColumns=True)
    entry = F.struct("entry_id", "provider_symbol", "asset_class")
    weighting = F.struct(
        "effective_at", "change_id", "entry_id", "orientation", "weight"
    )
    merged_df = combined_df.groupBy("name").agg(
        F.max(entry).alias("entry"), F.max(weighting).alias("stance")
    )
    outcome = (
        F.when(F.col("entry.entry_id").isNull(), "inserted")
        .when(F.col("stance.change_id").isNull(), "kept")
        .otherwise("updated")
    )
    return merged_df.select(
        "name",
        "entry.provider_symbol",
        "stance.orientation",
        "stance.weight",
        "entry.asset_class",
        "stance.effective_at",
        outcome.alias("outcome"),
        "entry.entry_id",
        "stance.change_id",
    )
