"""Score attribution by symbol and asset class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketvane.functions.numbers import is_finite, zero_if_missing
from marketvane.functions.times import minutes
from marketvane.operators.lookup import lookup
from marketvane.operators.regimes import label_changes
from marketvane.operators.scoring import contribution, regime_label, score_minutes
from marketvane.operators.universe import (
    build_symbol_lookup,
    compute_exposures,
    apply_exposure,
)
from marketvane.scratch import checkpointed, materialized
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings

UNCLASSIFIED = "unclassified"
UNLISTED = "unlisted"


def symbol_minutes(features: DataFrame, universe: DataFrame) -> DataFrame:
    """Aggregate ticks into ``mean_z`` and total ``contrib`` per symbol and minute."""
    return (
        features.groupBy("symbol", "minute_ts")
        .agg(F.sum("zret_60m").alias("summed_z"), F.avg("zret_60m").alias("mean_z"))
        .join(compute_exposures(universe), "symbol", "left")
        .withColumn("contrib", zero_if_missing(apply_exposure("summed_z")))
        .select("symbol", "minute_ts", "mean_z", "contrib")
    )


def attribute_to_classes(features: DataFrame, universe: DataFrame) -> DataFrame:
    """Break down each minute's score by asset class, with counts of rising and falling ticks."""
    asset_class = F.coalesce("asset_class", F.lit(UNCLASSIFIED)).alias("asset_class")
    symbol_lookup = build_symbol_lookup(universe, "orientation", "weight", asset_class)
    return (
        features.join(symbol_lookup, "symbol", "left")
        .groupBy(
            "minute_ts", F.coalesce("asset_class", F.lit(UNLISTED)).alias("asset_class")
        )
        .agg(
            zero_if_missing(F.sum(contribution())).alias("contrib"),
            F.count("*").alias("term_count"),
            F.count_if(F.col("ret_1m") > 0).alias("rising"),
            F.count_if(F.col("ret_1m") < 0).alias("falling"),
        )
    )


def find_regime_change_drivers(
    features: DataFrame,
    universe: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` symbols by absolute contribution at each regime change."""
    contributions, regime = _compute_contributions_and_regime(
        features, universe, settings
    )
    changes = checkpointed(label_changes(regime).select("minute_ts", "label"))
    rank_window = Window.partitionBy("minute_ts").orderBy(
        F.abs("contrib").desc(), "symbol"
    )
    return (
        contributions.where(F.col("contrib") != 0)
        .join(lookup(changes), "minute_ts")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("minute_ts", "place", "label", "symbol", "contrib")
    )


def compute_weight_coverage(features: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute each minute's weight coverage and coverage-adjusted score.

    Coverage is the fraction of the universe's absolute weight that has a z-score.
    """
    weighted_entries = universe.where(is_finite("weight"))
    aggregates = (F.count("*").alias("entries"), F.sum(F.abs("weight")).alias("size"))
    total_entries, total_weight = weighted_entries.agg(*aggregates).first()
    symbol_weights = weighted_entries.groupBy(F.col("name").alias("symbol")).agg(
        *aggregates
    )

    is_covered = F.col("mean_z").isNotNull()
    covered_entries = F.coalesce(F.sum(F.when(is_covered, F.col("entries"))), F.lit(0))
    covered_weight = F.sum(F.when(is_covered, F.col("size")))
    return (
        symbol_minutes(features, universe)
        .join(lookup(symbol_weights), "symbol", "left")
        .groupBy("minute_ts")
        .agg(
            zero_if_missing(F.sum("contrib")).alias("score"),
            (total_entries - covered_entries).alias("missing_entries"),
            zero_if_missing(
                F.try_divide(covered_weight, F.lit(total_weight or 0.0))
            ).alias("coverage"),
        )
        .withColumn("adjusted_score", F.try_divide("score", "coverage"))
    )


def compute_leave_one_out_influence(
    features: DataFrame, universe: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each symbol's mean absolute contribution and how many labels change without it."""
    is_decisive = regime_label(F.col("rest"), settings) != F.col("label")
    return (
        _compute_leave_one_out_scores(features, universe, settings)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("minute_count"),
            F.avg(F.abs("contrib")).alias("mean_abs_contrib"),
            F.count_if(is_decisive).alias("decisive_minutes"),
        )
    )


def check_orientations(
    features: DataFrame, universe: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Correlate each symbol's z-score with its leave-one-out score.

    Flags symbols whose configured orientation has the opposite sign to the correlation.
    """
    correlations = (
        _compute_leave_one_out_scores(features, universe, DEFAULT_SETTINGS)
        .where(F.col("mean_z").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("minute_count"),
            _correlation("mean_z", "rest", min_minutes).alias("correlation"),
        )
    )
    orientations = universe.groupBy(F.col("name").alias("symbol")).agg(
        F.min("orientation").alias("lowest"), F.max("orientation").alias("highest")
    )
    correlation = F.col("correlation")
    has_opposite_sign = (F.col("lowest") * correlation < 0) | (
        F.col("highest") * correlation < 0
    )
    return correlations.join(orientations, "symbol", "left").select(
        *correlations.columns,
        F.coalesce(has_opposite_sign, F.lit(False)).alias("contradicts"),
    )


def compute_lead_lag_correlations(
    features: DataFrame, universe: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Correlate each symbol's z-score with the previous, current and next minute's score.

    A symbol that correlates most strongly with the previous score probably has delayed quotes.
    """
    contributions, regime = _compute_contributions_and_regime(
        features, universe, DEFAULT_SETTINGS
    )
    scores = regime.select("minute_ts", F.col("score").alias("same"))
    for name, offset in (("earlier", 1), ("later", -1)):
        shifted = regime.select(F.col("minute_ts") + minutes(offset), "score").toDF(
            "minute_ts", name
        )
        scores = scores.join(shifted, "minute_ts", "left")
    return (
        contributions.where(F.col("mean_z").isNotNull())
        .join(lookup(scores), "minute_ts")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("minute_count"),
            *(
                _correlation("mean_z", name, min_minutes).alias(f"with_{name}_score")
                for name in ("earlier", "same", "later")
            ),
        )
    )


def _correlation(left_col: str, right_col: str, min_pairs: int) -> Column:
    """Return a Pearson correlation aggregate, null for too few pairs or a constant column."""
    denominator = F.sqrt(
        F.regr_sxx(left_col, right_col) * F.regr_syy(left_col, right_col)
    )
    has_enough_pairs = F.regr_count(left_col, right_col) >= min_pairs
    return F.when(
        has_enough_pairs, F.try_divide(F.regr_sxy(left_col, right_col), denominator)
    )


def _compute_contributions_and_regime(
    features: DataFrame, universe: DataFrame, settings: ScoreSettings
) -> tuple[DataFrame, DataFrame]:
    contributions = materialized(symbol_minutes(features, universe))
    return contributions, checkpointed(score_minutes(contributions, settings))


def _compute_leave_one_out_scores(
    features: DataFrame, universe: DataFrame, settings: ScoreSettings
) -> DataFrame:
    """Return each symbol-minute with its ``label`` and the score without that symbol (``rest``)."""
    contributions, regime = _compute_contributions_and_regime(
        features, universe, settings
    )
    scored = contributions.join(lookup(regime), "minute_ts")
    return scored.withColumn("rest", F.col("score") - F.col("contrib"))
