"""Forecasts of the next minute's label and the next 15-minute block's volatility.

Each has three steps: build examples whose features have no look-ahead, fit an MLlib model, and
predict. A saved model can be loaded and applied to examples built from newer data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketvane.frames import create_local_df, get_time_bounds
from marketvane.functions.numbers import is_finite
from marketvane.functions.times import floor_minutes, minutes
from marketvane.operators.scoring import LABELS
from marketvane.operators.series import Series
from marketvane.scratch import checkpointed, materialized

BLOCK_MINUTES = 15
LEVEL_FLOOR = 1e-5


def split_train_test(examples: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    """Split labelled examples into train and test sets, holding out the latest date.

    The training set contains only examples whose outcome was known before that date.
    """
    _, latest_ts = get_time_bounds(examples, time_col)
    cutoff = F.date_trunc("day", F.lit(latest_ts))
    labelled = examples.where(F.col("next_ts").isNotNull())
    return labelled.where(F.col("next_ts") < cutoff), labelled.where(
        F.col(time_col) >= cutoff
    )


def build_label_examples(regime: DataFrame) -> DataFrame:
    """Build each scored minute's ``inputs`` (recent direction and strength) and ``next_label``."""
    score = _clip(F.col("score"), 3.0)

    def add_inputs_and_target(df: DataFrame, window: WindowSpec) -> DataFrame:
        inputs = [
            *(_trailing_mean(score, window, length) for length in (1, 3, 10)),
            *(_trailing_mean(F.abs(score), window, length) for length in (1, 30)),
        ]
        return df.withColumns(
            {
                "inputs": F.array(*inputs),
                "next_ts": F.lead("minute_ts").over(window),
                "next_label": F.lead("label").over(window),
            }
        )

    return checkpointed(
        Series.by_calendar(regime).with_windows(add_inputs_and_target, 30, 1).frame()
    )


def fit_label_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a multinomial logistic regression that predicts the next label."""
    label = F.array_position(F.lit(list(LABELS)), F.col("next_label")) - 1.0
    pseudo_examples = [([0.0] * 5, float(index)) for index in range(len(LABELS))]
    train_df = _build_training_set(examples, label, pseudo_examples)
    return LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4).fit(
        train_df
    )


def predict_labels(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict the probability of each label for the minute after each example."""
    probabilities = vector_to_array(F.col("probability"))
    return model.transform(_with_features(examples)).select(
        "minute_ts",
        "next_label",
        *(
            probabilities[index].alias(f"p_{label.lower()}")
            for index, label in enumerate(LABELS)
        ),
    )


def build_volatility_examples(returns: DataFrame) -> DataFrame:
    """Build the log volatility level, ``inputs`` and ``next_level`` for each symbol and block.

    The inputs are the symbol's baseline level (a trailing median) and recent blocks' deviations
    from it. Deviations are clipped to limit the effect of a bad tick on the forecast. A separate
    input captures stale feeds, which tend to remain stale.
    """
    level = F.col("current_level")
    levels = (
        returns.groupBy(
            "symbol", floor_minutes("minute_ts", BLOCK_MINUTES).alias("block_ts")
        )
        .agg(F.log(LEVEL_FLOOR + F.avg(F.abs("ret_1m"))).alias("current_level"))
        .where(is_finite(level))
    )

    def add_inputs_and_target(df: DataFrame, window: WindowSpec) -> DataFrame:
        baseline = _trailing_median(level, window, 48)
        inputs = [
            baseline,
            _clip(level - baseline, 1.0),
            _clip(_trailing_median(level, window, 3) - baseline, 1.0),
            F.least(level - baseline + 1, F.lit(0.0)),
        ]
        next_ts = F.lead("block_ts").over(window)
        is_adjacent = next_ts == F.col("block_ts") + minutes(BLOCK_MINUTES)
        return df.withColumns(
            {
                "inputs": F.array(*inputs),
                "next_ts": F.when(is_adjacent, next_ts),
                "next_level": F.when(is_adjacent, F.lead(level).over(window)),
            }
        )

    series = Series.by_calendar(materialized(levels), ["symbol"], "block_ts", days=365)
    return materialized(series.with_windows(add_inputs_and_target, 48, 1).frame())


def fit_volatility_model(examples: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression of the next level, pooled over symbols and shrunk towards the mean.

    The shrinkage factor is calibrated on the last day, using a model trained on the earlier days.
    It is the slope of actual on predicted deviations from the mean, clipped to [0, 1], where 1
    means no shrinkage.
    """
    train_df, holdout_df = split_train_test(examples, "block_ts")
    shrinkage_factor = 1.0
    if (mean := train_df.agg(F.avg("current_level")).first()[0]) is not None:
        predictions = predict_volatility(
            _fit_levels(train_df, shrinkage_factor), holdout_df
        )
        predicted = F.col("predicted_level") - mean
        actual = F.col("next_level") - mean
        slope = predictions.agg(
            F.try_divide(F.sum(predicted * actual), F.sum(predicted**2))
        ).first()[0]
        shrinkage_factor = (
            shrinkage_factor if slope is None else min(max(slope, 0.0), 1.0)
        )
    return _fit_levels(examples, shrinkage_factor)


def predict_volatility(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Return the ``predicted_level`` for the block after each example."""
    predicted = F.col("prediction").alias("predicted_level")
    scored = model.transform(_with_features(examples))
    return scored.select("symbol", "block_ts", "current_level", "next_level", predicted)


def _fit_levels(examples: DataFrame, shrinkage_factor: float) -> LinearRegressionModel:
    """Fit on labels shrunk towards the mean. The model is linear, so forecasts shrink equally."""
    mean = examples.agg(F.avg("current_level")).first()[0] or math.log(LEVEL_FLOOR)
    shrunk_label = mean + shrinkage_factor * (F.col("next_level") - mean)
    train_df = _build_training_set(
        examples, shrunk_label, [([mean, 0.0, 0.0, 0.0], mean)]
    )
    return LinearRegression(solver="normal", regParam=0.01).fit(train_df)


def _clip(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def _trailing_median(value: Column, window: WindowSpec, length: int) -> Column:
    ordered = F.sort_array(
        F.collect_list(value).over(window.rowsBetween(1 - length, 0))
    )
    lower, upper = (
        F.get(ordered, F.shiftright(F.size(ordered) - offset, 1)) for offset in (1, 0)
    )
    return (lower + upper) / 2


def _trailing_mean(value: Column, window: WindowSpec, length: int) -> Column:
    return F.avg(value).over(window.rowsBetween(1 - length, 0))


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("inputs")))


def _build_training_set(
    examples: DataFrame,
    label: Column,
    pseudo_examples: Sequence[tuple[list[float], float]],
) -> DataFrame:
    """Build labelled rows and append the (inputs, label) ``pseudo_examples`` for smoothing.

    This gives unseen labels a non-zero probability and lets the model fit on a very short history.
    """
    smoothing_df = create_local_df(
        examples.sparkSession, pseudo_examples, "inputs array<double>, label double"
    )
    return _with_features(
        examples.select("inputs", label.alias("label")).unionByName(smoothing_df)
    )
