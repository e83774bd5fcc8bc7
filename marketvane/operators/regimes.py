"""Reports on the regime time series.

Each function takes a regime table (``minute_ts``, ``score``, ``label``) and reads it more than
once, so pass a stored or checkpointed DataFrame.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketvane.functions.times import minutes
from marketvane.operators.scoring import LABELS, NEUTRAL, RISK_OFF, RISK_ON
from marketvane.operators.series import Series, RunningAggregate
from marketvane.scratch import checkpointed


def build_spans(regime: DataFrame) -> DataFrame:
    """Build a span from each non-neutral minute to the next scored minute, for chart shading."""
    spans = Series.by_calendar(regime).with_shifted(end_ts=("minute_ts", 1)).frame()
    non_neutral_spans = spans.where(
        (F.col("label") != NEUTRAL) & F.col("end_ts").isNotNull()
    )
    return non_neutral_spans.select(
        F.col("minute_ts").alias("start_ts"), "end_ts", "label"
    )


def with_previous_label(regime: DataFrame) -> Series:
    """Add the label of the previous scored minute, across any gap."""
    return Series.by_calendar(regime).with_shifted(previous_label=("label", -1))


def label_changes(regime: DataFrame) -> DataFrame:
    """Return minutes whose label differs from ``previous_label``, excluding the first minute."""
    return (
        with_previous_label(regime)
        .frame()
        .where(F.col("label") != F.col("previous_label"))
    )


def find_episodes(regime: DataFrame) -> DataFrame:
    """Group consecutive scored minutes with the same label into runs. Gaps do not end a run."""
    run_start = F.when(
        ~F.col("label").eqNullSafe(F.col("previous_label")), F.col("minute_ts")
    )
    label_series = with_previous_label(regime).settled(checkpointed)
    return (
        label_series.with_running(first_minute=RunningAggregate(F.max, run_start))
        .frame()
        .groupBy("first_minute")
        .agg(
            F.max("minute_ts").alias("last_minute"),
            F.first("label").alias("label"),
            F.count("*").alias("minute_count"),
            F.avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )


def count_transitions(regime: DataFrame) -> DataFrame:
    """Count label transitions exactly one minute apart. Returns nine rows, one per label pair."""
    previous_labels = regime.select(
        (F.col("minute_ts") + minutes(1)).alias("minute_ts"),
        F.col("label").alias("earlier"),
    )
    cells = []
    for source, target in product(LABELS, repeat=2):
        is_from_source = F.col("earlier") == source
        count = F.count_if(is_from_source & (F.col("label") == target))
        cells.append(
            F.struct(
                F.lit(source).alias("from_label"),
                F.lit(target).alias("to_label"),
                count.alias("transition_count"),
                F.try_divide(count, F.count_if(is_from_source)).alias("probability"),
            )
        )
    matrix = regime.join(previous_labels, "minute_ts").agg(
        F.array(*cells).alias("cells")
    )
    return matrix.select(F.inline("cells"))


def build_daily_summary(regime: DataFrame) -> DataFrame:
    """Summarize each day's minutes per regime, mean score, label changes and closing state."""
    previous_label = F.lag("label").over(
        Window.partitionBy("trade_date").orderBy("minute_ts")
    )
    return (
        regime.withColumn("trade_date", F.to_date("minute_ts"))
        .withColumn("changed", F.col("label") != previous_label)
        .groupBy("trade_date")
        .agg(
            *(
                F.count_if(F.col("label") == label).alias(f"{label.lower()}_minutes")
                for label in (RISK_ON, RISK_OFF, NEUTRAL)
            ),
            F.avg("score").alias("mean_score"),
            F.count_if("changed").alias("label_changes"),
            F.max_by("score", "minute_ts").alias("closing_score"),
            F.max_by("label", "minute_ts").alias("closing_label"),
        )
    )


def with_hysteresis_label(regime: DataFrame, exit_threshold: float = 0.1) -> DataFrame:
    """Add ``held_label``, which keeps a regime until the score is within ``exit_threshold`` of 0.

    The last non-neutral label is forward-filled over neutral minutes until one meets its exit
    condition. Only the latest non-neutral or exit minute matters, so running maxima suffice.
    """

    def track_latest(condition: Column) -> RunningAggregate:
        return RunningAggregate(
            F.max, F.when(condition, F.struct("minute_ts", "label"))
        )

    is_non_neutral = F.col("label") != NEUTRAL
    state = Series.by_calendar(regime).with_running(
        upper=track_latest(is_non_neutral | (F.col("score") <= exit_threshold)),
        lower=track_latest(is_non_neutral | (F.col("score") >= -exit_threshold)),
    )
    held_label = (
        F.when(F.col("upper.label") == RISK_ON, RISK_ON)
        .when(F.col("lower.label") == RISK_OFF, RISK_OFF)
        .otherwise(NEUTRAL)
    )
    return state.frame().select(*regime.columns, held_label.alias("held_label"))
