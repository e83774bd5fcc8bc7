"""Row numbering for duplicate keys, optimized for tables where most keys are unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.operators.lookup import lookup
from marketvane.operators.series import Series, row_count
from marketvane.scratch import materialized


def with_occurrence_numbers(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Add ``repeat``, a 1-based row number per ``key_col``, ordered by the non-null ``order_col``.

    Tied rows must be interchangeable, and rows with a null key all get 1. Only rows with duplicate
    keys are sorted, and heavily skewed keys are split across multiple tasks.
    """
    first_occurrence = F.lit(1).cast("long")
    key_counts = df.where(F.col(key_col).isNotNull()).groupBy(key_col).count()
    duplicate_keys = key_counts.where(F.col("count") > 1).select(key_col)
    if duplicate_keys.isEmpty():
        return df.withColumn("repeat", first_occurrence)
    duplicate_keys = lookup(materialized(duplicate_keys))
    series = Series.balanced(
        df.join(duplicate_keys, key_col, "semi"), [key_col], [order_col]
    )
    numbered = materialized(series.with_running(repeat=row_count()).frame())
    return (
        df.join(duplicate_keys, key_col, "anti")
        .withColumn("repeat", first_occurrence)
        .unionByName(numbered)
    )
