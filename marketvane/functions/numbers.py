"""Numeric expressions that return null for undefined values, instead of NaN or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; null if the input is null.

    The predicate can be pushed down to Parquet readers.
    """
    value = F.col(value) if isinstance(value, str) else value
    return (value > -math.inf) & (value < math.inf)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def zero_if_missing(value: Column | str) -> Column:
    """Replace null or NaN with 0."""
    return F.coalesce(nan_to_null(value), F.lit(0.0))


def parse_finite(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def simple_return(price: Column | str, previous_price: Column | str) -> Column:
    """Compute ``price / previous_price - 1``; null if the previous price is null or zero."""
    return F.try_divide(price, previous_price) - 1
