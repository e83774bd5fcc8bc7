"""Parsing of price provider responses into quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.frames import with_pushdown_barrier
from marketvane.functions.json_fields import JsonObject
from marketvane.functions.numbers import parse_finite
from marketvane.functions.times import ISO_MICROS_FORMAT, floor_minutes
from marketvane.operators.lookup import lookup

# Candidate response body fields for each value, in priority order.
_PRICE_FIELDS = ("price", "close")
_TIME_FIELDS = ("datetime", "timestamp")
_MIN_HTTP_ERROR_STATUS = 400


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``price``, ``price_field``, ``provider_ts`` and, for a failed response, its ``reason``.

    A blank field falls back to the next candidate. The number 0 is blank; the string "0" is not.
    """
    body = JsonObject(source="body", name="_answer")

    def null_if_blank(name: str, value: Column) -> Column:
        return F.when(~body.is_blank(name), value)

    price_columns = {
        f"_{name}": null_if_blank(name, parse_finite(body.text(name)))
        for name in _PRICE_FIELDS
    }
    status = F.col("http_status")
    result_columns = {
        "price": F.coalesce(*price_columns),
        "price_field": F.coalesce(
            *(F.when(F.isnotnull(f"_{n}"), n) for n in _PRICE_FIELDS)
        ),
        "reason": F.when(
            status.isNull() | (status >= _MIN_HTTP_ERROR_STATUS), "http_error"
        )
        .when(body.is_malformed(), "bad_json")
        .when(~body.is_blank("code"), "provider_error")
        .when(F.coalesce(*price_columns).isNull(), "no_price"),
    }
    provider_ts = F.coalesce(
        *(null_if_blank(name, body.as_written(name)) for name in _TIME_FIELDS),
        F.date_format("fetched_at", ISO_MICROS_FORMAT),
    )
    parsed = body.parse(responses, ["code", *_PRICE_FIELDS, *_TIME_FIELDS])
    validated = with_pushdown_barrier(
        parsed.withColumns(price_columns).withColumns(result_columns),
        list(result_columns),
    )
    return validated.withColumn("provider_ts", provider_ts).drop(
        "_answer", *price_columns
    )


def match_instruments(parsed: DataFrame, universe: DataFrame) -> DataFrame:
    """Join valid responses to the universe on provider symbol, producing one quote per match.

    Quotes use the fetch time, not the provider's timestamp. A failed response keeps one row,
    as does a valid but unmatched response, which gets the reason ``unknown_symbol``.
    """
    symbol_mapping = universe.select(
        F.col("provider_symbol").alias("listed"), F.col("name").alias("symbol")
    )
    join_condition = (F.col("provider_symbol") == F.col("listed")) & F.col(
        "reason"
    ).isNull()
    unmatched_reason = F.when(F.col("listed").isNull(), "unknown_symbol")
    return (
        parsed.join(lookup(symbol_mapping), join_condition, "left")
        .withColumns(
            {
                "ts": F.col("fetched_at"),
                "minute_ts": floor_minutes("fetched_at"),
                "reason": F.coalesce("reason", unmatched_reason),
            }
        )
        .drop("listed")
    )
