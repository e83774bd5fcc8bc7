"""Quote serialization as UTF-8 JSON objects with ts, minute_ts, symbol, price and provider.

All transforms are row-wise and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.frames import with_pushdown_barrier
from marketvane.functions.json_fields import JsonObject
from marketvane.functions.numbers import parse_finite
from marketvane.functions.times import format_iso, parse_iso
from marketvane.operators.quotes import QUOTE_COLUMNS

_FIELDS = (*QUOTE_COLUMNS, "provider")

# Fast path: nearly every message has exactly these fields, in this order and without escapes.
# Splitting such a message on double quotes takes a third of the time of parsing it as JSON.
_JSON_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"
_FAST_PATH_PATTERN = (
    rf'\A\{{"ts": ?{_JSON_STRING_PATTERN}, ?"minute_ts": ?{_JSON_STRING_PATTERN}, ?"symbol": ?{_JSON_STRING_PATTERN},'
    rf' ?"price": ?{_JSON_NUMBER_PATTERN}, ?"provider": ?{_JSON_STRING_PATTERN}\}}\z'
)


def encode_quotes(quotes: DataFrame, provider: str) -> DataFrame:
    """Add ``msg_key`` and ``msg_value``, keyed by symbol so brokers preserve per-symbol order."""
    payload = F.struct(
        format_iso("ts").alias("ts"),
        format_iso("minute_ts").alias("minute_ts"),
        "symbol",
        "price",
        F.lit(provider).alias("provider"),
    )
    return quotes.withColumns(
        {
            "msg_key": F.col("symbol").cast("binary"),
            "msg_value": F.to_json(payload).cast("binary"),
        }
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the quote fields, ``provider`` and, for invalid messages, a rejection ``reason``.

    The message key is ignored, and ``minute_ts`` is read from the payload rather than recomputed.
    """
    payload = JsonObject(source="_text", name="_sent")
    text_df = messages.withColumn(
        "_text", F.try_validate_utf8(F.col("msg_value").cast("string"))
    )
    fields = {
        "ts": parse_iso(payload.text("ts")),
        "minute_ts": parse_iso(payload.text("minute_ts")),
        "symbol": F.when(payload.is_string("symbol"), payload.text("symbol")),
        "price": parse_finite(payload.text("price")),
        "provider": payload.text("provider"),
    }
    reason = (
        F.when(payload.is_malformed(), "bad_json")
        .when(reduce(or_, map(payload.is_missing, QUOTE_COLUMNS)), "missing_key")
        .when(F.isnull("price"), "bad_price")
        .when(F.isnull("symbol"), "bad_symbol")
        .when(F.isnull("ts") | F.isnull("minute_ts"), "bad_timestamp")
    )
    decoded = _parse(text_df, payload).withColumns(fields).withColumn("reason", reason)
    return with_pushdown_barrier(decoded, [*fields, "reason"]).drop("_text", "_sent")


def decode_messages_for_caching(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping raw bytes only for invalid ones to reduce cache size."""
    is_invalid = F.col("reason").isNotNull()
    raw_columns = {
        name: F.when(is_invalid, F.col(name)) for name in ("msg_key", "msg_value")
    }
    return decode_messages(messages).withColumns(raw_columns)


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep decoded messages or parsed responses with no rejection reason."""
    return df.where(F.col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Keep decoded messages or parsed responses with a rejection reason."""
    return df.where(F.col("reason").isNotNull())


def _parse(text_df: DataFrame, payload: JsonObject) -> DataFrame:
    text = F.col(payload.source)
    parts = F.col("_parts")
    fast_path_fields = F.struct(
        parts[3].alias("ts"),
        parts[7].alias("minute_ts"),
        parts[11].alias("symbol"),
        F.btrim(parts[14], F.lit(":, ")).alias("price"),
        parts[17].alias("provider"),
    )
    split_df = text_df.withColumn(
        "_parts", F.when(text.rlike(_FAST_PATH_PATTERN), F.split(text, '"'))
    )
    return payload.parse(
        split_df, _FIELDS, known=F.when(parts.isNotNull(), fast_path_fields)
    ).drop("_parts")
