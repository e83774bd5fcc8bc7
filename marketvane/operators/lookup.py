"""Size-based join strategy selection for lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.scratch import materialized

MAX_BROADCAST_BYTES = "spark.marketvane.lookup.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def lookup(rows: DataFrame) -> DataFrame:
    """Eagerly estimate a flat table's size and prepare it for a join with a much larger table.

    Instrument lists and per-symbol tables grow with the data, so none is assumed to be small. A
    table within the limit is broadcast. A larger one is materialized for a sort-merge join: with a
    plain scan on this side, adaptive query execution can split skewed keys on the other.
    """
    return prepare_join_side(rows, fits_broadcast(rows))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table of scalars and numeric arrays is small enough to broadcast."""
    max_bytes = rows.sparkSession.conf.get(
        MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    row_bytes = F.lit(_BYTES_PER_FIELD * (len(rows.columns) + 1)).cast("long")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += _BYTES_PER_FIELD * F.coalesce(F.array_size(name), F.lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= int(max_bytes)


def prepare_join_side(rows: DataFrame, can_broadcast: bool) -> DataFrame:
    """Prepare a table like ``lookup``, reusing an earlier size check, e.g. inside a loop."""
    return F.broadcast(rows) if can_broadcast else materialized(rows).hint("merge")
