"""Strict access to the top-level fields of a JSON object.

Fields are extracted as strings, so a missing field is indistinguishable from a null one, and the
number 0 from the string "0". The JSON type is looked up only for the few rows where it matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches extracted text that could have come from a non-string JSON value.
_AMBIGUOUS_TYPE_PATTERN = r"\A([\[{]|(-?[\d.]+(E-?\d+)?|-?Infinity|true|false)\z)"
_FALSY_JSON_LITERALS = ("false", "0", "0.0", "-0.0", "[]", "{}")


@dataclass(frozen=True)
class JsonObject:
    """Accessor for the JSON object in the string column ``source``.

    Call ``parse`` first to add the struct column ``name``.
    """

    source: str
    name: str

    def parse(
        self, df: DataFrame, fields: Sequence[str], known: Column | None = None
    ) -> DataFrame:
        """Add a struct column of ``fields``, null unless the source is exactly one JSON object.

        Parsing is skipped for rows where ``known`` already provides the struct.
        """
        known = F.lit(None) if known is None else known
        # Spark's parser stops after the first value and ignores trailing content. Wrapping the
        # input in the array [text, checksum] verifies that the parser consumed all of it.
        checksum = F.xxhash64(self.source)
        wrapped = F.concat(
            F.lit("["), self.source, F.lit(","), checksum.cast("string"), F.lit("]")
        )
        is_fully_parsed = F.try_variant_get(self.name, "$[1]", "bigint") == checksum
        is_object = F.col(self.source).rlike(r"\A\s*\{")
        values = [
            F.try_variant_get(self.name, f"$[0].{key}", "string").alias(key)
            for key in fields
        ]
        parsed = F.when(is_fully_parsed & is_object, F.struct(*values))
        df = df.withColumn(self.name, F.when(known.isNull(), F.try_parse_json(wrapped)))
        return df.withColumn(self.name, F.coalesce(known, parsed))

    def is_malformed(self) -> Column:
        """Check whether the source is null or not exactly one well-formed JSON object."""
        return F.col(self.name).isNull()

    def text(self, field: str) -> Column:
        """Return a string field's value, or JSON text for other types; null if null or missing."""
        return F.col(f"{self.name}.{field}")

    def is_missing(self, field: str) -> Column:
        """Check whether a field is absent. An explicit null counts as present."""
        return self.text(field).isNull() & self._type(field).isNull()

    def is_string(self, field: str) -> Column:
        """Check whether a field is a JSON string."""
        return ~self.text(field).rlike(_AMBIGUOUS_TYPE_PATTERN) | (
            self._type(field) == "STRING"
        )

    def is_blank(self, field: str) -> Column:
        """Check whether a field is missing, null, false, numeric zero or empty."""
        text = self.text(field)
        is_empty = text.isNull() | (text == "")
        return is_empty | (
            text.isin(*_FALSY_JSON_LITERALS) & (self._type(field) != "STRING")
        )

    def as_written(self, field: str) -> Column:
        """Return a string's value or a number's raw literal (e.g. ``1.50e3``), otherwise null."""
        number_pattern = rf'([{{,]\s*"{field}"\s*:\s*)(-?\d[\d.eE+-]*)'
        quoted = F.try_parse_json(
            F.regexp_replace(self.source, number_pattern, '$1"$2"')
        )
        return F.when(self.is_string(field), self.text(field)).when(
            self._type(field).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
            F.try_variant_get(quoted, f"$.{field}", "string"),
        )

    def _type(self, field: str) -> Column:
        variant_sql = (
            f"try_variant_get(try_parse_json({self.source}), '$.{field}', 'variant')"
        )
        return F.expr(f"schema_of_variant({variant_sql})")
