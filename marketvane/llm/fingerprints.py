"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range.

Whether a shingle is sampled does not depend on the text that contains it. A sketch therefore grows
with its text, sketches can be merged by union, and the fraction of a short text's hashes found in a
long text's sketch estimates containment regardless of the size difference. Everything here uses
built-in column expressions.

See Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash" (2022).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.llm.columns import bind_once, sanitize_text, with_struct_fields
from marketvane.scratch import materialized

_HASH_BITS = 60

# Thai, Lao, kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3041-\u30fa\u3400-\u9fff"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"


def fingerprint_documents(
    docs: DataFrame,
    text_col: str = "text",
    shingle_size: int = 5,
    fraction: float = 0.125,
) -> DataFrame:
    """Add the ``sketch`` of each full text and its ``fingerprint`` (the hex-encoded sketch).

    If a text is too short to have a hash below the threshold, its fingerprint is ``=`` plus a hash
    of the full text, so it matches only exact duplicates. Null is treated as empty. Rows are
    sketched independently, without a shuffle, so duplicate rows are preserved.
    """
    return with_struct_fields(docs, fingerprint(text_col, shingle_size, fraction))


def estimate_containment(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate the fraction of each ``doc_id``'s shingles that occur anywhere in ``corpus``.

    Both DataFrames need a ``sketch`` built with the same fraction. The corpus sketches are merged
    into a table of distinct hashes, so the corpus can be any size. Rows with the same ID are
    aggregated together; an empty sketch gives null.
    """
    corpus_hashes = materialized(
        corpus.select(F.explode("sketch").alias("hash")).distinct()
    )
    doc_hashes = docs.select("doc_id", F.explode_outer("sketch").alias("own"))
    return (
        doc_hashes.join(corpus_hashes, F.col("own") == F.col("hash"), "left")
        .groupBy("doc_id")
        .agg(F.try_divide(F.count("hash"), F.count("own")).alias("containment"))
    )


def fingerprint(
    text_col: Column | str, shingle_size: int = 5, fraction: float = 0.125
) -> Column:
    """Return a struct of ``sketch`` and ``fingerprint``. See ``fingerprint_documents``."""
    fallback = F.concat(F.lit("="), _to_hex(_hash(sanitize_text(text_col))))

    def build_struct(hashes: Column) -> Column:
        hex_sketch = F.array_join(F.transform(hashes, _to_hex), "")
        encoded = F.when(F.size(hashes) > 0, hex_sketch).otherwise(fallback)
        return F.struct(hashes.alias("sketch"), F.lower(encoded).alias("fingerprint"))

    return bind_once(sketch(text_col, shingle_size, fraction), build_struct)


def sketch(
    text_col: Column | str, shingle_size: int = 5, fraction: float = 0.125
) -> Column:
    """Return the sorted, distinct shingle hashes in the lowest ``fraction`` of the hash range.

    Case and punctuation are ignored. A text with fewer than ``shingle_size`` words forms a single
    shingle, and a text with no words has none.
    """

    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - (shingle_size - 1), F.lit(1))
        )
        return F.transform(
            first_words, lambda _, i: _hash(F.slice(words, i + 1, shingle_size))
        )

    words = F.regexp_extract_all(
        F.lower(sanitize_text(text_col)), F.lit(_WORD_PATTERN), 0
    )
    hashes = bind_once(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
    return F.sort_array(F.array_distinct(downsample_sketch(hashes, fraction)))


def downsample_sketch(hashes: Column | str, fraction: float) -> Column:
    """Downsample a sketch to a smaller ``fraction`` without rereading the text."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    return F.filter(hashes, lambda value: value < int(fraction * 2**_HASH_BITS))


def merged(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two ``fingerprint`` structs; 1 only if they are equal."""
    total_size = F.size(left["sketch"]) + F.size(right["sketch"])
    num_shared = F.size(F.array_intersect(left["sketch"], right["sketch"]))
    jaccard = bind_once(
        num_shared, lambda count: count / F.greatest(total_size - count, F.lit(1))
    )
    return F.when(left["fingerprint"] == right["fingerprint"], 1.0).otherwise(jaccard)


def _hash(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - _HASH_BITS)


def _to_hex(value: Column) -> Column:
    return F.lpad(F.hex(value), _HASH_BITS // 4, "0")
