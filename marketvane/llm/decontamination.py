"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Items and documents are split into hashed token windows (n-grams), both verbatim and as templates,
and joined on the hash. Windows that match at the same offset form one occurrence of an item. An
occurrence counts only if its slots are consistent: equal values in the item are equal in the
document, and distinct names remain distinct. A slot-only window matches any list of names or
numbers, so it is compared only at offsets where another window has already matched the item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketvane.llm.batches import with_memory_release, iter_text_slices
from marketvane.llm.columns import bind_once, sanitize_text
from marketvane.llm.templates import (
    LITERAL,
    NAME,
    PRONOUN,
    Tokens,
    tokenize_verbatim_and_template,
)
from marketvane.models.kernels import register_pickle_by_value
from marketvane.operators.lookup import lookup
from marketvane.scratch import materialized

register_pickle_by_value(__name__)

_WINDOWS = (
    "owner binary, is_template boolean, window long, token int, first_word int, last_word int,"
    " words int, kinds array<byte>, values array<long>"
)
_KEY = ["window", "is_template"]
_PAIR = ["owner", "item", "item_id", "item_words"]
_BITS_PER_WINDOW = 1024
_MAX_FILTER_BITS = 1 << 26

# A window that occurs more often than this across the benchmark items is treated as boilerplate.
_STOCK_USES = 32

# Takes a tokenization and its is_template flag; yields (width, starts, hashes) per window width.
_WindowSelector = Callable[[Tokens, bool], Iterator[tuple[int, np.ndarray, np.ndarray]]]


class OverlapConfig(NamedTuple):
    """Overlap thresholds for flagging a document as contaminated by a benchmark item.

    The document must match ``verbatim_words`` words of the item verbatim, or a ``coverage``
    fraction of its words in either tokenization (verbatim or template). Slots count towards
    coverage, but one occurrence must also contain half a ``window`` of literal words or span the
    whole item. A tokenization shorter than ``window`` must match in full. One with fewer than
    ``shortest_item`` tokens, or with only slots, would match in any corpus and is skipped.
    """

    window: int = 8
    verbatim_words: int = 13
    coverage: float = 0.7
    shortest_item: int = 4


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and details of the best-matching item: its ``item_id``, the
    ``coverage`` of its words and whether it was ``reparameterised``.

    Clean documents get false, null, 0 and false, as do null and empty texts, and all documents if
    the benchmark is empty. Ties go to the highest ``item_id``. Results depend on the text, so null
    or duplicate IDs in either table have no effect. Duplicate rows are preserved.
    """
    items = benchmark.groupBy(sanitize_text("text").alias("text")).agg(
        F.max("item_id").alias("id")
    )
    items = items.withColumn("owner", F.unhex(F.md5("text")))
    item_windows = materialized(_extract_item_windows(items, overlap))
    doc_key = F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64("text")))).alias(
        "owner"
    )
    doc_windows = _extract_windows(
        docs.select(doc_key, "text"),
        _make_bitmap_selector(*_build_window_filter(item_windows)),
    )
    findings = materialized(
        _findings(_match_all_windows(doc_windows, item_windows), overlap)
    )

    row = F.col("row").withField("contaminated", F.col("coverage").isNotNull())
    row = row.withField("item_id", F.col("item_id"))
    row = row.withField("coverage", F.coalesce("coverage", F.lit(0.0)))
    row = row.withField(
        "reparameterised", F.coalesce(~F.col("is_unchanged"), F.lit(False))
    )
    joined = docs.select(F.struct("*").alias("row"), doc_key).join(
        lookup(findings), "owner", "left"
    )
    return joined.select(row.alias("row")).select("row.*")


def _extract_windows(texts: DataFrame, selector: _WindowSelector) -> DataFrame:
    """Extract the selected windows of each ``owner``'s text, with their positions and tokens."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in iter_text_slices(batch["text"])
        ):
            tokenizations = tokenize_verbatim_and_template(chunk["text"].to_pylist())
            for is_template, tokens in zip((False, True), tokenizations, strict=True):
                for selection in selector(tokens, is_template):
                    yield _build_window_batch(
                        chunk["owner"], tokens, is_template, *selection
                    )

    texts = texts.select("owner", sanitize_text("text").alias("text"))
    return texts.mapInArrow(with_memory_release(extract_partition), _WINDOWS)


def _build_window_batch(
    owner_keys: pa.Array,
    tokens: Tokens,
    is_template: bool,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    text_indices = tokens.owners(starts)
    first_token = tokens.offsets[text_indices]
    first_word = tokens.places[first_token]
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    offsets = width * np.arange(len(starts) + 1, dtype=np.int32)
    positions = {
        "token": starts - first_token,
        "first_word": tokens.places[starts] - first_word,
        "last_word": tokens.places[starts + width] - first_word - 1,
        "words": tokens.places[tokens.offsets[text_indices + 1]] - first_word,
    }
    return pa.record_batch(
        {
            "owner": owner_keys.take(text_indices),
            "is_template": pa.repeat(is_template, len(starts)),
            "window": hashes.view(np.int64),
            **{name: values.astype(np.int32) for name, values in positions.items()},
            "kinds": pa.ListArray.from_arrays(offsets, tokens.kinds[token_indices]),
            "values": pa.ListArray.from_arrays(
                offsets, tokens.values[token_indices].view(np.int64)
            ),
        }
    )


def _extract_item_windows(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Extract all item windows. A tokenization shorter than the window size forms one window."""

    def select_windows(
        tokens: Tokens, is_template: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for width in range(
            min(overlap.shortest_item, overlap.window), overlap.window + 1
        ):
            hashes = tokens.hashes(width)
            starts = np.arange(len(hashes))
            text_indices = tokens.owners(starts)
            is_valid = starts + width <= tokens.offsets[text_indices + 1]
            is_valid &= (
                np.minimum(np.diff(tokens.offsets)[text_indices], overlap.window)
                == width
            )
            yield width, starts[is_valid], hashes[is_valid]

    return (
        _extract_windows(items, select_windows)
        .join(items.drop("text"), "owner")
        .select(
            "window",
            "is_template",
            F.col("owner").alias("item"),
            F.col("id").alias("item_id"),
            *(
                F.col(name).alias(f"item_{name}")
                for name in (
                    "token",
                    "first_word",
                    "last_word",
                    "words",
                    "kinds",
                    "values",
                )
            ),
        )
    )


def _build_window_filter(item_windows: DataFrame) -> tuple[list[list[int]], np.ndarray]:
    """Return the window widths per tokenization and a size-bounded bitmap of the window hashes."""
    width_aggs = (
        F.sort_array(
            F.collect_set(
                F.when(F.col("is_template") == is_template, F.size("item_kinds"))
            )
        )
        for is_template in (False, True)
    )
    num_windows, *widths = item_windows.agg(F.count("*"), *width_aggs).first()
    num_blocks = (
        min(_MAX_FILTER_BITS, _BITS_PER_WINDOW << num_windows.bit_length()) // 64
    )
    block_masks = (
        item_windows.groupBy(F.shiftright("window", 6).bitwiseAND(num_blocks - 1))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(window & 63))")))
        .toArrow()
    )
    bitmap = np.zeros(num_blocks, np.int64)
    bitmap[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return widths, bitmap


def _make_bitmap_selector(
    widths: Sequence[Sequence[int]], bitmap: np.ndarray
) -> _WindowSelector:
    """Build a selector that uses the bitmap to drop most non-matching windows within each task."""

    def select_windows(
        tokens: Tokens, is_template: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for width in widths[is_template]:
            hashes = tokens.hashes(width)
            block_indices = (hashes.view(np.int64) >> 6) & (len(bitmap) - 1)
            starts = np.flatnonzero(
                bitmap.take(block_indices) >> (hashes.view(np.int64) & 63) & 1
            )
            starts = starts[starts + width <= tokens.offsets[tokens.owners(starts) + 1]]
            yield width, starts, hashes[starts]

    return select_windows


def _match_all_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Match windows that contain a literal word, then slot-only windows at the same offsets."""
    has_literal = F.array_contains("item_kinds", LITERAL)
    literal_windows = item_windows.where(has_literal)
    slot_windows = item_windows.where(~has_literal)
    if slot_windows.isEmpty():
        return _join_windows(doc_windows, literal_windows, slot_windows)
    doc_windows = materialized(doc_windows)
    matches = materialized(_join_windows(doc_windows, literal_windows, slot_windows))
    offset = (F.col("token") - F.col("item_token")).alias("offset")
    alignments = matches.where("is_template").select("owner", "item", offset).distinct()
    expected = alignments.join(lookup(slot_windows), "item")
    expected = expected.withColumn("token", F.col("item_token") + F.col("offset")).drop(
        "offset"
    )
    return matches.unionByName(expected.join(doc_windows, ["owner", "token", *_KEY]))


def _join_windows(
    doc_windows: DataFrame, item_windows: DataFrame, slot_windows: DataFrame
) -> DataFrame:
    """Join document windows to item windows, avoiding join fan-out on boilerplate hot keys.

    Items with the same boilerplate, such as an instruction before every question, are equivalent
    for a document that matches nothing else in them. One item represents each such group, and the
    others are joined only to documents that also match one of their rarer windows. The slot-only
    ``slot_windows`` generate no candidate pairs, so a representative must share those as well.
    """
    hot_keys = item_windows.groupBy(_KEY).count().where(F.col("count") > _STOCK_USES)
    if hot_keys.isEmpty():
        return doc_windows.join(lookup(item_windows), _KEY)
    hot_keys = materialized(hot_keys)
    doc_windows = materialized(doc_windows.distinct())
    boilerplate = materialized(item_windows.join(hot_keys, _KEY, "semi"))
    representatives = materialized(
        _select_representative_items(boilerplate.unionByName(slot_windows))
    )
    pruned = item_windows.join(hot_keys, _KEY, "anti").unionByName(
        boilerplate.join(representatives, "item", "semi")
    )
    matches = materialized(doc_windows.join(lookup(pruned), _KEY))
    pairs = (
        matches.select("owner", "item")
        .distinct()
        .join(lookup(representatives), "item", "anti")
    )
    return matches.unionByName(
        pairs.join(lookup(boilerplate), "item").join(doc_windows, ["owner", *_KEY])
    )


def _select_representative_items(boilerplate: DataFrame) -> DataFrame:
    """Group items by boilerplate layout and select the ``item`` with the highest coverage."""
    first_word = F.min("item_first_word").over(Window.partitionBy("item"))
    first_token = F.min("item_token").over(Window.partitionBy("item", "is_template"))
    word_offsets = (
        F.col(name) - first_word for name in ("item_first_word", "item_last_word")
    )
    position_hash = F.xxhash64(*_KEY, F.col("item_token") - first_token, *word_offsets)
    slots = F.filter("item_values", lambda _, i: F.get("item_kinds", i) != LITERAL)

    def get_equality_pattern(values: Column) -> Column:
        return F.transform(values, lambda value: F.array_position(values, value))

    layout_hash = F.xxhash64(
        "phrases.place", bind_once(F.flatten("phrases.slots"), get_equality_pattern)
    )
    return (
        boilerplate.withColumns({"place": position_hash, "slots": slots})
        .groupBy("item", "item_id", "item_words")
        .agg(F.sort_array(F.collect_list(F.struct("place", "slots"))).alias("phrases"))
        .withColumn("layout", layout_hash)
        .groupBy("layout")
        .agg(
            F.max_by("item", F.struct(-F.col("item_words"), "item_id", "item")).alias(
                "item"
            )
        )
        .select("item")
    )


def _find_occurrences(matches: DataFrame) -> DataFrame:
    """Return each ``offset`` at which a document matches an item's windows with consistent slots."""
    token_pairs = F.arrays_zip(
        F.col("item_kinds").alias("kind"),
        F.col("item_values").alias("original"),
        F.col("values").alias("found"),
    )
    slots = F.filter(token_pairs, lambda slot: ~slot["kind"].isin(LITERAL, PRONOUN))
    name_slots = F.filter("slots", lambda slot: slot["kind"] == NAME)
    is_consistent = _all_distinct(F.col("slots.original")) & _all_distinct(
        name_slots["found"]
    )
    literal_positions = F.transform(
        "item_kinds", lambda kind, i: F.when(kind == LITERAL, F.col("item_token") + i)
    )
    offset = (F.col("token") - F.col("item_token")).alias("offset")
    covered = F.sequence("item_first_word", "item_last_word").alias("covered")
    return (
        matches.groupBy(*_PAIR, "is_template", offset)
        .agg(
            F.collect_set(F.struct("token", covered)).alias("windows"),
            _collect_array_union(slots).alias("slots"),
            F.size(_collect_array_union(F.array_compact(literal_positions))).alias(
                "literals"
            ),
        )
        .where(is_consistent)
        .withColumn("length", F.size(F.array_distinct(F.flatten("windows.covered"))))
    )


def _findings(matches: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the item with the highest coverage for each contaminated document.

    A window matching several positions in a repetitive item counts only for its longest occurrence.
    """
    num_unchanged_slots = F.size(
        F.filter("slots", lambda slot: slot["original"] == slot["found"])
    )
    candidate = F.struct("length", "same_slots", "offset", "literals", "covered")
    is_full_match = F.col("length") == F.col("item_words")
    verbatim = F.when(~F.col("is_template"), F.col("covered"))
    num_covered_words = F.size(_collect_array_union(F.col("covered")))
    return (
        _find_occurrences(matches)
        .withColumn("same_slots", num_unchanged_slots)
        .select("*", F.inline("windows"))
        .groupBy(*_PAIR, "is_template", "token")
        .agg(F.max(candidate).alias("claim"))
        .select(*_PAIR, "is_template", "claim.*")
        .groupBy(*_PAIR)
        .agg(
            (num_covered_words / F.col("item_words")).alias("coverage"),
            F.max(F.when(~F.col("is_template"), F.col("length"))).alias("verbatim"),
            (F.size(_collect_array_union(verbatim)) == num_covered_words).alias(
                "is_unchanged"
            ),
            F.bool_or(is_full_match | (2 * F.col("literals") >= overlap.window)).alias(
                "is_telling"
            ),
        )
        .where("is_telling")
        .where(
            (F.col("coverage") >= overlap.coverage)
            | (F.col("verbatim") >= overlap.verbatim_words)
        )
        .groupBy("owner")
        .agg(F.max(F.struct("coverage", "is_unchanged", "item_id")).alias("best"))
        .select("owner", "best.*")
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)
