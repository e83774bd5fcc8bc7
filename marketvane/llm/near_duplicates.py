"""Near-duplicate detection using Order MinHash candidates verified by banded alignment.

A duplicate class is a connected component of the pairs that have enough matching sketches and
whose texts align. Buckets are never capped and candidate pairs are never materialized:

1. Deduplicate texts that have identical word sequences.
2. Assign each text a leader: the most central text it shares a bucket with. Split each leader's
   group into blocks, and align the texts of each block with each other and with the leader. This
   resolves a near-duplicate group of any size in linear time.
3. Some buckets still contain texts that have been neither linked nor compared. Prune those with
   too many unique shingles to match anything else, which resolves templated pages in linear time.
4. Search the remaining bucket entries in tiles. Group the texts that have a candidate in another
   block by block pair, and align them.

Only the last step can be quadratic, and only among texts that narrowly fail to match.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.llm.batches import SLICE_BYTES, map_texts, release_memory
from marketvane.llm.columns import sanitize_text
from marketvane.llm.order_minhash import (
    SimilarityConfig,
    cluster_near_duplicates,
    compute_order_sketch,
    compute_shingle_sequences,
)
from marketvane.llm.repeats import with_occurrence_numbers
from marketvane.models.components import connected_components
from marketvane.models.kernels import register_pickle_by_value
from marketvane.scratch import materialized

register_pickle_by_value(__name__)

# When sizing blocks, a text with more shingles than this counts as multiple texts.
_SHINGLES_PER_TEXT = 1000

_TILE_RESULT = "block long, other long, doc_ids array<long>"


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 500,
) -> DataFrame:
    """Add ``class_id`` (the minimum ``doc_id`` in the duplicate class) and ``is_duplicate``.

    Exactly one row per class is not flagged as a duplicate. Case and punctuation are ignored,
    except that a text without words only matches identical texts. Null text is treated as empty.
    Rows sharing a ``doc_id`` are one document: the row with the lowest text hash is used and the
    rest are flagged. Rows with a null ``doc_id`` get no class and are not flagged. ``block_texts``
    limits how much a task processes at once.
    """
    signatures = materialized(_compute_signatures(docs, similarity))
    unique_signatures = materialized(
        _get_min_row_per_key(signatures, "digest", "doc_id")
    )
    members = materialized(_find_candidates(unique_signatures, similarity))
    texts = docs.select(*_doc_key_columns(), sanitize_text("text").alias("text"))
    texts = texts.join(members, ["doc_id", "version"], "semi").drop("version")
    texts = materialized(texts.dropDuplicates(["doc_id"]))

    assignments = materialized(_assign_leader_blocks(members, block_texts))
    edges = materialized(
        _link_near_duplicates(_pair_blocks_with_leaders(assignments), texts, similarity)
    )
    labelled = materialized(_label_candidates(members, assignments, edges))
    linkable = materialized(_filter_linkable_texts(labelled, texts, similarity))
    remaining_groups = _remaining_meetings(linkable, similarity.agreements, block_texts)
    edges = edges.union(
        materialized(_link_near_duplicates(remaining_groups, texts, similarity))
    )

    roots = connected_components(edges, materialized).toDF("doc_id", "root")
    classes = unique_signatures.join(roots, "doc_id", "left")
    classes = materialized(
        classes.select("digest", F.coalesce("root", "doc_id").alias("class_id"))
    )
    return _with_duplicate_classes(docs, signatures.join(classes, "digest"))


def _doc_key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long"), F.xxhash64(sanitize_text("text")).alias(
        "version"
    )


def _get_min_row_per_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the minimum ``order_col`` per ``key``, using map-side aggregation."""
    return (
        rows.groupBy(key)
        .agg(F.min_by(F.struct("*"), order_col).alias("row"))
        .select("row.*")
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's word digest, shingle count and sketch."""

    def compute_batch_signatures(texts: list[str]) -> list[tuple]:
        sequences = compute_shingle_sequences(texts, similarity.shingle_words)
        return [
            (
                (
                    xxhash.xxh3_128_digest(shingles),
                    len(shingles),
                    compute_order_sketch(shingles, similarity),
                )
                if len(shingles)
                else (xxhash.xxh3_128_digest(text.encode(), seed=1), 0, [])
            )
            for text, shingles in zip(texts, sequences, strict=True)
        ]

    signature = map_texts(
        "text",
        lambda: compute_batch_signatures,
        "digest binary, length long, sketch array<long>",
    )
    signatures = docs.where(F.col("doc_id").isNotNull()).select(
        *_doc_key_columns(), signature.alias("signed")
    )
    return _get_min_row_per_key(
        signatures.select("doc_id", "version", "signed.*"), "doc_id", "version"
    )


def _find_candidates(
    unique_signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the texts that may have a near duplicate, with the LSH ``buckets`` to search.

    Uses prefix filtering: if two texts share k buckets, the smallest of those is not among the
    k - 1 largest of either text. Dropping the largest therefore loses no pairs, and empties the
    skewed buckets created by frequently quoted passages.
    """
    min_agreements = similarity.agreements
    entries = unique_signatures.select("doc_id", F.explode("sketch").alias("bucket"))
    shared_buckets = materialized(
        entries.groupBy("bucket").count().where(F.col("count") > 1)
    )
    return (
        entries.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"].alias(
                "buckets"
            ),
            F.sum("count").alias("centrality"),
        )
        .where(F.size("buckets") >= min_agreements)
        .withColumn(
            "buckets", F.slice("buckets", 1, F.size("buckets") - (min_agreements - 1))
        )
        .join(unique_signatures.drop("digest"), "doc_id")
    )


def _assign_leader_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Assign each candidate a ``leader`` and a ``block`` within that leader's group."""
    priority = F.struct("centrality", "doc_id").alias("standing")
    entries = members.select("doc_id", priority, F.explode("buckets").alias("bucket"))
    bucket_leaders = materialized(
        entries.groupBy("bucket").agg(F.max("standing").alias("standing"))
    )
    weight = F.greatest(F.lit(1), F.ceil(F.col("length") / _SHINGLES_PER_TEXT))
    assignments = materialized(
        members.select(
            "doc_id", weight.alias("weight"), F.explode("buckets").alias("bucket")
        )
        .join(bucket_leaders, "bucket")
        .groupBy("doc_id", "weight")
        .agg(F.max("standing")["doc_id"].alias("leader"))
    )
    block_counts = assignments.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_texts).alias("blocks")
    )
    block = F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("block")
    return assignments.join(materialized(block_counts), "leader").select(
        "doc_id", "leader", block
    )


def _pair_blocks_with_leaders(assignments: DataFrame) -> DataFrame:
    """Build a comparison group from each block and its leader, labelling texts by their own id."""
    doc_and_leader_ids = F.explode(F.array("doc_id", "leader")).alias("doc_id")
    groups = assignments.select(
        F.col("block").alias("meeting"), "leader", doc_and_leader_ids
    ).distinct()
    return groups.withColumns(
        {"label": F.col("doc_id"), "leads": F.expr("doc_id = leader")}
    )


def _link_near_duplicates(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from near-duplicate labels to their root in each comparison group (``meeting``).

    The root is the leader's label if the cluster contains it, otherwise the minimum label.
    """

    def build_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by([("leads", "descending"), ("label", "ascending")])
        label_codes, labels = pd.factorize(group["label"].to_numpy())
        roots = cluster_near_duplicates(
            group["text"].to_pylist(), label_codes, similarity
        )
        if group.nbytes > SLICE_BYTES:
            release_memory()
        merged = np.flatnonzero(roots != np.arange(len(labels)))
        return pa.table({"doc_id": labels[merged], "label": labels[roots[merged]]})

    group_texts = groups.join(texts, "doc_id").select(
        "meeting", "leads", "label", "text"
    )
    return group_texts.groupBy("meeting").applyInArrow(
        build_edges, "doc_id long, label long"
    )


def _label_candidates(
    members: DataFrame, assignments: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add each candidate's block and a cluster ``label`` shared only by linked texts."""
    # 16 bits per sketch value are enough, since collisions cannot cause false negatives.
    truncated_sketch = F.transform(
        "sketch", lambda value: F.shiftright(value, 48).cast("short")
    )
    return (
        members.join(assignments, "doc_id")
        .join(edges, "doc_id", "left")
        .withColumns(
            {"label": F.coalesce("label", "doc_id"), "sketch": truncated_sketch}
        )
        .select("doc_id", "block", "label", "sketch", "buckets")
    )


def _get_unresolved_bucket_entries(members: DataFrame) -> DataFrame:
    """Return one row per text and ``bucket``, for buckets spanning multiple labels and blocks.

    ``usual`` is the label of a text sampled by hash, so it is probably the bucket's most frequent.
    """
    entries = members.select("*", F.explode("buckets").alias("bucket"))
    is_unresolved = (F.min("label") != F.max("label")) & (
        F.min("block") != F.max("block")
    )
    sampled_label = F.min_by("label", F.xxhash64("doc_id")).alias("usual")
    buckets = (
        entries.groupBy("bucket")
        .agg(sampled_label, is_unresolved.alias("is_open"))
        .where("is_open")
    )
    return entries.join(materialized(buckets), "bucket")


def _filter_linkable_texts(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep unresolved texts sharing at least the threshold fraction of shingles with other labels."""

    def compute_shingles(batch: list[str]) -> list[np.ndarray]:
        return [
            seq.view(np.int64)
            for seq in compute_shingle_sequences(batch, similarity.shingle_words)
        ]

    unresolved = (
        _get_unresolved_bucket_entries(members).select("doc_id", "label").distinct()
    )
    shingles = map_texts("text", lambda: compute_shingles, "array<long>").alias(
        "shingles"
    )
    shingled = materialized(
        unresolved.join(texts, "doc_id").select("doc_id", "label", shingles)
    )
    min_shared = F.floor(F.size("shingles") * similarity.threshold).alias("needed")
    occurrences = shingled.select("doc_id", "label", min_shared, "shingles")
    occurrences = occurrences.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    spans_labels = (F.min("label") != F.max("label")).alias("crosses")
    shared_shingles = materialized(
        occurrences.groupBy("shingle").agg(spans_labels).where("crosses")
    )
    counts = (
        occurrences.join(shared_shingles, "shingle").groupBy("doc_id", "needed").count()
    )
    return members.join(
        counts.where(F.col("count") >= F.col("needed")), "doc_id", "semi"
    )


def _remaining_meetings(members: DataFrame, needed: int, block_texts: int) -> DataFrame:
    """Build a comparison group per block pair from texts with an unlinked candidate across it.

    Texts with a bucket's ``usual`` label need no comparison with each other. The rest (outliers)
    are compared with all texts in the bucket. Both sets are split into partitions, and each tile
    pairs an outlier partition with any partition.
    """
    entries = _get_unresolved_bucket_entries(members)
    is_outlier = F.col("label") != F.col("usual")
    partition_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count_if(is_outlier) / block_texts).alias("stray_parts"),
        F.ceil(F.count_if(~is_outlier) / block_texts).alias("usual_parts"),
    )
    # Partition by block so that a tile spans few blocks, however many candidates it finds.
    block_hash = F.xxhash64("block", "bucket")
    outlier_parts = F.col("stray_parts")
    partition = F.when(is_outlier, F.pmod(block_hash, outlier_parts)).otherwise(
        outlier_parts + F.pmod(block_hash, "usual_parts")
    )
    num_tiles = outlier_parts + F.when(is_outlier, F.col("usual_parts")).otherwise(0)
    block_pairs = (
        entries.join(materialized(partition_counts), "bucket")
        .withColumn("part", partition)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn("tile", F.sort_array(F.array("part", "other")))
        .select("bucket", "tile", "part", "doc_id", "block", "label", "sketch")
        .groupBy("bucket", "tile")
        .applyInArrow(lambda tile: _search_tile(tile, needed), _TILE_RESULT)
        .groupBy("block", "other")
        .agg(F.array_distinct(F.flatten(F.collect_set("doc_ids"))).alias("doc_ids"))
    )
    group_id = F.xxhash64(F.sort_array(F.array("block", "other"))).alias("meeting")
    groups = block_pairs.select(group_id, F.explode("doc_ids").alias("doc_id"))
    return groups.join(
        members.select("doc_id", "label", F.lit(False).alias("leads")), "doc_id"
    )


def _search_tile(tile: pa.Table, needed: int) -> pa.Table:
    """For each block pair, list the texts in the first block with a candidate in the second."""
    parts, doc_ids, blocks, labels = (
        tile[c].to_numpy() for c in ("part", "doc_id", "block", "label")
    )
    sketches = pc.list_flatten(tile["sketch"]).to_numpy().reshape(len(doc_ids), -1)
    left = np.flatnonzero(parts == parts.min())
    right = np.flatnonzero(parts == parts.max())
    agreements = np.zeros((len(left), len(right)), np.int16)
    for values in sketches.T:
        agreements += values[left, None] == values[right]
    is_unresolved = (labels[left, None] != labels[right]) & (
        blocks[left, None] != blocks[right]
    )
    rows, columns = np.nonzero(is_unresolved & (agreements >= needed))

    block_ids, block_codes = np.unique(blocks, return_inverse=True)
    has_candidate = np.zeros((len(doc_ids), len(block_ids)), bool)
    has_candidate[left[rows], block_codes[right[columns]]] = has_candidate[
        right[columns], block_codes[left[rows]]
    ] = True
    doc_idx, block_idx = np.nonzero(has_candidate)
    candidates = pa.table(
        {
            "block": blocks[doc_idx],
            "other": block_ids[block_idx],
            "doc_id": doc_ids[doc_idx],
        }
    )
    grouped = candidates.group_by(["block", "other"], use_threads=False).aggregate(
        [("doc_id", "list")]
    )
    return grouped.rename_columns({"doc_id_list": "doc_ids"})


def _with_duplicate_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"), *_doc_key_columns())
    rows = with_occurrence_numbers(rows, "doc_id", "version")
    classified = rows.join(classes.select("doc_id", "class_id"), "doc_id", "left")
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("class_id")) | (
        F.col("repeat") > 1
    )
    row = F.col("row").withField("class_id", F.col("class_id"))
    return classified.select(
        row.withField("is_duplicate", is_duplicate).alias("row")
    ).select("row.*")
