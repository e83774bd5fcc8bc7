from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.llm.corpus import read_table
from marketvane.llm.plans import shard_manifest
from marketvane.llm.sharding import assign_shards, write_shards
from tests.llm.texts import assert_rows_preserved, collect_in_doc_order
from tests.rows import values

SOURCE_COUNTS = {"hot": 2003, "warm": 700, "cold": 50, None: 160}


@pytest.fixture
def docs(spark):
    return create_local_df(
        spark,
        enumerate(Counter(SOURCE_COUNTS).elements()),
        "doc_id long, source string",
    )


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (s, slot) for s in range(num_shards) for slot in range(sizes[s])
    ]
    assert (
        max(sizes[s] for s in range(num_shards))
        - min(sizes[s] for s in range(num_shards))
        <= 1
    )


def test_shards_and_slot_ranges_preserve_source_proportions(docs):
    result_pdf = assign_shards(docs, 7).orderBy("shard", "slot").toPandas()
    assert_shards_balanced_and_contiguous(
        list(zip(result_pdf.shard, result_pdf.slot, strict=True)), 7
    )
    for _, shard_pdf in result_pdf.groupby("shard"):
        for slice_pdf in (shard_pdf, shard_pdf[100:200]):
            counts = Counter(slice_pdf.source)
            for source, total in SOURCE_COUNTS.items():
                assert (
                    abs(counts[source] - total * len(slice_pdf) / len(result_pdf)) < 2
                )


def test_order_depends_on_seed_not_partitioning(docs, strained):
    assignments = collect_in_doc_order(assign_shards(docs), "shard", "slot")
    repartitioned_df = strained.createDataFrame(docs.toArrow()).repartition(5)
    assert (
        collect_in_doc_order(assign_shards(repartitioned_df), "shard", "slot")
        == assignments
    )
    assert (
        collect_in_doc_order(assign_shards(docs, seed=1), "shard", "slot")
        != assignments
    )
    assert assignments[:100] != sorted(assignments[:100])


def test_duplicate_and_null_keys_are_shuffled_evenly(spark, strained):
    key_cases = [(None, "no key"), (-1, "one key"), (-2, "copy")]
    rows = [
        (key, kind, 0 if kind == "copy" else n)
        for key, kind in key_cases
        for n in range(400)
    ]
    rows += [(n, "own key", n) for n in range(400)]
    results = []
    for session, num_partitions in ((spark, 1), (strained, 5)):
        docs_df = create_local_df(
            session, rows, "doc_id long, kind string, n int"
        ).repartition(num_partitions)
        result_df = assign_shards(docs_df.withColumn("source", F.lit("web")), 4)
        results.append(sorted(values(result_df, "shard", "slot", "kind", "n")))
    assert results[0] == results[1]
    assert_shards_balanced_and_contiguous([row[:2] for row in results[0]], 4)
    counts = Counter((shard, kind) for shard, _, kind, _ in results[0])
    assert len(counts) == 16 and min(counts.values()) > 70


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [(n, "big" if n % 2 else str(n)) for n in range(2000)]
    result_df = assign_shards(
        create_local_df(spark, rows, "doc_id long, source string"), 4
    )
    assert (
        min(Counter(values(result_df.where("source != 'big'"), "shard")).values()) > 200
    )


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(971))


def test_manifest_lists_every_document_with_size(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    rows = shard_manifest(spark, corpus_dir).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count()
    assert all(row.size == len(row.text.encode()) + 1 for row in rows)
    assert_shards_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 16)


def test_handles_edge_case_rows(odd_docs):
    result_df = assign_shards(odd_docs.withColumn("shard", F.lit("replaced")))
    assert_rows_preserved(odd_docs, result_df)
    assert_shards_balanced_and_contiguous(values(result_df, "shard", "slot"), 16)
