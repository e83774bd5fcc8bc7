import pytest
from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.llm.fingerprints import (
    estimate_containment,
    containment,
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
    merged,
    downsample_sketch,
    sketch,
)
from tests.llm.texts import (
    assert_rows_preserved,
    make_docs_df,
    collect_in_doc_order,
    generate_text,
)
from tests.rows import values


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def evaluate_on_pair(spark, text_a, text_b, *columns):
    pair_df = create_local_df(spark, [(text_a, text_b)], "a string, b string")
    return tuple(pair_df.select(*columns).first())


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    text = generate_text(0, 4000)
    all_hashes, sampled_hashes, downsampled_hashes = evaluate_on_pair(
        spark,
        text,
        "",
        sketch("a", fraction=1),
        sketch("a"),
        downsample_sketch(sketch("a", 5, 1), 1 / 8),
    )
    assert len(all_hashes) == len(shingles(text))
    assert (
        sampled_hashes
        == downsampled_hashes
        == [value for value in all_hashes if value < 2**57]
    )
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.15)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    shared_text = generate_text(1, 600)
    unique_text = generate_text(2, 400)
    short_text = f"{shared_text} {unique_text}"
    long_text = f"{generate_text(3, 50_000)} {shared_text} {generate_text(4, 50_000)}"
    short_in_long, long_in_short, jaccard = evaluate_on_pair(
        spark,
        short_text,
        long_text,
        containment(sketch("a"), sketch("b")),
        containment(sketch("b"), sketch("a")),
        estimate_jaccard(fingerprint("a"), fingerprint("b")),
    )
    shared_count = len(shingles(short_text) & shingles(long_text))
    assert short_in_long == pytest.approx(
        shared_count / len(shingles(short_text)), abs=0.1
    )
    assert long_in_short == pytest.approx(
        shared_count / len(shingles(long_text)), abs=0.002
    )
    assert jaccard < 0.01


def test_merged_sketches_of_overlapping_halves_equal_full_sketch(spark):
    words = generate_text(5, 1000).split()
    halves = " ".join(words[:504]), " ".join(words[500:])
    merged_sketch, full_sketch = evaluate_on_pair(
        spark, *halves, merged(sketch("a"), sketch("b")), sketch(F.lit(" ".join(words)))
    )
    assert merged_sketch == full_sketch


def test_estimates_containment_across_multiple_reference_documents(spark):
    passages = [generate_text(seed, 800) for seed in range(10, 13)]
    reference_df = fingerprint_documents(
        make_docs_df(spark, [passages[0], passages[0], passages[1], None])
    )
    texts = [
        f"{passages[0]} {passages[1]}",
        f"{passages[1]} {passages[2]}",
        passages[2],
        "",
    ]
    result_df = estimate_containment(
        fingerprint_documents(make_docs_df(spark, texts)), reference_df
    )
    *scores, empty_text_score = collect_in_doc_order(result_df, "containment")
    assert scores == pytest.approx([1, 0.5, 0], abs=0.08) and empty_text_score is None


def test_texts_too_short_to_sample_are_similar_only_if_equal(spark):
    jaccard = estimate_jaccard(fingerprint("a"), fingerprint("b"))
    assert evaluate_on_pair(
        spark, None, "", jaccard, containment(sketch("a"), sketch("b"))
    ) == (1, None)
    assert evaluate_on_pair(spark, "!", "?", jaccard) == (0,)


def test_fingerprint_ignores_case_and_punctuation_but_not_appended_text(spark):
    text = generate_text(6, 3000)
    texts = [text, text.upper().replace(" ", ", "), f"{text} {generate_text(7, 80)}"]
    result_df = fingerprint_documents(make_docs_df(spark, texts))
    original, reformatted, extended = collect_in_doc_order(result_df, "fingerprint")
    assert original == reformatted != extended


def test_handles_edge_case_rows(odd_docs):
    result_df = fingerprint_documents(odd_docs.withColumn("sketch", F.lit(1)))
    assert_rows_preserved(odd_docs, result_df)
    text_fingerprints = {
        (text or "", fp) for text, fp in values(result_df, "text", "fingerprint")
    }
    assert (
        len(text_fingerprints)
        == len(dict(text_fingerprints))
        == len({fp for _, fp in text_fingerprints})
    )
