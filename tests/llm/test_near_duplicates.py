import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketvane.frames import create_local_df
from marketvane.llm import near_duplicates, order_minhash
from marketvane.llm.near_duplicates import near_duplicate_classes
from marketvane.llm.order_minhash import (
    SimilarityConfig,
    has_common_subsequence,
    compute_order_sketch,
    compute_shingle_sequences,
)
from tests.llm.texts import (
    LONG_TEXT,
    assert_rows_preserved,
    make_docs_df,
    collect_in_doc_order,
    generate_text,
)
from tests.rows import values


def lcs_length(first, second) -> int:
    prev_row = [0] * (len(second) + 1)
    for left in first:
        row = [0]
        for j, right in enumerate(second):
            row.append(
                prev_row[j] + 1 if left == right else max(prev_row[j + 1], row[-1])
            )
        prev_row = row
    return prev_row[-1]


def cluster_by_brute_force(texts: list[str]) -> list[int]:
    word_lists = [text.split() for text in texts]
    shingles = [
        [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]
        for words in word_lists
    ]
    class_ids = list(range(len(texts)))
    for (i, first), (j, second) in combinations(enumerate(shingles), 2):
        min_id, max_id = sorted((class_ids[i], class_ids[j]))
        if min_id != max_id and not set(first).isdisjoint(second):
            common_length = lcs_length(first, second)
            if 5 * common_length >= 4 * (len(first) + len(second) - common_length):
                class_ids = [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
    return class_ids


def edited(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{rng.randrange(3)}"][
            : rng.randint(0, 2)
        ]
    return " ".join(words)


def signature_similarity(first: str, second: str) -> float:
    sequences = compute_shingle_sequences([first, second], 5)
    first_sketch, second_sketch = (
        compute_order_sketch(seq, SimilarityConfig(sketches=2000)) for seq in sequences
    )
    return (first_sketch == second_sketch).mean()


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=30)] * 2)
def test_banded_alignment_matches_full_lcs(first, second):
    expected_length = lcs_length(first, second)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "_STRIPE", 4)
        patch.setattr(order_minhash, "_NARROW_BAND", 1)
        assert has_common_subsequence(
            np.array(first), np.array(second), expected_length
        )
        assert not has_common_subsequence(
            np.array(first), np.array(second), expected_length + 1
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    head = generate_text(1, 500)
    tail = generate_text(2, 500)
    assert signature_similarity(f"{head} {tail}", f"{head.upper()}, {tail}") == 1
    assert signature_similarity(f"{head} {tail}", f"{tail} {head}") == pytest.approx(
        0.5, abs=0.05
    )
    assert signature_similarity(head, f"{head} {head}") == pytest.approx(0.25, abs=0.05)
    assert signature_similarity(head, tail) == 0


def test_rejects_too_few_sketches_for_threshold():
    with pytest.raises(ValueError, match="more sketches"):
        assert SimilarityConfig(threshold=0.5).agreements


@pytest.mark.parametrize("block_texts", [6, 500])
def test_classes_match_brute_force_clustering(strained, block_texts):
    base_text = generate_text(3, 70)
    shared_prefix = generate_text(4, 45)
    edit_chain = [generate_text(5, 80)]
    for step in range(25):
        edit_chain.append(edited(edit_chain[-1], 1, step))
    repeated_text = " ".join([generate_text(6, 9)] * 9)
    texts = [
        *(edited(base_text, seed % 4, seed) for seed in range(60)),
        *edit_chain,
        *(
            f"{shared_prefix} {generate_text(100 + seed, 2 + seed)}"
            for seed in range(25)
        ),
        *(generate_text(200 + seed, 40) for seed in range(10)),
        repeated_text,
        f"changed {repeated_text}",
        f"{generate_text(7, 60)} {generate_text(8, 60)}",
        f"{generate_text(8, 60)} {generate_text(7, 60)}",
    ]
    random.Random(0).shuffle(texts)
    expected = cluster_by_brute_force(texts)
    result_df = near_duplicate_classes(
        make_docs_df(strained, texts), block_texts=block_texts
    )
    assert collect_in_doc_order(result_df, "class_id") == expected
    assert 30 < len(set(expected)) < 80


def test_large_cluster_and_templated_pages_skip_tiled_comparison(spark, monkeypatch):
    member_counts = []
    original_search = near_duplicates._remaining_meetings

    def search_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_search(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_remaining_meetings", search_spy)
    variants = [edited(generate_text(1, 150), 1, seed) for seed in range(300)]
    pages = [
        f"{generate_text(2, 105)} {generate_text(100 + seed, 45)}"
        for seed in range(300)
    ]
    result_df = near_duplicate_classes(
        make_docs_df(spark, [*variants, *pages]), block_texts=20
    )
    assert collect_in_doc_order(result_df, "class_id") == [*[0] * 300, *range(300, 600)]
    assert member_counts == [0]


def test_compares_long_texts_without_truncation(spark):
    half_replaced = f"{LONG_TEXT[: len(LONG_TEXT) // 2]} {generate_text(9, 100_000)}"
    docs_df = make_docs_df(spark, [LONG_TEXT, edited(LONG_TEXT, 500, 0), half_replaced])
    assert collect_in_doc_order(near_duplicate_classes(docs_df), "class_id") == [
        0,
        0,
        2,
    ]


def test_handles_edge_case_rows(odd_docs):
    result_df = near_duplicate_classes(odd_docs)
    assert_rows_preserved(odd_docs, result_df)
    results = values(result_df, "doc_id", "class_id", "is_duplicate")
    assert all(
        class_id == {2: 1, 8: 7}.get(doc_id, doc_id) for doc_id, class_id, _ in results
    )
    duplicate_ids = sorted(
        doc_id for doc_id, _, is_duplicate in results if is_duplicate
    )
    assert duplicate_ids == ([2, 7, 8] if results else [])


def test_keeps_one_row_for_skewed_doc_id(strained):
    rows = [
        *[(1, generate_text(1, 20))] * 300,
        (2, generate_text(2, 20)),
        *[(None, generate_text(3, 20))] * 100,
    ]
    result_df = near_duplicate_classes(
        create_local_df(strained, rows, "doc_id long, text string")
    )
    expected = {(1, False): 1, (1, True): 299, (2, False): 1, (None, False): 100}
    assert Counter(values(result_df, "class_id", "is_duplicate")) == expected


def test_keeps_one_row_for_doc_id_with_conflicting_texts(spark):
    docs_df = create_local_df(
        spark,
        [(1, generate_text(1, 9)), (1, generate_text(2, 9))],
        "doc_id int, text string",
    )
    assert sorted(values(near_duplicate_classes(docs_df), "is_duplicate")) == [
        False,
        True,
    ]
