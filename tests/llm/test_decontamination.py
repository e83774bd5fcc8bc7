"""Tests for benchmark decontamination. All questions in this module are synthetic."""

import pytest

from marketvane.frames import create_local_df
from marketvane.llm import decontamination
from marketvane.llm.corpus import CORPUS_SCHEMAS, read_table
from marketvane.llm.decontamination import find_contamination
from marketvane.llm.plans import benchmark_contamination
from tests.llm.texts import (
    LONG_TEXT,
    assert_rows_preserved,
    make_docs_df,
    collect_in_doc_order,
    generate_text,
)
from tests.rows import values

TEMPLATE = (
    "{a} walks {n} {unit} to the market every day, while {b} walks {m} {unit} to the same place."
    " If {a2} keeps to {his} {n2} {unit} for a whole season, how much further has {b2} walked?"
)


def make_question(
    a="Tom", b="Sara", n="3", m="5", unit="miles", his="his", **overrides
) -> str:
    repeated_slots = {"a2": a, "b2": b, "n2": n} | overrides
    return TEMPLATE.format(a=a, b=b, n=n, m=m, unit=unit, his=his, **repeated_slots)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, CORPUS_SCHEMAS["benchmark"])


@pytest.mark.parametrize("kind", ["spark", "strained"])
def test_detects_items_with_consistent_slot_substitutions(request, kind):
    session = request.getfixturevalue(kind)
    substitutions = {
        "a": "Mary Ann",
        "b": "Omar",
        "n": "1,200.5",
        "m": "twenty five",
        "unit": "km",
    }
    cases = [
        (make_question(), (True, False)),
        (make_question().upper().replace(" ", "\n"), (True, False)),
        (make_question(**substitutions, his="her"), (True, True)),
        (make_question(**substitutions | {"n": "7", "m": "7"}), (True, True)),
        (make_question(**substitutions, a2="Omar", b2="Mary Ann"), (False, False)),
        (make_question(**substitutions, n2="9"), (False, False)),
        (make_question(**substitutions | {"a": "Omar"}), (False, False)),
        (" ".join(make_question().split()[:13]), (True, False)),
        (" ".join(make_question().split()[:10]), (False, False)),
        ("Ann Bob 1 2 3 miles " * 20, (False, False)),
    ]
    docs = make_docs_df(
        session,
        [f"{generate_text(1, 50)}. {text} {generate_text(2, 50)}" for text, _ in cases],
    )
    result_df = find_contamination(
        docs,
        make_benchmark_df(session, [(5, make_question()), (6, generate_text(3, 40))]),
    )
    results = collect_in_doc_order(
        result_df, "contaminated", "reparameterised", "item_id", "coverage"
    )
    assert [result[:2] for result in results] == [expected for _, expected in cases]
    assert [result[2:] for result in results[:5]] == [(5, 1.0)] * 4 + [(None, 0.0)]


@pytest.mark.parametrize("kind", ["spark", "strained"])
def test_detects_short_and_slot_heavy_items_with_substitutions(request, kind):
    session = request.getfixturevalue(kind)
    apples_template = "{} has {} apples. {} gives him {} apples. He eats {} apples."
    apples_template += " How many apples does {} have?"
    fruit_template = "{} has 3 figs. {} has 5 pears. {} has 2 plums. {} has 7 limes."
    original_numbers, substituted_numbers = (
        ", ".join(map(str, range(start, start + 20))) for start in (10, 50)
    )
    items = [
        apples_template.format("Tom", 3, "Sara", 5, 2, "Tom"),
        "What is 12 times 7?",
        f"{fruit_template.format('Tom', 'Sara', 'Ann', 'Joe')} Eve has 9 nuts.",
        f"now sort {original_numbers}",
        "Tom, Sara, Ann, Joe",
        "The Quick Brown Fox Jumps",
    ]
    cases = [
        (apples_template.format("Bob", 4, "Mia", 6, 1, "Bob"), (0, 1.0, True)),
        (apples_template.format("Bob", 4, "Mia", 6, 1, "Mia"), None),
        ("What is 31 times 9?", (1, 1.0, True)),
        ("What is 31 minus 9?", None),
        (
            f"{fruit_template.format('Bob', 'Mia', 'Kim', 'Lee')} Max has 8 nuts.",
            (2, 1.0, True),
        ),
        (fruit_template.format("Bob", "Mia", "Kim", "Lee"), (2, 0.8, True)),
        (f"now sort {substituted_numbers}", (3, 1.0, True)),
        (substituted_numbers, None),
        ("Tom, Sara, Ann, Joe", (4, 1.0, False)),
        ("Bob, Mia, Kim, Lee", None),
        ("down the Nile", None),
    ]
    docs = make_docs_df(
        session,
        [
            f"{generate_text(1, 50)}. {text} and {generate_text(2, 50)}"
            for text, _ in cases
        ],
    )
    result_df = find_contamination(
        docs, make_benchmark_df(session, list(enumerate(items)))
    )
    expected = [finding or (None, 0.0, False) for _, finding in cases]
    assert (
        collect_in_doc_order(result_df, "item_id", "coverage", "reparameterised")
        == expected
    )


def test_distinguishes_items_that_differ_only_in_slot_heavy_spans(spark):
    template = "{} has {} figs. {} {} him {} figs. He eats 2 figs. How many figs are there in the end?"
    verbs = [generate_text(seed, 3).replace(" ", "") for seed in range(40)]
    word_problems = [template.format("Tom", 3, "Sara", verb, 5) for verb in verbs]
    sort_problems = [
        f"now sort {', '.join(map(str, range(length)))}" for length in range(10, 50)
    ]
    texts = [
        template.format("Bob", 4, "Mia", verbs[7], 6),
        f"now sort {', '.join(map(str, range(100, 115)))}",
    ]
    benchmark_df = make_benchmark_df(
        spark, list(enumerate([*word_problems, *sort_problems]))
    )
    result_df = find_contamination(make_docs_df(spark, texts), benchmark_df)
    assert collect_in_doc_order(result_df, "item_id", "coverage") == [
        (7, 1.0),
        (45, 1.0),
    ]


def test_short_items_require_full_match_and_windows_do_not_span_documents(spark):
    words = generate_text(4, 14).split()
    items = [(1, "what is the boiling point"), (2, "the"), (3, " ".join(words))]
    halves = " ".join(words[:7]), " ".join(words[7:])
    texts = ["So, what is the boiling point?", "what is the boiling", *halves]
    result_df = find_contamination(
        make_docs_df(spark, texts).coalesce(1), make_benchmark_df(spark, items)
    )
    assert collect_in_doc_order(result_df, "item_id") == [1, None, None, None]


def test_boilerplate_pruning_reduces_candidate_pairs_without_changing_results(
    spark, monkeypatch
):
    instruction = "Read the text below with care and then choose the one answer that fits it best:"
    items = [
        (n, f"{instruction} {n} {generate_text(n, 20 + n % 7)}") for n in range(150)
    ]
    texts = [
        *(f"{instruction} 999 {generate_text(500 + n, 30)}" for n in range(20)),
        *(text for _, text in items[:8]),
        items[9][1].replace(" 9 ", " 12345 "),
        items[10][1].removeprefix(instruction),
        " ".join(instruction.split()[:10]),
    ]
    pair_counts = []
    original_findings = decontamination._findings

    def spy_on_findings(matches, overlap):
        pair_counts.append(matches.select("owner", "item").distinct().count())
        return original_findings(matches, overlap)

    def collect_results():
        result_df = find_contamination(
            make_docs_df(spark, texts), make_benchmark_df(spark, items)
        )
        return collect_in_doc_order(result_df, "item_id", "coverage", "reparameterised")

    monkeypatch.setattr(decontamination, "_findings", spy_on_findings)
    pruned_results = collect_results()
    monkeypatch.setattr(decontamination, "_STOCK_USES", len(items))
    assert pruned_results == collect_results()
    assert [item_id for item_id, _, _ in pruned_results[20:]] == [
        *range(8),
        9,
        10,
        None,
    ]
    assert pair_counts[0] < 10 * len(texts) < 100 * len(texts) < pair_counts[1]


def test_sample_corpus_flags_match_substring_search(spark, corpus_dir):
    items = values(read_table(spark, corpus_dir, "benchmark"), "text")
    docs = read_table(spark, corpus_dir, "documents")
    result_df = benchmark_contamination(spark, corpus_dir).join(docs, "doc_id")
    results = values(result_df, "text", "contaminated")
    assert all(
        contaminated == any(item in text for item in items)
        for text, contaminated in results
    )
    assert len(results) == docs.count() and any(
        contaminated for _, contaminated in results
    )


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = LONG_TEXT[-200:]
    items = [
        (1, None),
        (2, ""),
        (3, suffix),
        (4, suffix),
        (4, generate_text(2, 30)),
        (None, generate_text(3, 30)),
    ]
    result_df = find_contamination(odd_docs, make_benchmark_df(spark, items))
    assert_rows_preserved(odd_docs, result_df)
    for doc_id, contaminated, item_id in values(
        result_df, "doc_id", "contaminated", "item_id"
    ):
        assert contaminated == (doc_id in (5, 7, 8, None))
        assert item_id == (4 if doc_id in (5, 7, 8) else None)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_docs_df(spark, [make_question()]), make_benchmark_df(spark, [])
    )
    assert collect_in_doc_order(result_df, "contaminated") == [False]
