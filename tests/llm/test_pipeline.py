"""Tests for the corpus pipeline. The insults are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketvane.frames import create_local_df
from marketvane.llm.corpus import CORPUS_SCHEMAS
from tests.llm.texts import collect_in_doc_order, generate_text
from tests.rows import values

BENCHMARK_ITEM = generate_text(50, 30)
CLEAN_TEXTS = [generate_text(seed, 120) for seed in range(100, 112)]
REJECTED_TEXTS = [
    f"{generate_text(60, 20)} you idiot, you moron",
    "12345 !!!",
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} again",
    f"{generate_text(61, 80)} {BENCHMARK_ITEM}",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    doc_rows = [
        (n, text, "en", "web", len(text))
        for n, text in enumerate([*CLEAN_TEXTS, *REJECTED_TEXTS])
    ]
    for name, rows in {
        "documents": doc_rows,
        "benchmark": [(0, BENCHMARK_ITEM)],
        "labels": [],
    }.items():
        create_local_df(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_tokenizes_only_clean_documents(spark, folder):
    rows = collect_in_doc_order(
        corpus_pipeline.run(spark, folder), "text", "n_tokens", "round_trips"
    )
    assert [text for text, _, _ in rows] == CLEAN_TEXTS
    assert all(n_tokens > 120 and round_trips for _, n_tokens, round_trips in rows)


@pytest.mark.parametrize("languages", [1, 2])
def test_drops_documents_in_unknown_languages(spark, folder, languages):
    # These syllables define synthetic languages.
    de_syllables = "sch ung ein ach ter lich".split()
    unknown_syllables = "qy zx jö wh ců gf".split()
    labeled_rows = [(generate_text(seed, 120), "en") for seed in range(30)]
    labeled_rows += [
        (generate_text(seed, 120, de_syllables), "de")
        for seed in range(30 * (languages - 1))
    ]
    known_texts = [generate_text(70, 120), generate_text(71, 5)]
    unknown_texts = [
        generate_text(72, 120, unknown_syllables),
        generate_text(73, 5, unknown_syllables),
        "это совсем другой язык",
    ]
    rows = [*labeled_rows, *((text, None) for text in [*known_texts, *unknown_texts])]
    schema = "doc_id long, text string, lang string"
    docs_df = create_local_df(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    filtered_df = corpus_pipeline.drop_unknown_languages(spark, docs_df, folder)
    assert (
        collect_in_doc_order(filtered_df, "text", "lang") == rows[: -len(unknown_texts)]
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("language", [1, 2, 3, 4]),
        ("near_duplicates", [2, 7, 8]),
        ("decontamination", []),
        ("tokenization", []),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, odd_docs, name, dropped):
    conflicting_columns = ("score", "predicted", "is_duplicate", "contaminated")
    docs_df = odd_docs.withColumns(
        dict.fromkeys(conflicting_columns, F.lit("own")) | {"lang": F.lit("en")}
    )
    result_table = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder).toArrow()
    expected_ids = values(docs_df, "doc_id")
    for doc_id in dropped if expected_ids else []:
        expected_ids.remove(doc_id)
    assert sorted(result_table["doc_id"].to_pylist(), key=str) == sorted(
        expected_ids, key=str
    )
    assert result_table.column_names[: len(docs_df.columns)] == docs_df.columns
    assert name == "tokenization" or result_table.column_names == docs_df.columns
    assert all(
        value == "own"
        for column in conflicting_columns
        for value in result_table[column].to_pylist()
    )
