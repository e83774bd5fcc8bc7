import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.llm.corpus import is_held_out, read_table, get_vocabulary_path
from marketvane.llm.language import fit_languages, identify_languages, read_pieces
from marketvane.llm.lattice import Lattice, PieceIndex
from marketvane.llm.plans import (
    LANGUAGE_PIECES_FILE,
    document_languages,
    train_language_model,
)
from tests.llm.texts import (
    assert_rows_preserved,
    make_docs_df,
    collect_in_doc_order,
    generate_text,
)
from tests.rows import values

PIECES = [
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b"ab",
    b" a",
    b"ba",
    b"abab",
    "é".encode(),
]
PIECE_PROBS = np.arange(1, 11) / 55
LOG_PROBS = np.append(np.log(PIECE_PROBS), -np.inf)
WORDS = ["a", "ababab", "béba", "bbb"]


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(get_vocabulary_path(LANGUAGE_PIECES_FILE))


def enumerate_segmentations(remaining: bytes) -> list[list[int]]:
    if not remaining:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if remaining.startswith(piece)
    ]
    return [
        [piece_id, *tail]
        for piece_id, piece in prefixes
        for tail in enumerate_segmentations(remaining[len(piece) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    expected_probs = [
        sum(
            PIECE_PROBS[path].prod()
            for path in enumerate_segmentations(f" {w}".encode())
        )
        for w in WORDS
    ]
    actual = Lattice(PieceIndex(PIECES), WORDS).log_likelihoods(LOG_PROBS[:, None])
    assert actual[:, 0] == pytest.approx([math.log(prob) for prob in expected_probs])


def test_expected_counts_weight_segmentations_by_probability():
    expected = Counter()
    for count, word in enumerate(WORDS, 1):
        paths = enumerate_segmentations(f" {word}".encode())
        total_prob = sum(PIECE_PROBS[path].prod() for path in paths)
        for path in paths:
            for piece_id in path:
                expected[piece_id] += count * PIECE_PROBS[path].prod() / total_prob
    actual = Lattice(PieceIndex(PIECES), WORDS).expected_counts(
        LOG_PROBS, np.arange(1, 5)
    )
    assert actual == pytest.approx(
        [expected[piece_id] for piece_id in range(len(PIECES))], rel=1e-5
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    labeled_df = read_table(spark, corpus_dir, "documents")
    predictions_pdf = (
        document_languages(spark, corpus_dir).join(labeled_df, "doc_id").toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(predictions_pdf) == labeled_df.count()
        and 0.25 < len(held_out_pdf) / len(predictions_pdf) < 0.4
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
    assert predictions_pdf.score.between(0, 1).all()


def test_training_excludes_held_out_labels(spark):
    docs = make_docs_df(spark, [generate_text(seed, 20) for seed in range(30)])
    labeled_df = docs.withColumn(
        "lang", F.when(is_held_out(), "secret").otherwise("open")
    )
    assert train_language_model(labeled_df).languages == ["open"]


def test_scores_full_text_and_breaks_ties_alphabetically(spark, pieces):
    hard_fragments = "sch tz ß ü pf".split()
    examples = [
        ("soft", generate_text(0, 500)),
        ("hard", generate_text(0, 500, hard_fragments)),
        (None, "qqq"),
    ]
    model = fit_languages(
        create_local_df(spark, examples, "lang string, text string"), pieces
    )
    texts = [
        generate_text(1, 3000) + " " + generate_text(1, 9000, hard_fragments),
        generate_text(2, 5),
    ]
    predictions = collect_in_doc_order(
        identify_languages(make_docs_df(spark, texts), model), "lang_pred", "score"
    )
    assert [language for language, _ in predictions] == ["hard", "soft"]

    identical_texts_df = create_local_df(
        spark, [("b", "same"), ("a", "same")], "lang string, text string"
    )
    tied_df = identify_languages(
        make_docs_df(spark, ["same"]),
        fit_languages(identical_texts_df, pieces, passes=1),
    )
    assert collect_in_doc_order(tied_df, "lang_pred", "score") == [("a", 0.5)]


def test_rejects_model_exceeding_size_limit(spark, pieces):
    examples_df = create_local_df(
        spark, [(str(n), "word") for n in range(9)], "lang string, text string"
    )
    with pytest.raises(ValueError, match="max_model_bytes"):
        fit_languages(examples_df, pieces, max_model_bytes=1 << 20)


def test_handles_edge_case_rows(odd_docs, pieces):
    docs = odd_docs.withColumn("score", F.lit("replaced"))
    result_df = identify_languages(docs, fit_languages(docs, pieces, passes=1))
    assert_rows_preserved(docs, result_df, "score")
    for doc_id, language, score in values(result_df, "doc_id", "lang_pred", "score"):
        assert (language == "und") == (score == 0) == (doc_id in (1, 2, 3, 4))
        assert 0 <= score <= 1


def test_language_is_undetermined_without_labeled_examples(spark, pieces):
    docs = make_docs_df(spark, ["some words"]).withColumn("lang", F.lit(None))
    assert collect_in_doc_order(
        identify_languages(docs, fit_languages(docs, pieces)), "lang_pred"
    ) == ["und"]
