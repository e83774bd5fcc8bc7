"""Tests for toxicity scoring and lexicon fitting. The insults are synthetic test data."""

import math

import pytest
from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.llm.corpus import read_table
from marketvane.llm.lexicon import TermMatcher
from marketvane.llm.plans import document_toxicity
from marketvane.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.texts import (
    assert_rows_preserved,
    make_docs_df,
    collect_in_doc_order,
    generate_text,
)
from tests.rows import values

TERMS = ["idiot", "loser*", "trash", "shut up", "ass", "coño"]
TOXIC_TEXT = generate_text(
    0, 4000, [consonant + vowel for consonant in "cfghjx" for vowel in "aeiouy"]
)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Idiot idiot, IDIOT!!!", {"idiot": 3}),
        (
            "1d10t id!ot ídíöt іdіοt ｉｄｉｏｔ id\u200biot @idiot idiot$$$",
            {"idiot": 8},
        ),
        ("1oser lo$ers closer", {"loser*": 2}),
        ("idiotic class 455", {}),
        ("shut \n up, a$$", {"shut up": 1, "ass": 1}),
        ("the trash can, the trash-can", {}),
        ("trash can trash. Can you", {"trash": 1}),
        ("cono coño", {"coño": 1}),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_uses(text, expected):
    ((hits, _),) = TermMatcher(TERMS, ["trash can"]).find([text])
    assert {TERMS[term_index]: count for term_index, count in hits.items()} == expected


def test_score_is_sigmoid_of_length_normalized_weight(spark):
    lexicon = Lexicon({"idiot": 6.0, "trash": 2.0}, bias=-4.0)
    texts = [
        f"{generate_text(0, 198)} trash idiot",
        f"{generate_text(0, 2998)} trash idiot",
        generate_text(0, 5),
    ]
    scored_df = score_toxicity(make_docs_df(spark, texts), lexicon)
    expected = [
        1 / (1 + math.exp(4 - normalized_weight))
        for normalized_weight in (8 / 2**0.5, 8 / 4, 0)
    ]
    assert collect_in_doc_order(scored_df, "score") == pytest.approx(expected)
    expected_terms = ["idiot", "trash"]
    assert collect_in_doc_order(scored_df, "predicted", "terms") == [
        (1, expected_terms),
        (0, expected_terms),
        (0, []),
    ]


def test_fit_learns_toxic_terms_and_ignores_cooccurring_words(spark):
    examples = [
        *(
            (f"{generate_text(seed, 60)} zorgle{'abc'[seed % 3]}", 1)
            for seed in range(40)
        ),
        *[(f"{generate_text(7, 60, ['qu', 'ix', 'ol', 'yx'])} zorglea", 1)] * 20,
        *((f"{generate_text(seed, 60)} clown", 0) for seed in range(100, 500)),
        ("unlabelled", None),
    ]
    lexicon = fit_lexicon(create_local_df(spark, examples, "text string, toxic int"))
    texts = [
        "you Z0RGLED one",
        generate_text(7, 2, ["qu", "ix", "ol", "yx"]),
        "a clown",
        "idiot, moron",
    ]
    assert collect_in_doc_order(
        score_toxicity(make_docs_df(spark, texts), lexicon), "predicted"
    ) == [1, 0, 0, 1]


def make_labeled_examples(spark, toxic_texts):
    examples = [
        *((f"{generate_text(seed, 60)} zorgle", 1) for seed in range(20)),
        *((generate_text(seed, 200), 0) for seed in range(100, 1100)),
        *((text, 1) for text in toxic_texts),
    ]
    return create_local_df(spark, examples, "text string, toxic int")


def test_duplicate_examples_do_not_change_lexicon(spark):
    baseline, with_duplicates = (
        fit_lexicon(make_labeled_examples(spark, [TOXIC_TEXT] * copies))
        for copies in (1, 40)
    )
    assert "zorgle" in with_duplicates.weights
    assert with_duplicates == baseline


def test_near_duplicate_examples_do_not_displace_toxic_terms(spark):
    lexicon = fit_lexicon(
        make_labeled_examples(
            spark, [f"{TOXIC_TEXT} {generate_text(n, 3)}" for n in range(40)]
        )
    )
    scored_df = score_toxicity(
        make_docs_df(spark, ["you zorgle", generate_text(2000, 60)]), lexicon
    )
    assert collect_in_doc_order(scored_df, "predicted") == [1, 0]


def test_rejects_lexicon_exceeding_max_terms(spark):
    with pytest.raises(ValueError, match="max_terms"):
        fit_lexicon(make_labeled_examples(spark, []), max_terms=2)


def test_predicts_held_out_labels(spark, corpus_dir):
    labels_df = read_table(spark, corpus_dir, "labels")
    held_out_pdf = (
        document_toxicity(spark, corpus_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.7
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() <= 0.01


def test_handles_edge_case_rows(odd_docs):
    docs_df = odd_docs.withColumns(
        {"toxic": F.col("doc_id") % 2, "score": F.lit("replaced")}
    )
    scored_df = score_toxicity(docs_df, fit_lexicon(docs_df))
    assert_rows_preserved(docs_df, scored_df, "score")
    assert all(0 <= score < 0.7 for score in values(scored_df, "score"))


def test_single_class_fit_returns_default_and_empty_lexicon_flags_nothing(spark):
    docs_df = make_docs_df(spark, ["idiot"]).withColumn("toxic", F.lit(0))
    assert fit_lexicon(docs_df) == ENGLISH_LEXICON
    assert collect_in_doc_order(score_toxicity(docs_df, Lexicon({})), "predicted") == [
        0
    ]
