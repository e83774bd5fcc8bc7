"""Corpus preprocessing pipeline: four filter stages followed by tokenization.

Each stage consumes the output of the previous one. The filter stages preserve their input
schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketvane.llm import bpe
from marketvane.llm.corpus import read_table, get_vocabulary_path
from marketvane.llm.decontamination import find_contamination
from marketvane.llm.language import identify_languages
from marketvane.llm.near_duplicates import near_duplicate_classes
from marketvane.llm.plans import (
    TOKENIZER_FILE,
    train_language_model,
    train_toxicity_lexicon,
)
from marketvane.llm.toxicity import score_toxicity
from marketvane.scratch import materialized
from marketvane.session import configure

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the labels in ``sf_dir``.

    Documents with null or empty text are kept.
    """
    lexicon = train_toxicity_lexicon(spark, sf_dir)
    return _filter_by_operator(
        docs, lambda df: score_toxicity(df, lexicon), F.col("predicted") == 0
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    One language must score higher than the others, and the text must be typical of that language
    or labelled with it. A document's ``lang`` label is optional. If no document is labelled, only
    those without any letters are dropped.
    """
    configure(spark)
    model = train_language_model(docs, calibrated=True)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    is_confirmed = F.col("is_typical") | F.col("lang").cast("string").eqNullSafe(
        F.col("lang_pred")
    )
    is_known_language = (F.col("score") >= MIN_LANGUAGE_SCORE) & is_confirmed
    return _filter_by_operator(
        docs, lambda df: identify_languages(df, model), is_known_language
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster.

    Rows with a null ``doc_id`` are always kept.
    """
    configure(spark)
    return _filter_by_operator(docs, near_duplicate_classes, ~F.col("is_duplicate"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Documents with null or empty text are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter_by_operator(
        docs, lambda df: find_contamination(df, benchmark), ~F.col("contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Null text is treated as empty.
    """
    configure(spark)
    vocabulary = bpe.Vocabulary(get_vocabulary_path(TOKENIZER_FILE))
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return bpe.round_trip(docs, vocabulary).withColumns(summary_columns).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], predicate: Column
) -> DataFrame:
    """Filter on an operator's output, temporarily renaming input columns to avoid collisions."""
    temp_names = [
        name if name in ("doc_id", "text", "lang") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*temp_names))
        .where(predicate)
        .select(temp_names)
        .toDF(*docs.columns)
    )
