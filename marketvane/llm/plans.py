"""Predefined pipelines that run the text operators on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.llm import bpe
from marketvane.llm.corpus import is_held_out, read_table, get_vocabulary_path
from marketvane.llm.decontamination import find_contamination
from marketvane.llm.language import (
    LanguageModel,
    fit_languages,
    identify_languages,
    read_pieces,
)
from marketvane.llm.main_text import extract_main_text
from marketvane.llm.near_duplicates import near_duplicate_classes
from marketvane.llm.sharding import assign_shards
from marketvane.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from marketvane.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from marketvane.operators.lookup import lookup

LANGUAGE_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def train_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None, calibrated: bool = False
) -> LanguageModel:
    """Train the language identification model, excluding held-out documents."""
    pieces = read_pieces(get_vocabulary_path(LANGUAGE_PIECES_FILE, tokenizer_dir))
    return fit_languages(docs.where(~is_held_out()), pieces, calibrated=calibrated)


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on labelled documents, excluding held-out ones."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", "toxic")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_lexicon(docs.join(lookup(labels), "doc_id"))


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts, train_language_model(docs, tokenizer_dir)).drop(
        "text"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a lexicon trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return score_toxicity(texts, train_toxicity_lexicon(spark, data_dir)).drop("text")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs.select("doc_id", "text")).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_local_df(spark, URL_RULES, RULES_SCHEMA)).drop(
        "url"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).drop("html")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning token counts and checksums to compare runs."""
    vocabulary = bpe.Vocabulary(get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary, packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum for 16 shards of equal row count.

    ``law`` names the balancing strategy. When balancing by row count, adding a shard moves every
    shard boundary, so ``grown_shard`` is null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(entries, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
