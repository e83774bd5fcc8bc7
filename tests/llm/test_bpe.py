import hashlib
import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketvane.frames import create_local_df
from marketvane.llm import bpe
from marketvane.llm.corpus import read_table, get_vocabulary_path
from marketvane.llm.plans import TOKENIZER_FILE, token_digests
from tests.llm.texts import assert_rows_preserved, collect_in_doc_order
from tests.rows import values

EDGE_CASE_FRAGMENTS = [
    *"aalrse'=- \n\t\0é中🙂\x1c\x85\xa0",
    "'s",
    "'LL",
    "00",
    "<|endoftext|>",
    "\u0558",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(get_vocabulary_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_vocabulary_path(TOKENIZER_FILE)))


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_encoding_matches_reference_for_arbitrary_text(encoder, library, texts):
    assert encoder(texts).to_pylist() == encode_with_reference(library, texts)


def test_encoding_matches_reference_for_shared_prefixes(vocabulary, library):
    words = [
        " internationalisations",
        "=" * 150,
        "a" * 40,
        "abababababab",
        " " * 20,
        "1" * 30,
    ]
    texts = [word[:end] for word in words for end in range(len(word) + 1)]
    assert bpe.Encoder(vocabulary)(texts).to_pylist() == encode_with_reference(
        library, texts
    )


def test_token_digests_match_reference(spark, corpus_dir, library):
    docs = read_table(spark, corpus_dir, "documents")
    rows = token_digests(spark, corpus_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row, ids in zip(
        rows, encode_with_reference(library, [row.text for row in rows]), strict=True
    ):
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_decoding_matches_reference_for_malformed_token_lists(
    spark, vocabulary, library
):
    truncated_ids = library.encode("a🙂").ids[:-1]
    token_lists = [truncated_ids, [50256, 64], [64, 99_999, -1, None, 65], [], None]
    tokens_df = create_local_df(
        spark, enumerate(token_lists), "doc_id long, token_ids array<int>"
    )
    expected = [library.decode(truncated_ids), "<|endoftext|>a", "ab", "", ""]
    assert (
        collect_in_doc_order(bpe.decode(tokens_df, vocabulary), "decoded") == expected
    )


def test_edge_case_rows_round_trip(odd_docs, vocabulary):
    encoded_df = bpe.encode(
        odd_docs.withColumn("token_ids", F.lit("replaced")), vocabulary
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert_rows_preserved(odd_docs, decoded_df)
    assert all(
        decoded == (text or "")
        for text, decoded in values(decoded_df, "text", "decoded")
    )
    columns = ("doc_id", "token_ids", "decoded")
    assert values(bpe.round_trip(odd_docs, vocabulary), *columns) == values(
        decoded_df, *columns
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(get_vocabulary_path(TOKENIZER_FILE).read_bytes()) | {
        "normalizer": {"type": "NFC"}
    }
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(tmp_path / "changed.json")
