"""Byte-level BPE that encodes shared word prefixes only once.

Truncating a word's encoding after any token gives the encoding of the corresponding byte prefix.
A prefix's encoding is therefore determined by its last token, which is the unique token ending at
that position that BPE would not merge with the preceding token. Each task inserts its uncached
words into a trie and computes these last tokens in a depth-first traversal.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.llm.batches import SLICE_BYTES, TextKernel, map_texts
from marketvane.llm.bpe_words import split_for_bpe
from marketvane.llm.columns import with_struct_fields
from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

_TOKEN_LIST_TYPE = pa.list_(pa.int32())
_TEXT_SLICE_BYTES = 2 * SLICE_BYTES
_WORD_BATCH_SIZE = 4096
_MAX_CACHE_BYTES = 24 << 20
_BYTE = (-1, -1, -1)


class Vocabulary:
    """The tokens and merges of a byte-level BPE file in the format of the tokenizers library."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        ids = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.spellings = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for name, token in (ids | self.special).items():
            is_special = name in self.special
            self.spellings[token] = (
                name.encode() if is_special else bytes(map(char_to_byte.get, name))
            )

        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {ids[name]: _BYTE for name in char_to_byte}
        for rank, merge in enumerate(config["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = ids[first], ids[second], ids[first + second]
            has_operands = left in self._origins and right in self._origins
            if token in self._origins or not (
                has_operands and self.stay_apart(left, right)
            ):
                raise ValueError(
                    f"merge {rank} of {path} does not follow from those before it"
                )
            self._ranks[left, right] = rank
            self._origins[token] = (rank, left, right)

    def ordinary_tokens(self) -> dict[bytes, int]:
        """Return the IDs of all single-byte and merged tokens, keyed by their bytes."""
        return {self.spellings[token]: token for token in self._origins}

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Their merges are undone in reverse rank order. At each step, the two tokens adjacent to the
        boundary must not have a merge that would have been applied earlier.
        """
        rank_limit = len(self._ranks)
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the full encoding of each text.

    Special tokens are recognized in the text but never inserted. Null and empty texts produce no
    tokens. Does not shuffle, and preserves duplicate rows.
    """
    token_ids = map_texts(
        text_col, lambda: Encoder(vocabulary), "array<int>", _TEXT_SLICE_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each token list, including special tokens.

    Null IDs, unknown IDs and null lists decode to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    decoder = Decoder(vocabulary)

    def decode_tokens(token_lists: pa.Array) -> pa.Array:
        return decoder(token_lists)

    return docs.withColumn(
        "decoded", F.arrow_udf(decode_tokens, "string")(token_ids_col)
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Combine ``encode`` and ``decode``, using one Python worker per task instead of two.

    If ``packed``, IDs are serialized as little-endian 32-bit integers, as training code expects.
    """

    def make_kernel() -> TextKernel:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode_and_decode(texts: list[str]) -> pa.Array:
            token_lists = encoder(texts)
            results = [
                _pack_token_ids(token_lists) if packed else token_lists,
                decoder(token_lists),
            ]
            return pa.StructArray.from_arrays(results, ["token_ids", "decoded"])

        return encode_and_decode

    return_type = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_struct_fields(
        docs, map_texts("text", make_kernel, return_type, _TEXT_SLICE_BYTES)
    )


class Decoder:
    """Decodes lists of token IDs into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    def __call__(self, token_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = pc.list_flatten(token_lists).fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(token_lists).fill_null(0))
        )
        token_bytes = pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids))
        raw_texts = pc.binary_join(token_bytes, self._spellings[unknown_id]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


class Encoder:
    """Encodes a task's texts, keeping a size-bounded cache of word encodings across batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._special = vocabulary.special
        tokens = vocabulary.ordinary_tokens()
        prefixes = {
            token_bytes[:end]
            for token_bytes in tokens
            for end in range(len(token_bytes))
        }
        self._steps = _make_nested_lazy_dict(
            partial(_match_suffix_tokens, tokens, prefixes)
        )
        self._apart = _make_nested_lazy_dict(vocabulary.stay_apart)
        self._forget()

    def __call__(self, texts: list[str]) -> pa.ListArray:
        words, word_offsets = split_for_bpe(texts, self._special)
        if self._words.nbytes + self._encodings.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        encodings = self._encodings.take(cache_indices.take(dict_encoded.indices))
        return pa.ListArray.from_arrays(
            encodings.offsets.take(word_offsets), encodings.values
        )

    def _forget(self) -> None:
        self._steps.clear()
        self._apart.clear()
        self._words = pa.array(list(self._special), pa.binary())
        self._encodings = pa.array(
            [[token] for token in self._special.values()], _TOKEN_LIST_TYPE
        )

    def _entries(self, words: pa.BinaryArray) -> pa.Array:
        """Return the cache index of each distinct word, encoding and caching any misses first."""
        hit_indices = (
            pc.indices_nonzero(pc.is_in(self._words, words)).to_numpy().astype(int)
        )
        new_words = words.filter(
            pc.invert(pc.is_in(words, self._words.take(hit_indices)))
        )
        indices = pa.array(
            np.append(hit_indices, len(self._words) + np.arange(len(new_words)))
        )
        word_chunks = [self._words]
        encodings = [self._encodings]
        trie = _build_trie(new_words.to_numpy(zero_copy_only=False))
        for batch in batched(self._walk(trie), _WORD_BATCH_SIZE):
            word_chunks.append(pa.array([word for word, _ in batch], pa.binary()))
            encodings.append(
                pa.array([tokens for _, tokens in batch], _TOKEN_LIST_TYPE)
            )
        self._words, self._encodings = pa.concat_arrays(word_chunks), pa.concat_arrays(
            encodings
        )
        return indices.take(pc.index_in(words, self._words.take(indices)))

    def _walk(self, trie: dict) -> Iterator[tuple[bytes, tuple[int, ...]]]:
        """Traverse a trie depth-first, yielding each word with its token IDs."""
        transitions = self._steps
        is_valid_pair = self._apart
        # For each prefix on the current path: its last token, that token's start offset, and the
        # longest suffix that could still extend into a token.
        path = [(-1, 0, b"")]
        stack = [(0, *edge) for edge in trie.items()]
        while stack:
            depth, edge, child = stack.pop()
            del path[depth + 1 :]
            suffix = path[depth][2]
            is_leaf = isinstance(child, bytes)
            for byte in child[depth:] if is_leaf else edge:
                suffix, candidates = transitions[suffix][byte]
                depth += 1
                for token, length in candidates:
                    if length == depth or is_valid_pair[path[depth - length][0]][token]:
                        path.append((token, depth - length, suffix))
                        break
            if is_leaf:
                tokens = []
                while depth:
                    token, depth, _ = path[depth]
                    tokens.append(token)
                yield child, tuple(tokens[::-1])
            else:
                stack += [(depth, edge, subtree) for edge, subtree in child.items()]


class _LazyDict(dict):
    """A dict that computes and caches each value on first access."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        return self.setdefault(key, self._compute(key))


def _make_nested_lazy_dict(compute: Callable) -> _LazyDict:
    return _LazyDict(lambda outer_key: _LazyDict(partial(compute, outer_key)))


def _match_suffix_tokens(
    tokens: dict[bytes, int], beginnings: set[bytes], open_end: bytes, byte: int
) -> tuple[bytes, tuple[tuple[int, int], ...]]:
    """Append ``byte`` to ``open_end`` and return the longest suffix that is a proper token prefix,
    plus the ID and length of every token that ends at this byte, longest first.
    """
    extended = open_end + bytes([byte])
    suffixes = [extended[start:] for start in range(len(extended) + 1)]
    matches = tuple(
        (tokens[suffix], len(suffix)) for suffix in suffixes if suffix in tokens
    )
    return next(suffix for suffix in suffixes if suffix in beginnings), matches


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a byte trie of distinct words.

    An empty key marks the end of a word. A subtree with only one word is collapsed into a leaf.
    """
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (
            child := node.setdefault(edge := word[depth : depth + 1], word)
        ) is not word:
            depth += 1
            if isinstance(child, bytes):
                child = node[edge] = {child[depth : depth + 1]: child}
            node = child
    return root


def _pack_token_ids(token_lists: pa.ListArray) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in token_lists],
        pa.binary(),
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return printable | {chr(256 + index): byte for index, byte in enumerate(remapped)}


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, options))
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
