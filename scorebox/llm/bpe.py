"""Encode and decode documents using a BPE vocabulary compiled to an automaton.

The vocabulary is a byte-level BPE file in the `tokenizers` format, with an optional end-of-word
suffix. That library handles only normalization and pre-tokenization; the automaton tokenizes each
word. Token IDs are stored as binary, four bytes each (see `tokenizing`). No shuffle is required.
"""

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from scorebox.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    map_slices,
    map_texts,
)
from scorebox.llm.bpe_automaton import compile_merges
from scorebox.llm.tokenizing import TOKEN_ID_DTYPE, WordwiseEncoder, make_worker_loader

# Code point offset that marks a word's last symbol while keeping it a single character.
_WORD_END_OFFSET = 0x1000
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize `text` and return the `keep` columns with the token `ids`.

    Special tokens in the text are recognized but never added. Null or empty text yields no IDs.
    Each input row produces one output row, including duplicates and rows with a null ID; empty
    input gives empty output. Text is never truncated, and other columns are ignored.
    """
    get_codec = make_worker_loader(docs.sparkSession, tokenizer_path, BpeCodec)
    return map_texts(
        docs, lambda texts: [get_codec().encode(texts)], "ids binary", keep
    )


def decode(
    df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `ids` and return the `keep` columns with the `decoded` text.

    If the tokenizer file has no decoder, tokens are joined with spaces. Special tokens are kept,
    out-of-vocabulary IDs are skipped, and null decodes to an empty string.
    """
    get_codec = make_worker_loader(df.sparkSession, tokenizer_path, BpeCodec)
    ids = coalesce("ids", lit(b""))
    return map_slices(
        df, ids, lambda values: [get_codec().decode(values)], "decoded string", keep
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in a single pass, returning both `ids` and `decoded`."""
    get_codec = make_worker_loader(docs.sparkSession, tokenizer_path, BpeCodec)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)]

    return map_texts(docs, encode_and_decode, "ids binary, decoded string", keep)


class BpeCodec:
    """Converts text arrays to token IDs and back, given the JSON contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._marks_ends = bool(suffix)
        symbols = {
            token_id: token if len(token) == 1 else _mark_word_end(token[0])
            for token, token_id in vocabulary.items()
            if token[1:] in ("", suffix)
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._automaton = compile_merges(symbols, merges)

        splitter_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        splitter = Tokenizer.from_str(json.dumps(splitter_config))
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_tokens = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self.encode = WordwiseEncoder(lambda texts: map(self._ids, texts), added_tokens)

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        self._emits_bytes = config["decoder"] is not None
        self._labels = pa.array(
            _labels_to_bytes(tokens) if self._emits_bytes else tokens
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence in `ids` to text by joining its tokens in order."""
        data, offsets = flatten_binary_array(ids)
        token_ids = data.view(TOKEN_ID_DTYPE)
        unknown_positions = np.flatnonzero(token_ids >= len(self._labels))
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        offsets -= np.searchsorted(unknown_positions, offsets)
        tokens = self._labels.take(np.delete(token_ids, unknown_positions))
        if not self._emits_bytes:
            return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), " ")
        token_bytes, token_offsets = flatten_binary_array(tokens)
        texts = build_binary_array(token_bytes, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _ids(self, text: str) -> list[int]:
        ids = []
        for segment in self._around_added.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            for word, _ in self._split(self._normalize(segment)):
                marked_word = (
                    word[:-1] + _mark_word_end(word[-1]) if self._marks_ends else word
                )
                ids += self._automaton.encode(marked_word)
        return ids


def _mark_word_end(symbol: str) -> str:
    return chr(ord(symbol) + _WORD_END_OFFSET)


def _labels_to_bytes(labels: list[str]) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    unicode_to_byte = dict(enumerate(non_printable, 0x100))
    return [
        label.translate(unicode_to_byte).encode("latin-1", "replace")
        for label in labels
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or decoder["type"] != "ByteLevel"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled")
