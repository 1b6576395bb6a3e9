"""Tokenizer loading, and batch tokenization that encodes each distinct word only once.

Token IDs are serialized as binary: a packed sequence of little-endian unsigned 32-bit integers.
"""

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scorebox.llm.batches import (
    lengths_to_offsets,
    build_binary_array,
    flatten_binary_array,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_ASCII_WHITESPACE = b" \t\n\v\f\r"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's  two, or 12.\n\n  Élan! x\ty; (z)?"
# Latin letters with an optional leading space, which a byte-level tokenizer treats as one word.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]*")

EncodeFn = Callable[[list[str]], Iterable[Sequence[int]]]

_worker_cache: dict[tuple[str, str], object] = {}


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def make_worker_loader[T](
    spark: SparkSession, path: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Return a loader for use in tasks that applies `build` to the contents of the file at `path`.

    The file is read on the driver and broadcast, so executors need no local copy. Each worker
    caches its most recent result across tasks, which also preserves the encoder's word cache.
    """
    definition = Path(path).read_text(encoding="utf-8")
    key = (build.__qualname__, hashlib.sha256(definition.encode()).hexdigest())
    return functools.partial(
        _tool, key, spark.sparkContext.broadcast(definition), build
    )


def library_encoder(definition: str) -> "WordwiseEncoder":
    """Build an encoder that matches the `tokenizers` library's IDs, without adding special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    added_tokens = [
        token["content"] for token in json.loads(definition)["added_tokens"]
    ]
    char_map = _build_plain_char_map(tokenizer, added_tokens)
    model_tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if char_map and _PLAIN_WORD.fullmatch(word):
            return [token.id for token in model_tokenize(word.translate(char_map))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordwiseEncoder(lambda words: map(encode_word, words), added_tokens)


def _build_plain_char_map(
    tokenizer: Tokenizer, added_tokens: Sequence[str]
) -> list[str] | None:
    """Map the code points of plain words to the model's byte-level representation.

    This lets plain words be passed directly to the model, avoiding the cost of offset tracking.
    Returns None if `tokenizer` applies any other preprocessing to plain words.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level_only = (
        isinstance(pre_tokenizer, ByteLevel) and not pre_tokenizer.add_prefix_space
    )
    if (
        tokenizer.normalizer
        or not is_byte_level_only
        or any(map(_PLAIN_WORD.fullmatch, added_tokens))
    ):
        return None
    return [
        pre_tokenizer.pre_tokenize_str(chr(code_point))[0][0]
        for code_point in range(ord("ɏ") + 1)
    ]


class WordwiseEncoder:
    """Encoder that splits texts at safe token boundaries and calls `encode` only for uncached words.

    Texts are split before the last character of a whitespace run, and between a letter and a period
    or comma. This requires a tokenizer that splits on whitespace and punctuation; any other is
    rejected.
    """

    def __init__(self, encode: EncodeFn, added_tokens: Sequence[str]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        # Whitespace before an added token ends its text segment, so that run must not be split.
        excluded_bytes = _WHITESPACE_LEAD_BYTES + b"".join(
            token.encode()[:1] for token in added_tokens
        )
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[list(excluded_bytes)] = False
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        if self(pa.array([probe])).to_pylist() != self._packed([probe]).to_pylist():
            raise ValueError(
                "This tokenizer's tokens can span white space or punctuation"
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, packed as binary."""
        data, text_offsets = flatten_binary_array(texts)
        split_offsets = self._cuts(data, text_offsets)
        words = build_binary_array(data, split_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids, word_offsets = flatten_binary_array(
            self._looked_up(distinct_words).take(words.indices)
        )
        return build_binary_array(
            token_ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        space_indices = np.flatnonzero(data[:-1] <= ord(" "))
        space_indices = space_indices[
            np.isin(data[space_indices], list(_ASCII_WHITESPACE))
            & ~is_boundary[space_indices + 1]
        ]
        is_boundary[space_indices[self._starts_word[data[space_indices + 1]]]] = True
        before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
        is_boundary[
            before_punct[
                (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
            ]
            + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _looked_up(self, words: list[bytes]) -> pa.Array:
        results = list(map(self._known.get, words))
        cache_misses = [i for i, token_ids in enumerate(results) if token_ids is None]
        encoded = self._packed([words[i].decode() for i in cache_misses])
        # Frequent words tend to be cached first, so evict the newest half.
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known = dict(
                itertools.islice(self._known.items(), _WORD_CACHE_SIZE // 2)
            )
        for i, token_ids in zip(cache_misses, encoded.to_numpy(zero_copy_only=False)):
            results[i] = token_ids
            if len(words[i]) <= 32:
                self._known[words[i]] = token_ids
        return pa.array(results, pa.large_binary())

    def _packed(self, words: list[str]) -> pa.Array:
        encoded = list(self._encode(words))
        token_ids = np.fromiter(itertools.chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        return build_binary_array(
            token_ids.view(np.uint8),
            lengths_to_offsets(list(map(len, encoded))) * TOKEN_ID_DTYPE.itemsize,
        )


def _tool(key: tuple[str, str], definition, build: Callable):
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = build(definition.value)
    return _worker_cache[key]
