"""Represent documents as sets of word n-grams (shingles), each stored as a 64-bit hash."""

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from scorebox.llm.batches import lengths_to_offsets, map_texts

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    docs: DataFrame, width: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols`, each text's sorted distinct `shingles`, and their 128-bit `digest`.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    `width` words produces a single shingle; a text with no words produces none.
    """
    shingle_fn = functools.partial(_sets, width=width)
    return map_texts(docs, shingle_fn, "shingles array<long>, digest binary", keep_cols)


def _sets(texts: pa.Array, width: int) -> list[pa.Array]:
    word_hashes, text_offsets = _hash_words(texts)
    window_hashes = _hash_windows(word_hashes, width)
    shingle_sets = []
    for start, end in itertools.pairwise(text_offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            shingle_sets.append(
                _hash_windows(word_hashes[start:end], max(end - start, 1))
            )
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets]).astype(
        np.int32
    )
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
    return [
        pa.ListArray.from_arrays(offsets, np.concatenate(shingle_sets)),
        pa.array(digests, pa.binary()),
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    offsets = word_lists.offsets.to_numpy()
    return hashes[
        np.delete(encoded.indices.to_numpy(), empty_indices)
    ], offsets - empty_indices.searchsorted(offsets)


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + num_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)
