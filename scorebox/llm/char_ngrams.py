"""Hashed character n-gram counts and their TF-IDF weights, in a sparse format."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebox.llm.batches import lengths_to_offsets

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
# Characters counted at a time; a longer text is counted in several windows.
WINDOW = 1 << 18

_LONGEST_NGRAM = 3
# 2^32 divided by the golden ratio: an odd multiplier that mixes bits well.
_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_NGRAM = np.uint32(2**32 - 1)


class NgramCounts(NamedTuple):
    """Per-text feature counts in CSR format. The entries of text `n` start at `bounds[n]`."""

    bounds: np.ndarray
    feature: np.ndarray
    count: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return sublinear term frequencies multiplied by `idf`, L2-normalized per text."""
        weights = (1 + np.log(self.count, dtype=np.float32)) * idf[self.feature]
        norms = np.sqrt(np.add.reduceat(weights**2, self.bounds[:-1]))
        return weights / np.repeat(norms, np.diff(self.bounds))


def count_ngrams(texts: pa.Array) -> NgramCounts:
    """Count the character 1- to 3-grams of each text, lowercased and padded with spaces.

    There must be fewer than 2^14 texts. Even an empty text has features, from its padding.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    joined = "".join(padded)
    offsets = lengths_to_offsets([len(text) for text in padded])
    windows = [
        _count_window_ngrams(joined, offsets, start)
        for start in range(0, len(joined), WINDOW)
    ]
    keys, counts = (np.concatenate(parts) for parts in zip(*windows))
    if len(windows) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    first_keys = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
    return NgramCounts(
        keys.searchsorted(first_keys), keys & (FEATURES - 1), counts.astype(np.int32)
    )


def _count_window_ngrams(
    joined: str, offsets: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start in one window. Each key packs a text index and a feature."""
    window = joined[start : start + WINDOW + _LONGEST_NGRAM - 1]
    code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
    chars_per_text = np.diff(np.clip(offsets - start, 0, len(code_points)))
    text_bits = np.repeat(
        np.arange(len(chars_per_text), dtype=np.uint32) << FEATURE_BITS, chars_per_text
    )
    hashes = np.ones(min(WINDOW, len(code_points)), np.uint32)
    keys = []
    for shift in range(min(_LONGEST_NGRAM, len(code_points))):
        count = min(WINDOW, len(code_points) - shift)
        hashes = (hashes[:count] + code_points[shift : shift + count]) * _MULTIPLIER
        hashes ^= hashes >> 15
        keys.append(text_bits[:count] | (hashes * _MULTIPLIER) >> (32 - FEATURE_BITS))
        keys[-1][text_bits[:count] != text_bits[shift : shift + count]] = _NO_NGRAM
    sorted_keys = np.sort(np.concatenate(keys))
    sorted_keys = sorted_keys[: sorted_keys.searchsorted(_NO_NGRAM)]
    starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))
