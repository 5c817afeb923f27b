"""Convert texts to sets of 64-bit word shingle hashes, referred to as tokens."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.batches import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + n_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def sorted_distinct(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle, and a text with no words produces none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()]
    shingle_hashes = _window_hashes(hashes, width)
    return [
        (
            sorted_distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else _window_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(offsets.tolist())
    ]
