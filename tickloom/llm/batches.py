"""Helpers for the Arrow batches that Python tasks receive and return."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            end_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right"))
                - 1
            )
            end = max(end_within_limit, start + 1)
            yield batch.slice(start, end - start)
            start = end
    # The worker outlives the task, and Arrow's memory pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(pieces: Sequence[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(piece) for piece in pieces])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(pieces)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap the slices of ``values`` between consecutive offsets as a zero-copy binary array."""
    buffers = map(pa.py_buffer, ((offsets * values.itemsize).astype(np.int32), values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def from_binary_array(
    array: pa.BinaryArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and offsets. Inverse of :func:`to_binary_array`."""
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(array) + 1, 4 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary-encoded words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(~is_non_empty)
    words = words.filter(is_non_empty) if len(empty_indices) else words
    return words.dictionary_encode(), offsets - np.searchsorted(empty_indices, offsets)
