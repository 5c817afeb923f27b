"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from tickloom.llm.batches import (
    to_binary_array,
    from_binary_array,
    split_words,
    split_text_batches,
)

DEFAULT_FILE = "word_bpe_49k.json"

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 48 << 20

# Normalizers that never cross whitespace boundaries, and a split rule that discards whitespace.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_ASCII_NON_LETTERS = "".join(
    char for char in map(chr, range(128)) if not char.isalpha()
)


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    first_step, *other_steps = _get_pipeline_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [None]
    normalizers = _get_pipeline_steps(definition["normalizer"], "normalizers")
    added_tokens = (token["content"] for token in definition["added_tokens"])
    return (
        first_step == _WORD_SPLIT
        and all(step.items() >= _BYTE_MAPPING.items() for step in other_steps)
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and all(re.fullmatch(r"[<\[]\S+", content) for content in added_tokens)
        and not any(token["single_word"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )


def _packed(id_lists: Iterable[list[int]]) -> pa.BinaryArray:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, "<u4"), np.array(offsets))


class _TokenCache:
    """Arrow-backed cache of token ids by string, cleared when it exceeds ``_CACHE_BYTES``."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._strings, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def ids_of(self, strings: pa.Array) -> pa.BinaryArray:
        if self._strings.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        strings = strings.dictionary_encode()
        hits = pc.index_in(self._strings, value_set=strings.dictionary)
        cache_indices = np.full(len(strings.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = strings.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        new_ids = _packed(map(self._encode, misses.to_numpy(zero_copy_only=False)))
        self._strings = pa.concat_arrays([self._strings, misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices[strings.indices.to_numpy()])


def _encode_text(tokenizer: tokenizers.Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _TextEncoder:
    """Encodes whole texts without truncating, padding or adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return _packed(
            _encode_text(self._tokenizer, text or "") for text in texts.to_pylist()
        )


class _WordEncoder(_TextEncoder):
    """Produces the same ids several times faster by encoding each distinct word only once.

    Most words are Latin, Greek or Cyrillic letters with optional trailing punctuation. The letters
    are passed directly to the tokenizer model after a character mapping that reproduces
    normalization and pre-tokenization.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        pieces = {
            char: self._pieces(char)
            for char in map(chr, range(0x500))
            if char.isalpha()
        }
        char_map = {
            ord(letter): parts[0] for letter, parts in pieces.items() if len(parts) == 1
        }
        tokenize = self._tokenizer.model.tokenize
        self._letters = "".join(map(chr, char_map))
        self._ignores_case = pieces["A"] == pieces["a"]
        self._stems = _TokenCache(
            lambda stem: [token.id for token in tokenize(stem.translate(char_map))]
        )
        self._rests = _TokenCache(partial(_encode_text, self._tokenizer))

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        words, offsets = split_words(texts.cast(pa.string()))
        vocabulary = words.dictionary
        byte_len = pc.binary_length
        stems = pc.ascii_rtrim(vocabulary, _ASCII_NON_LETTERS)
        suffixes = pc.utf8_ltrim(vocabulary, self._letters)
        use_fast_path = pc.equal(
            pc.add(byte_len(stems), byte_len(suffixes)), byte_len(vocabulary)
        )
        stems = pc.if_else(
            use_fast_path, pc.ascii_lower(stems) if self._ignores_case else stems, ""
        )
        suffixes = pc.if_else(use_fast_path, suffixes, vocabulary)
        encoded_parts = self._stems.ids_of(stems), self._rests.ids_of(suffixes)
        word_ids = pc.binary_join_element_wise(*encoded_parts, b"")
        ids, word_offsets = from_binary_array(word_ids.take(words.indices), "<u4")
        return to_binary_array(ids, word_offsets[offsets])


class Tokenizer:
    """A tokenizer that is broadcast to Spark tasks, so only the driver needs the file.

    ``path`` defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``.
    """

    def __init__(self, spark: SparkSession, end_id: int, path: str | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        definition = file.read_text(encoding="utf-8")
        max_id = max(
            end_id, *tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        )
        self.end_id = end_id
        self.id_bytes = 2 if max_id < 1 << 16 else 4
        self.by_word = _encodes_words_independently(json.loads(definition))
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def _encoder(self) -> _TextEncoder:
        # Workers retain broadcast values across tasks, so the encoder's word cache is reused.
        state = self._shared.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder_cls = _WordEncoder if self.by_word else _TextEncoder
            state["encoder"] = encoder_cls(state["definition"])
        return state["encoder"]

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize batches in a task, yielding each slice with its token ids and per-text offsets.

        Token ids are ``id_bytes`` bytes wide. Every text ends with ``end_id``, and null text is
        encoded as just ``end_id``.
        """
        for batch in split_text_batches(batches, _SLICE_BYTES):
            ids, offsets = from_binary_array(
                self._encoder().encode(batch["text"]), "<u4"
            )
            ids_with_eos = np.insert(
                ids.astype(f"<u{self.id_bytes}"), offsets[1:], self.end_id
            )
            yield batch, ids_with_eos, offsets + np.arange(len(offsets))
