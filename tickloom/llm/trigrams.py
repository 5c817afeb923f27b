"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, lit, pmod, xxhash64

from tickloom.llm.batches import lengths_to_offsets, split_text_batches
from tickloom.llm.documents import null_to_empty

UNKNOWN = "und"
EXAMPLES_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 256

_BUCKETS = 1 << 16
_SLICE_BYTES = 1 << 20
# Smoothing: the fraction of each language's trigrams assumed to be noise, such as names and code.
_NOISE = 0.05


class TrigramModel(NamedTuple):
    """Trigram language identification model.

    ``weights`` has one row per language, holding each bucket's log odds against a uniform
    baseline. The first language is always ``und``, which represents that baseline and therefore
    scores highest for text that matches no other language.
    """

    languages: list[str]
    weights: np.ndarray


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte; return bucket ids and per-text offsets."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise(" ", lowered, " ", "")
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    is_letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    letters = (data * is_letter).astype(np.uint32)
    codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[is_letter[1:-1]]
    counts = np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)
    return ((codes * np.uint32(2654435761)) >> 16).astype(np.intp), lengths_to_offsets(
        counts
    )


def _count(
    batches: Iterable[pa.RecordBatch], languages: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages * _BUCKETS, np.int64)
    for batch in split_text_batches(batches, _SLICE_BYTES):
        buckets, offsets = _hash_trigrams(batch["text"])
        language_ids = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
        np.add.at(counts, language_ids * _BUCKETS + buckets, 1)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"place": nonzero_indices, "n": counts[nonzero_indices]})


def fit_trigrams(
    examples: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> TrigramModel:
    """Fit on the ``text`` and ``lang`` of about ``examples_per_language`` rows per language.

    Rows are sampled by a hash of their text, and unlabelled rows are ignored. If there are no
    examples, the model contains only ``und``.
    """
    labelled = examples.select("lang", "text").filter(~col("lang").isin("", UNKNOWN))
    language_counts = (
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    languages, row_counts = map(list, zip((UNKNOWN, 1), *language_counts))

    language_id = greatest(array_position(lit(languages), col("lang")) - 1, lit(0))
    sample_bucket = pmod(xxhash64(null_to_empty("text")), lit(row_counts)[language_id])
    totals = (
        labelled.filter(sample_bucket < examples_per_language)
        .select(language_id.alias("language"), "text")
        .mapInArrow(partial(_count, languages=len(languages)), "place long, n long")
        .groupBy("place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals["place"].to_numpy()] = totals["n"].to_numpy()
    counts[0] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Each byte appears in three trigrams, so divide by 3 to count it once.
    weights = np.log((1 - _NOISE) * frequencies * _BUCKETS + _NOISE) / 3
    return TrigramModel(languages, weights.astype(np.float32))


def _score_batches(
    batches: Iterable[pa.RecordBatch], weights: Broadcast
) -> Iterator[pa.RecordBatch]:
    num_languages = len(weights.value)
    for batch in split_text_batches(batches, _SLICE_BYTES):
        buckets, offsets = _hash_trigrams(batch["text"])
        has_letters = np.diff(offsets) > 0
        starts = offsets[:-1][has_letters]
        scores = np.zeros((batch.num_rows, num_languages))
        for column, bucket_weights in zip(scores.T, weights.value):
            column[has_letters] = np.add.reduceat(
                bucket_weights[buckets], starts, dtype=np.float64
            )
        score_offsets = np.arange(0, scores.size + 1, num_languages, dtype=np.int32)
        yield (
            batch.drop_columns("text")
            .append_column("has_letters", pa.array(has_letters))
            .append_column(
                "text_scores", pa.ListArray.from_arrays(score_offsets, scores.ravel())
            )
        )


def score_texts(df: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace ``text`` with ``has_letters`` and ``text_scores`` (per-language log-likelihoods)."""
    weights = df.sparkSession.sparkContext.broadcast(model.weights)
    passthrough_ddl = df.drop("text").schema.toNullable().toDDL()
    schema = f"{passthrough_ddl}, has_letters boolean, text_scores array<double>"
    return df.mapInArrow(partial(_score_batches, weights=weights), schema)
