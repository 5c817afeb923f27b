"""Pack documents into training sequences so that similar documents share a sequence.

Each document's token counts are feature-hashed and randomly projected to a few dimensions.
Documents are range-sorted by the Hilbert index of that point, and their tokens are split into
sequences in that order. The sort only handles one narrow row per document.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.batches import to_binary_array, from_binary_array
from tickloom.llm.hilbert import hilbert_keys
from tickloom.llm.tokenizer import Tokenizer
from tickloom.operators.frames import preceding_rows_window
from tickloom.runtime import (
    ScratchTables,
    broadcast_if_small,
    materialize,
    get_shuffle_partitions,
)

SEQUENCE_TOKENS = 2048
END_ID = 1

_NUM_FEATURES = 1 << 16
_DIMENSIONS, _BITS = 6, 10
_ID_BYTES = 4
_BATCH_PIECES = 512


def _compute_hilbert_keys(
    documents: list[np.ndarray], projection: np.ndarray
) -> np.ndarray:
    points = np.empty((len(documents), _DIMENSIONS))
    for point, ids in zip(points, documents):
        features, counts = np.unique(ids, return_counts=True)
        point[:] = np.sqrt(counts / len(ids)) @ projection[features]
    # Projected unit vectors are standard normal, so an approximate normal CDF makes them uniform.
    quantiles = 1 / (1 + np.exp(-1.702 * points))
    return hilbert_keys(np.minimum(quantiles * (1 << _BITS), (1 << _BITS) - 1), _BITS)


def _encode(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, seed: int
) -> Iterator[pa.RecordBatch]:
    projection = np.random.default_rng(seed).standard_normal(
        (_NUM_FEATURES, _DIMENSIONS)
    )
    for batch, ids, offsets in tokenizer.encode(batches):
        hashed_ids = np.split(ids.astype(np.uint16, copy=False), offsets[1:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": _compute_hilbert_keys(hashed_ids, projection),
                "doc_tokens": np.diff(offsets),
                "token_ids": to_binary_array(ids, offsets),
            }
        )


def _widen_token_ids(
    batches: Iterable[pa.RecordBatch], id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Widen token ids to 32 bits from the compact type used for storage and shuffles."""
    for batch in batches:
        for chunk in (
            batch.slice(i, _BATCH_PIECES) for i in range(0, len(batch), _BATCH_PIECES)
        ):
            ids, offsets = from_binary_array(
                chunk["token_ids"].cast(pa.binary()), f"<u{id_bytes}"
            )
            widened_ids = to_binary_array(ids.astype(f"<u{_ID_BYTES}"), offsets)
            yield chunk.drop_columns("token_ids").append_column(
                "token_ids", widened_ids
            )


def _compute_token_offsets(encoded_df: DataFrame) -> DataFrame:
    """Return the global token offset of each ``row_no`` in Hilbert curve order."""
    sort_cols = ["curve_key", "doc_id", "ids_hash", "row_no"]
    partitioned_df = encoded_df.select(*sort_cols, "doc_tokens").repartitionByRange(
        *sort_cols
    )
    with ScratchTables() as scratch:
        # Range boundaries are sampled, so materialize the rows to keep partition ids stable.
        partitioned_df = scratch.store(
            partitioned_df.withColumn("range_no", spark_partition_id())
        )
        totals_df = partitioned_df.groupBy("range_no").agg(
            F.sum("doc_tokens").alias("tokens")
        )
        base_offset = F.sum("tokens").over(preceding_rows_window([], ["range_no"]))
        base_offsets_df = totals_df.select(
            "range_no", zeroifnull(base_offset).alias("base")
        )
        local_offset = zeroifnull(
            F.sum("doc_tokens").over(preceding_rows_window(["range_no"], sort_cols))
        )
        offsets_df = partitioned_df.withColumn("within", local_offset).join(
            broadcast_if_small(
                base_offsets_df, get_shuffle_partitions(encoded_df.sparkSession)
            ),
            "range_no",
        )
        position = col("base") + col("within")
        return materialize(offsets_df.select("row_no", position.alias("position")))


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces that completely fill every sequence except the last.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, ``sequence_id``, its ``offset`` in that sequence, ``curve_key``, and
    ``token_ids`` as little-endian uint32. The result does not depend on the partitioning.

    Every row is packed, including duplicates and rows with a null ``doc_id``. Null or empty text
    is encoded as just ``end_id``, and long text spans as many sequences as needed. Ties on
    ``curve_key`` are broken by ``doc_id``, nulls first. Empty input produces an empty result.
    Other columns are ignored.
    """
    tokenizer = Tokenizer(docs.sparkSession, end_id, tokenizer_path)
    encoded_df = materialize(
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(
            partial(_encode, tokenizer=tokenizer, seed=seed),
            "doc_id long, curve_key long, doc_tokens long, token_ids binary",
        )
        .withColumn("ids_hash", xxhash64("token_ids"))
        .withColumn("row_no", monotonically_increasing_id()),
        compression="snappy",
    )
    sequence_ids = sequence(
        expr(f"position div {sequence_tokens:d}"),
        expr(f"(position + doc_tokens - 1) div {sequence_tokens:d}"),
    )
    sequence_start = col("sequence_id") * sequence_tokens - col("position")
    start = greatest(sequence_start, lit(0))
    length = least(sequence_start + sequence_tokens, col("doc_tokens")) - start
    id_bytes = tokenizer.id_bytes
    # Offsets grow with the corpus, so don't broadcast them. A hash join avoids sorting the tokens.
    pieces = (
        encoded_df.join(
            _compute_token_offsets(encoded_df).hint("shuffle_hash"), "row_no"
        )
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (start - sequence_start).alias("offset"),
            "curve_key",
            substring("token_ids", start * id_bytes + 1, length * id_bytes).alias(
                "token_ids"
            ),
        )
    )
    return pieces.mapInArrow(
        partial(_widen_token_ids, id_bytes=id_bytes), pieces.schema
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``doc_ids``, ``offsets``, ``n_tokens`` and ``token_ids``.

    Sequences are padded to ``sequence_tokens`` unless their token count is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    pad_len = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    pad_hex = lit(pad_id.to_bytes(_ID_BYTES, "little").hex())
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        concat(token_ids, unhex(repeat(pad_hex, pad_len.cast("int")))).alias(
            "token_ids"
        ),
    )
