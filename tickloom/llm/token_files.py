"""Read and write token ids as flat binary files that a training job can memory-map.

Each range partition of documents is written as a shard of three little-endian arrays:

* ``<shard>.bin``: all token ids, as uint16 if they fit, otherwise uint32.
* ``<shard>.idx``: uint64 offsets into those ids, one per document plus a final end offset.
* ``<shard>.ids``: every non-null ``doc_id``, as int64.

The ``shards`` Parquet table is the manifest. A shard's ``base`` is the total token count of all
preceding shards, so concatenating the ``.bin`` files in order gives the corpus's token stream.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tickloom.llm.batches import to_binary_array
from tickloom.llm.task_files import new_file, new_folder, open_file
from tickloom.llm.tokenizer import Tokenizer
from tickloom.operators.frames import preceding_rows_window
from tickloom.runtime import spread
from tickloom.sources.folder import Folder, escape_glob

END_ID = 2

_SHARD_SCHEMA = "shard string, id_bytes int, n_docs long, n_tokens long"
_IDS_PER_BATCH = 1 << 19


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder_uri: str, tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    encoded_batches = tokenizer.encode(batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    shard = f"part-{TaskContext.get().partitionId():08d}"
    n_docs = n_tokens = 0
    with (
        new_file(folder_uri, f"{shard}.bin") as tokens_file,
        new_file(folder_uri, f"{shard}.idx") as index_file,
        new_file(folder_uri, f"{shard}.ids") as doc_ids_file,
    ):
        index_file.write(bytes(8))
        for batch, ids, offsets in chain([first_batch], encoded_batches):
            tokens_file.write(ids.tobytes())
            index_file.write((n_tokens + offsets[1:]).astype("<u8").tobytes())
            doc_ids_file.write(
                batch["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_docs += batch.num_rows
            n_tokens += len(ids)
    id_bytes = pa.array([tokenizer.id_bytes], pa.int32())
    yield pa.record_batch(
        {
            "shard": [shard],
            "id_bytes": id_bytes,
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID
) -> None:
    """Tokenize each text, append ``end_id`` and write it to a new folder in ``doc_id`` order.

    Text is shuffled once and token ids are never shuffled. Every row is written, including
    duplicates, and long text is never truncated. Null or empty text is encoded as just ``end_id``.
    Rows with a null ``doc_id`` sort first, and ties are broken by text hash. Empty input produces
    a folder with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    sort_cols = [col("doc_id"), xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    sorted_df = texts_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    tokenizer = Tokenizer(spark, end_id, tokenizer_path)
    with new_folder(spark, path) as folder:
        write_shard = partial(
            _write_shard, folder_uri=folder.uri(), tokenizer=tokenizer
        )
        # This window stays small because its input has only one row per shard.
        base_offset = coalesce(
            F.sum("n_tokens").over(preceding_rows_window(["id_bytes"], ["shard"])),
            lit(0),
        )
        shards_df = sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA).withColumn(
            "base", base_offset
        )
        shards_df.write.parquet(f"{folder.path}/shards")


def _read_shard(uri: str, id_bytes: int, base_offset: int) -> Iterator[pa.RecordBatch]:
    with open_file(f"{uri}.idx") as index_file, open_file(f"{uri}.ids") as doc_ids_file:
        offsets = np.frombuffer(index_file.read(), "<u8").astype(np.int64)
        doc_ids = pa.array(np.frombuffer(doc_ids_file.read(), "<i8"))
    doc_ids = pa.concat_arrays(
        [pa.nulls(len(offsets) - 1 - len(doc_ids), pa.int64()), doc_ids]
    )
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // _IDS_PER_BATCH, prepend=-1))
    with open_file(f"{uri}.bin") as tokens_file:
        for start, end in pairwise([*batch_starts, len(doc_ids)]):
            local_offsets = offsets[start : end + 1] - offsets[start]
            ids = np.frombuffer(
                tokens_file.read_buffer(local_offsets[-1] * id_bytes), f"<u{id_bytes}"
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": base_offset + offsets[start:end],
                    "n_tokens": np.diff(local_offsets),
                    "token_ids": to_binary_array(ids.astype("<u4"), local_offsets),
                }
            )


def _read_shards(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield from _read_shard(
                f"{folder_uri}/{row['shard']}", row["id_bytes"], row["base"]
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Token ids are returned as little-endian uint32 regardless of their width on disk.
    """
    folder = Folder(spark, path).require("token files")
    shards_df = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{escape_glob(path)}/shards"
    )
    return spread(shards_df).mapInArrow(
        partial(_read_shards, folder_uri=folder.uri()),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )
