"""List directories and read file lines on executors, exposing both as DataFrames.

Spark's text reader takes its paths from the driver, cannot number lines, and either fails the
whole job or silently skips an unreadable file. Here files are selected with joins, large files
are split into blocks that are read in parallel, and a failed read is reported as a row.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tickloom.operators.frames import preceding_rows_window
from tickloom.runtime import create_local_dataframe, materialize, spread
from tickloom.sources.folder import Folder

BLOCK_BYTES_KEY = "spark.tickloom.logBlockBytes"
DEFAULT_BLOCK_BYTES = 16 << 20

_BATCH_BYTES = 4 << 20
_LINES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.binary()}
)

Batches = Iterable[pa.RecordBatch]


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _list_entry_batches(
    batches: Batches, root_uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    system, root = resolve_file_system(root_uri)
    for folder in _iter_rows(batches):
        path = f"{root}/{folder['path']}".rstrip("/")
        infos = system.get_file_info(fs.FileSelector(path, True, recursive))
        entries = {
            "path": pa.array(
                [entry.path.removeprefix(f"{root}/") for entry in infos], pa.string()
            ),
            "is_folder": pa.array(
                [e.type == fs.FileType.Directory for e in infos], pa.bool_()
            ),
            "length": pa.array([entry.size for entry in infos], pa.int64()),
            "mtime": pa.array(
                [(e.mtime_ns or 0) // 1000 for e in infos], pa.timestamp("us")
            ),
        }
        yield from pa.table(entries).to_batches(10_000)


def list_entries(
    root: Folder, folders_df: DataFrame | None = None, recursive: bool = False
) -> DataFrame:
    """List ``path``, ``is_folder``, ``length`` and ``mtime`` under ``root`` or ``folders_df``.

    Paths are relative to the root. Every action repeats the listing, so materialize the result
    to get a stable snapshot.
    """
    folders_df = (
        create_local_dataframe(root.spark, "path string", [("",)])
        if folders_df is None
        else folders_df
    )
    return folders_df.select("path").mapInArrow(
        partial(_list_entry_batches, root_uri=root.uri(), recursive=recursive),
        "path string, is_folder boolean, length bigint, mtime timestamp_ntz",
    )


def _read_block(
    system: fs.FileSystem, root: str, block: dict
) -> tuple[bytes, bytes] | None:
    """Return a block's bytes and the bytes after it through the next newline; None if unreadable.

    Reads stop at the listed file length, so a growing file yields the same lines every time.
    """
    try:
        with system.open_input_file(f"{root}/{block['path']}") as file:
            if file.size() < block["length"]:
                return None
            file.seek(block["start"])
            data = file.read(block["end"] - block["start"])
            tail = [b""]
            while not tail[-1].endswith(b"\n") and file.tell() < block["length"]:
                chunk = file.read(min(block["length"] - file.tell(), 1 << 16))
                if not chunk:
                    return None
                tail.append(b"".join(chunk.partition(b"\n")[:2]))
            return (
                (data, b"".join(tail))
                if block["start"] + len(data) == block["end"]
                else None
            )
    except OSError:
        return None


def _count_line_ends(batches: Batches, root_uri: str) -> Iterator[pa.RecordBatch]:
    read = partial(_read_block, *resolve_file_system(root_uri))
    for batch in batches:
        contents = (
            read(block) if block["is_counted"] else None for block in batch.to_pylist()
        )
        counts = [content and content[0].count(b"\n") for content in contents]
        yield batch.append_column("line_ends", pa.array(counts, pa.int64()))


def _split_block_lines(
    block: dict, content: tuple[bytes, bytes] | None
) -> pa.RecordBatch:
    """Return the line after each newline in a block, plus line 0 for a log's first block."""
    is_first_block = block["start"] == block["part_no"] == 0
    first_line_no = block["ends_before"] - block["part_no"] + (not is_first_block)
    if content is None or (block["is_counted"] and block["line_ends"] is None):
        return pa.record_batch(
            [[block["file_name"]], [first_line_no], [None]], schema=_LINES_SCHEMA
        )
    data = b"".join(content)
    ends = np.flatnonzero(np.frombuffer(content[0], np.uint8) == ord("\n")) + 1
    starts = np.append(0, ends) if is_first_block else ends
    offsets = np.append(starts[starts < len(data)], len(data)).astype(np.int32)
    count = len(offsets) - 1
    lines = pa.Array.from_buffers(
        pa.binary(), count, [None, *map(pa.py_buffer, (offsets, data))]
    )
    names = pa.repeat(block["file_name"], count)
    return pa.record_batch(
        [names, first_line_no + np.arange(count), lines], schema=_LINES_SCHEMA
    )


def _read_lines(batches: Batches, root_uri: str) -> Iterator[pa.RecordBatch]:
    read = partial(_read_block, *resolve_file_system(root_uri))
    buffer, buffered_bytes = [], 0
    for block in _iter_rows(batches):
        buffer.append(_split_block_lines(block, read(block)))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _get_block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_KEY, str(DEFAULT_BLOCK_BYTES)))


def _build_blocks_with_line_counts(
    root: Folder, parts_df: DataFrame, all_of_them: bool
) -> DataFrame:
    """Split part files into blocks and count each block's newlines as ``line_ends``.

    The last block of each log is counted only if ``all_of_them`` is true.
    """
    block_bytes = _get_block_bytes(root.spark)
    log_window = Window.partitionBy("file_name").orderBy("batch", "path")
    starts = sequence(lit(0), col("length") - 1, lit(block_bytes))
    has_next_block = col("is_followed") | (col("end") < col("length"))
    blocks_df = (
        parts_df.filter("length > 0")
        .select(
            "file_name",
            "path",
            "length",
            (row_number().over(log_window) - 1).alias("part_no"),
            lead("path").over(log_window).isNotNull().alias("is_followed"),
        )
        .withColumn("start", explode(starts))
        .withColumn("end", least(col("start") + block_bytes, "length"))
        .withColumn("is_counted", has_next_block | lit(all_of_them))
    )
    return spread(blocks_df, "path", "start").mapInArrow(
        partial(_count_line_ends, root_uri=root.uri()),
        f"{blocks_df.schema.toDDL()}, line_ends bigint",
    )


def count_records(root: Folder, parts_df: DataFrame) -> DataFrame:
    """Count each log's complete lines, excluding headers, as ``csv_rows``; null if unreadable.

    ``parts_df`` lists the logs' part files: ``file_name``, ``batch``, ``path`` and ``length``.
    """
    row_count = greatest(F.sum("line_ends") - F.max("part_no") - 1, lit(0))
    by_file = _build_blocks_with_line_counts(root, parts_df, all_of_them=True).groupBy(
        "file_name"
    )
    return by_file.agg(
        when(F.count("line_ends") == F.count("*"), row_count).alias("csv_rows")
    )


def plan_blocks(root: Folder, parts_df: DataFrame) -> DataFrame:
    """Materialize the blocks to read, each with the number of preceding newlines in its log.

    Only logs that span multiple blocks are read at this stage.
    """
    ends_before = F.sum("line_ends").over(
        preceding_rows_window(["file_name"], ["part_no", "start"])
    )
    blocks_df = _build_blocks_with_line_counts(root, parts_df, all_of_them=False)
    return materialize(blocks_df.withColumn("ends_before", zeroifnull(ends_before)))


def read_lines(root: Folder, blocks_df: DataFrame) -> DataFrame:
    """Read blocks into ``file_name``, ``line_no`` and ``line``, including the line terminator.

    An unreadable block yields a null line. Each part file of a log starts with a header, but only
    the first part's header is returned.
    """
    lines_df = spread(blocks_df, "path", "start").mapInArrow(
        partial(_read_lines, root_uri=root.uri()),
        "file_name string, line_no bigint, line binary",
    )
    return lines_df.withColumn("line", col("line").cast("string"))
