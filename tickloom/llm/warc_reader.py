"""Read WARC archives as a DataFrame of chunks to avoid loading whole records into memory."""

import base64
import hashlib
import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, upper
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.warc_writer import CHUNK_BYTES
from tickloom.runtime import materialize, spread
from tickloom.sources.files import resolve_file_system
from tickloom.sources.folder import Folder, escape_glob

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "data": pa.binary(),
    }
)
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096
_MAX_LINE_BYTES = 16 << 20


def _read_next_header(stream: io.BufferedReader) -> dict[str, str] | None:
    """Return the next record's header fields keyed by lowercase name, or None at EOF."""
    lines = iter(partial(stream.readline, _MAX_LINE_BYTES), b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError("expected the start of a record")
    fields, name = {}, ""
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return fields
        if text[0] in " \t":
            fields[name] = (fields[name] + text).strip(" \t")
        else:
            raw_name, _, value = text.partition(":")
            fields[name := raw_name.lower()] = value.strip(" \t")
    raise ValueError("the archive ends within a header")


def _skip_to_payload(stream: io.BufferedReader, header: dict[str, str]) -> int:
    """Skip the record's HTTP header, if any, and return the payload length in bytes."""
    remaining_bytes = int(header["content-length"])
    if header.get("content-type", "").startswith("application/http"):
        while remaining_bytes:
            line = stream.readline(min(remaining_bytes, _MAX_LINE_BYTES))
            remaining_bytes -= len(line)
            if not line.strip():
                break
    return remaining_bytes


def _iter_archive_chunks(
    stream: io.BufferedReader, chunk_bytes: int
) -> Iterator[tuple]:
    while (header := _read_next_header(stream)) is not None:
        page_id = header.get("warc-page-id", "")
        metadata = (
            header.get("warc-record-id"),
            header.get("warc-type"),
            int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            header.get("warc-target-uri"),
            header.get("warc-refers-to"),
            header.get("warc-payload-digest"),
        )
        length = _skip_to_payload(stream, header)
        bytes_read = 0
        digest = hashlib.sha1()
        for chunk_no in count():
            read_size = min(chunk_bytes, length - bytes_read)
            if len(data := stream.read(read_size)) < read_size:
                raise ValueError("the archive ends within a payload")
            bytes_read += read_size
            digest.update(data)
            running_digest = base64.b32encode(digest.digest()).decode()
            yield *metadata, chunk_no, bytes_read == length, bytes_read, running_digest, data
            if bytes_read == length:
                break


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=_CHUNK_SCHEMA)


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_file_system(uri)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(filesystem.open_input_stream(path), 1 << 20) as stream:
        for row in _iter_archive_chunks(stream, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row[-1])
            if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield _to_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield _to_batch(rows)


def _read_archives(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["file_path"].to_pylist():
            try:
                yield from (
                    chunks.select(columns) for chunks in _read_archive(uri, chunk_bytes)
                )
            except (ValueError, KeyError, OSError) as error:
                raise OSError(f"cannot read {uri}: {error}") from error


def read_chunks(
    spark: SparkSession,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files, one row per ``record_id`` and ``chunk_no``.

    Each row holds up to ``chunk_bytes`` of payload in ``data``. ``payload_bytes`` and the base32
    SHA-1 ``payload_digest`` are cumulative, so the ``is_last`` row describes the whole payload. An
    empty payload produces only that row. Every row also has the record's ``record_type``,
    ``page_id``, ``url``, ``refers_to_record`` and ``stated_digest``, which are null if missing from
    the header. A corrupt archive fails the job; a folder with no archives produces an empty result.
    """
    Folder(spark, path).require("archives")
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives = reader.load(escape_glob(path)).select("_metadata.file_path")
    schema = (
        _CHUNK_SCHEMA
        if with_data
        else _CHUNK_SCHEMA.remove(_CHUNK_SCHEMA.get_field_index("data"))
    )
    read_partition = partial(
        _read_archives, chunk_bytes=chunk_bytes, columns=schema.names
    )
    return spread(archives).mapInArrow(read_partition, from_arrow_schema(schema))


def read_records(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per record, with the length and digest computed from its payload.

    A revisit inherits both from the record it references, whose page id is in ``refers_to``. These
    are null if that record is not in the folder. ``intact`` indicates whether the computed digest
    matches the one in the header.
    """
    chunks = read_chunks(spark, path, chunk_bytes, with_data=False)
    records = materialize(chunks.where("is_last").drop("chunk_no", "is_last"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = revisits.join(originals, "refers_to_record", "left")
    digest_matches = upper("stated_digest") == concat(lit("SHA1:"), "payload_digest")
    all_records = records.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
    return all_records.withColumn("intact", digest_matches)
