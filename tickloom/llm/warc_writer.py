"""Write pages as WARC 1.1 archives (ISO 28500), with one gzip member per record.

Spark deduplicates payloads, builds the headers and splits each payload into chunk rows. The write
tasks only stream those rows through a compressor, one chunk at a time.
"""

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    expr,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from tickloom.llm.documents import null_to_empty
from tickloom.llm.task_files import new_file, new_folder
from tickloom.operators.frames import join_group_aggregates, union_all
from tickloom.runtime import ScratchTables, broadcast_if_small

CHUNK_BYTES = 64 << 10

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WINDOW = 31


def _sha1_to_base32(sha1_hex: str) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, 40 bits at a time."""
    parts = (conv(substring(sha1_hex, start, 10), 16, 32) for start in (1, 11, 21, 31))
    digits = concat(*(lpad(part, 8, "0") for part in parts))
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _build_records(pages: DataFrame) -> DataFrame:
    """Build each page's ``payload``, header fields and ``content`` deduplication key."""
    uri = coalesce(nullif(col("url"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    payload = null_to_empty("html").cast("binary").alias("payload")
    return pages.select("page_id", uri.alias("uri"), payload).withColumns(
        {
            "page_hash": xxhash64("page_id", "uri"),
            "content": sha2("payload", 256),
            "sha1": sha1("payload"),
            "length": length("payload").cast("long"),
            "record_id": concat(lit("<urn:uuid:"), expr("uuid()"), lit(">")),
        }
    )


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Return the records that duplicate an earlier payload, each with its ``original`` record."""
    missing_id = col("page_id").isNull().alias("unnamed")
    original = F.min(
        struct(missing_id, "page_id", "uri", "page_hash", "record_id")
    ).alias("original")
    duplicate_keys = (
        metadata.groupBy("content").count().filter("count > 1").drop("count")
    )
    duplicates = join_group_aggregates(metadata, duplicate_keys, ["content"])
    joined = join_group_aggregates(
        duplicates, duplicates.groupBy("content").agg(original), ["content"]
    )
    return joined.filter(col("record_id") != col("original.record_id"))


def _build_responses(records: DataFrame, revisits: DataFrame) -> DataFrame:
    """Return the non-revisit records, assigning each original the id its revisits reference."""
    originals = revisits.groupBy(
        "content",
        col("original.page_hash").alias("first_page"),
        col("original.record_id").alias("first_id"),
    ).agg(bool_or(col("page_hash") == col("original.page_hash")).alias("is_repeated"))
    num_originals, num_repeated = originals.agg(
        count("*"), count_if("is_repeated")
    ).first()
    responses = (
        records.join(
            broadcast_if_small(originals.hint("rebalance"), num_originals),
            "content",
            "left",
        )
        .filter(col("page_hash") == coalesce("first_page", "page_hash"))
        .withColumn("record_id", coalesce("first_id", "record_id"))
    )
    if not num_repeated:
        return responses
    is_repeated = col("is_repeated").eqNullSafe(True)
    return responses.filter(~is_repeated).union(
        responses.filter(is_repeated).dropDuplicates(["content"])
    )


def _build_record_header(date: datetime) -> Column:
    """Build the WARC and HTTP headers that precede a record's payload."""
    is_revisit = col("original").isNotNull()
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        col("length").cast("string"),
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _sha1_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("length")),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split records into chunk rows. Do not shuffle the result: chunks must stay contiguous."""
    last_chunk_no = greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0))
    return records.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).select(
        when(col("chunk_no") == 0, col("head")).alias("head"),
        substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes).alias(
            "data"
        ),
        (col("chunk_no") == last_chunk_no).alias("is_last"),
    )


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder_uri: str, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(zip(*batch.columns) for batch in batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    num_records = 0
    with new_file(
        folder_uri, f"part-{TaskContext.get().partitionId():08d}.warc.gz"
    ) as archive:
        for header, data, is_last in chain([first_chunk], chunks):
            if header.is_valid:
                compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
                archive.write(compressor.compress(header.as_buffer()))
            archive.write(compressor.compress(data.as_buffer()))
            if is_last.as_py():
                archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
                num_records += 1
    yield pa.record_batch({"records": [num_records]})


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    gzip_level: int = 3,
) -> int:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes the ``response`` and the rest become ``revisit`` records. Payloads are shuffled only
    if there are too many duplicate digests to broadcast. Records are timestamped with ``date``,
    which defaults to the current time. Returns the number of records written.

    A null ``html`` becomes an empty payload, and payloads are never truncated. A null or empty
    ``url`` becomes ``about:blank``; spaces, tabs and line breaks in URLs are percent-encoded. When
    choosing the response, null ids sort last and ties are broken by URL. Among duplicate rows, one
    becomes the response. Empty input produces an empty folder. Other columns are ignored.
    """
    records = _build_records(pages)
    header = _build_record_header(date or datetime.now(UTC)).alias("head")
    with new_folder(pages.sparkSession, path) as folder, ScratchTables() as scratch:
        metadata = scratch.store(records.drop("payload"))
        revisits = scratch.store(
            _find_revisits(metadata.filter(col("length") >= min_revisit_bytes))
        )
        all_records = union_all(
            [
                _build_responses(records, revisits),
                revisits.withColumn("payload", lit(b"")),
            ]
        )
        record_counts = _split_into_chunks(
            all_records.select(header, "payload"), chunk_bytes
        ).mapInArrow(
            partial(_write_archive, folder_uri=folder.uri(), level=gzip_level),
            "records long",
        )
        return record_counts.agg(F.sum("records")).first()[0] or 0
