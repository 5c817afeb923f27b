"""Tests for token files and sequence packing."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    random_text,
    get_tokenizer_path,
    unpack_token_ids,
)
from tickloom.llm import queries
from tickloom.llm.hilbert import hilbert_keys
from tickloom.llm.packing import assemble_sequences, pack_documents
from tickloom.llm.task_files import new_file
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokenizer import Tokenizer

RNG = random.Random(3)
ROWS = [
    (None, "no id"),
    (-1, None),
    (0, ""),
    (1, "It's ΟΔΟΣ e\u0301 \u0301x İ\xa0\x1f^ a^b <|endoftext|>!\r\n12 😀"),
    (2, "twice"),
    (2, "twice"),
    (3, random_text(RNG, 40_000)),
    *((n, random_text(RNG, RNG.randrange(60))) for n in range(4, 80)),
]

FRAGMENTS = st.one_of(
    st.text(max_size=4),
    st.text(st.characters(max_codepoint=0x500), max_size=4),
    st.sampled_from(
        [" ", "\n", "\x0b", "\x1c", "\x85", ".", "'s", "Σ", "\u0301", "<|endoftext|>"]
    ),
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, end_id=7)


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=20, max_size=40))
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, texts):
    assert tokenizer.by_word
    ((_, ids, offsets),) = tokenizer.encode([pa.record_batch({"text": texts})])
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == reference_token_ids(
        texts, 7
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("name", "end_id", "stored_as"),
    [("word_bpe_49k.json", 2, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_token_files_round_trip(spark, tmp_path, name, end_id, stored_as):
    output_dir = tmp_path / "token files 100%"
    tokenizer_path = get_tokenizer_path(name)
    write_token_files(
        documents(spark, reversed(ROWS)), str(output_dir), tokenizer_path, end_id
    )
    expected = reference_token_ids((text for _, text in ROWS), end_id, tokenizer_path)
    offsets = accumulate(map(len, expected), initial=0)

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [
        (r.doc_id, r.start, r.n_tokens, unpack_token_ids(r.token_ids)) for r in actual
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(ROWS, offsets, expected)
    ]
    shards = [
        np.memmap(shard, stored_as, "r") for shard in sorted(output_dir.glob("*.bin"))
    ]
    assert len(shards) > 1
    assert np.array_equal(np.concatenate(shards), np.concatenate(expected))


def test_write_token_files_accepts_empty_input_and_refuses_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), output_dir)
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), output_dir)


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(RuntimeError), new_file(tmp_path.as_uri(), "shard") as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_point_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.usefixtures("many_partitions")
def test_packing_uses_every_token_once_without_gaps(spark):
    packed = pack_documents(documents(spark, ROWS), sequence_tokens=100)
    pieces = packed.orderBy("sequence_id", "offset").collect()
    positions = [piece.sequence_id * 100 + piece.offset for piece in pieces]
    assert positions == [
        *accumulate((piece.length for piece in pieces[:-1]), initial=0)
    ]
    assert all(0 < piece.length <= 100 - piece.offset for piece in pieces)
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(pieces))

    def get_document_key(piece):
        return (
            piece.doc_id,
            piece.doc_tokens,
            piece.sequence_id * 100 + piece.offset - piece.start,
        )

    reassembled_docs = Counter(
        (
            doc_id,
            n_tokens,
            *unpack_token_ids(b"".join(piece.token_ids for piece in doc_pieces)),
        )
        for (doc_id, n_tokens, _), doc_pieces in groupby(pieces, get_document_key)
    )
    expected = zip(ROWS, reference_token_ids((text for _, text in ROWS), 1))
    assert reassembled_docs == Counter(
        (doc_id, len(ids), *ids) for (doc_id, _), ids in expected
    )

    token_stream = b"".join(piece.token_ids for piece in pieces)
    sequences = assemble_sequences(packed, 100).orderBy("sequence_id").collect()
    assert b"".join(row.token_ids for row in sequences) == token_stream + bytes(
        -len(token_stream) % 400
    )

    repacked = pack_documents(
        documents(spark, reversed(ROWS)).repartition(3), sequence_tokens=100
    )
    assert repacked.orderBy("sequence_id", "offset").collect() == pieces


def test_hilbert_order_clusters_documents_by_topic(spark):
    rng = random.Random(5)
    topics = [random_text(rng, 30).split() for _ in range(8)]
    rows = [(n, " ".join(rng.choices(topics[n % 8], k=200))) for n in range(240)]
    first_pieces = pack_documents(documents(spark, rows)).filter("start = 0")
    topic_order = [
        row.doc_id % 8
        for row in first_pieces.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(a == b for a, b in pairwise(topic_order)) > 0.8 * len(topic_order)


def test_packing_skips_padding_at_power_of_two_and_handles_empty_input(spark):
    pieces = pack_documents(documents(spark, [(n, None) for n in range(4)]))
    assert unpack_token_ids(assemble_sequences(pieces).first().token_ids) == [1] * 4
    assert pack_documents(documents(spark, [])).isEmpty()


def test_query_checksums_match_reference_encoding(spark, market):
    table = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", market
    ).to_pydict()
    ids_by_doc = dict(zip(table["doc_id"], reference_token_ids(table["text"], 2)))

    def checksum(token_ids: list[int]) -> int:
        return zlib.crc32(np.array(token_ids, "<u4").tobytes())

    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids_by_doc[doc_id]), checksum(ids_by_doc[doc_id]))
        for doc_id, start in zip(ids_by_doc, offsets)
    ]
    assert_rows_equal(queries.token_files(spark, market), expected)

    pieces = queries.curve_packing(spark, market).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        doc_token_ids = [*ids_by_doc[piece.doc_id][:-1], 1]
        assert piece.ids_crc32 == checksum(
            doc_token_ids[piece.start : piece.start + piece.length]
        )
