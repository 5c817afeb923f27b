import random
import re

import pytest

from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.corpus import documents, random_text
from tickloom.llm import queries
from tickloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated_docs,
    find_overlaps,
)
from tickloom.runtime import create_local_dataframe

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    *[(9, "Größe, 7 X")] * 2,
    (3, None),
    (4, " - "),
    (None, "solo"),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, "item_id long, text string", rows)


def extract_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlap(text, items):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_words(item)
        for ngram in (
            item[start : start + 10] for start in range(max(len(item) - 9, bool(item)))
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_find_overlaps_matches_reference(spark, broadcast_bytes):
    rng = random.Random(1)
    items = [
        *BENCHMARK_ITEMS,
        *((20 + n, " ".join(rng.choices("ab", k=n))) for n in (6, 10, 14)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"Before! {QUESTION.upper().replace(' ', '_')} after größe 7 x"),
        (4, "GRÖSSE 7 x, GRÖßE 7 x"),
        (4, "solo"),
        (None, QUESTION[:-18]),
        (5, f"{random_text(rng, 60_000)} {QUESTION}"),
        *((n, " ".join(rng.choices("ab", k=300))) for n in range(6, 20)),
    ]
    docs = documents(spark, [*rows, rows[2]])
    actual = find_overlaps(
        docs, benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    expected = [(doc_id, *reference_overlap(text, items)) for doc_id, text in rows]
    assert_rows_equal(actual.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_decontamination_preserves_clean_content(spark):
    clean_rows = [(2, "Nothing here."), (2, "Nothing here."), (None, None), (3, "")]
    docs = documents(
        spark, [(1, f"- Start, {QUESTION}. Middle SOLO; end!"), *clean_rows]
    )
    assert_tables_equal(
        drop_contaminated_docs(docs, benchmark(spark)), documents(spark, clean_rows)
    )
    expected = documents(spark, [(1, "- Start, Middle end!"), *clean_rows])
    assert_tables_equal(remove_contaminated_spans(docs, benchmark(spark)), expected)


def test_empty_tables(spark):
    assert find_overlaps(documents(spark, []), benchmark(spark)).isEmpty()
    actual = find_overlaps(documents(spark, [(1, QUESTION)]), benchmark(spark, []))
    assert_rows_equal(actual.select("n_words", "n_hit"), [(12, 0)])


def test_query_matches_reference_sql(spark, market):
    expected = run_sql(queries.BENCHMARK_OVERLAP_SQL, market)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_overlap(spark, market), expected)
