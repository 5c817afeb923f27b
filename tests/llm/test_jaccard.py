import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.corpus import degrees_and_components, documents, random_text
from tickloom.llm import jaccard, queries
from tickloom.llm.batches import list_array
from tickloom.llm.jaccard import drop_near_duplicates, jaccard_join

COLUMNS = ["doc_id", "n_shingles", "n_links", "component_id"]


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_jaccard_join(rows, threshold_percent=75):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= threshold_percent * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    node_stats = degrees_and_components(list(shingle_sets), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), *node_stats[doc_id])
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(("percent", "group_members"), [(75, 1024), (75, 3), (50, 7)])
def test_jaccard_join_matches_all_pairs_reference(spark, percent, group_members):
    rng = random.Random(group_members)
    base_text = random_text(rng, 90)
    passage = random_text(rng, 40)
    chain_words = random_text(rng, 260).split()
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(120)),
        *(f"{passage} {random_text(rng, rng.randrange(30))}" for _ in range(60)),
        *(" ".join(chain_words[start : start + 50]) for start in range(0, 200, 5)),
        *(" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)),
        *(random_text(rng, 30) for _ in range(20)),
        *(None, "", " \n", "A b", "a\tB\n", "b a", "É", "é", "a\xa0b"),
        *("a b c d e f g", "a b c d e f g h"),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    actual = jaccard_join(
        documents(spark, rows), percent / 100, group_members=group_members
    )
    assert_rows_equal(actual.select(COLUMNS), reference_jaccard_join(rows, percent))


def test_shared_boilerplate_generates_no_candidates(spark, monkeypatch):
    rng = random.Random(0)
    boilerplate = random_text(rng, 100)
    docs = documents(
        spark, [(n, f"{boilerplate} {random_text(rng, 20)}") for n in range(300)]
    )
    original_candidates = jaccard._candidates
    candidate_counts = []

    def candidates_spy(*args):
        candidate_counts.append((candidates := original_candidates(*args)).count())
        return candidates

    monkeypatch.setattr(jaccard, "_candidates", candidates_spy)
    assert jaccard_join(docs, group_members=1).filter("n_links > 0").isEmpty()
    assert candidate_counts == [0]


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 120_000)
    short_text = random_text(rng, 30)
    expected_rows = [
        (1, long_text),
        (3, short_text),
        (None, short_text),
        (None, short_text),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    duplicate_rows = [
        (2, apply_random_edits(rng, long_text, 500)),
        (3, short_text),
        (7, short_text.upper()),
        (7, short_text.upper()),
    ]
    assert_tables_equal(
        drop_near_duplicates(documents(spark, expected_rows + duplicate_rows)),
        documents(spark, expected_rows),
    )


def test_rows_sharing_a_non_null_id_count_as_one_document(spark):
    actual = jaccard_join(
        documents(spark, [(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "c")])
    )
    expected = [
        (1, 1, 0, 1, 2),
        (None, 1, 0, None, 1),
        (None, 1, 0, None, 1),
        (2, 1, 0, 2, 1),
    ]
    assert_rows_equal(actual.select(*COLUMNS, "n_rows"), expected)


def test_empty_table(spark):
    assert_tables_equal(
        drop_near_duplicates(documents(spark, [])), documents(spark, [])
    )


def test_query_matches_all_pairs_reference(spark, market):
    rows = zip(
        *run_sql("SELECT doc_id, text FROM documents", market).to_pydict().values()
    )
    assert_rows_equal(
        queries.near_duplicates(spark, market).select(COLUMNS),
        reference_jaccard_join(rows),
    )


def test_bucket_memory_is_bounded_when_all_slices_share_tokens(monkeypatch):
    monkeypatch.setattr(jaccard, "_BUCKET_TOKENS", 5_000)
    shared_tokens = np.arange(1_000, dtype=np.int32)
    n_slices = 2_000

    def generate_batches():
        for owner in range(1, n_slices + 1):
            tokens = np.append(shared_tokens, np.int32(-owner))
            owners = np.full(len(tokens), owner)
            yield pa.record_batch(
                {"tokens": list_array([tokens]), "owners": list_array([owners])}
            )

    tracemalloc.start()
    (counts,) = jaccard._count_unshared_tokens(generate_batches())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert counts.to_pydict() == {
        "owner": [*range(1, n_slices + 1)],
        "private": [1] * n_slices,
    }
    assert peak_bytes < n_slices * shared_tokens.nbytes / 2
