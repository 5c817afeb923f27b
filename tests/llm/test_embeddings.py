import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpus import degrees_and_components, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.embeddings import link_embeddings
from tickloom.runtime import create_local_dataframe


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, "vec_id long, embedding array<double>", rows)
    )


def reference_links(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))
    node_stats = degrees_and_components(ids, [(ids[a], ids[b]) for a, b in pairs])
    return [
        (vec_id, degree, root, vec_id == root)
        for vec_id, (degree, root) in node_stats.items()
    ]


@pytest.mark.parametrize(("cell_rows", "block_rows"), [(20, 4096), (100, 30)])
def test_links_across_cell_boundaries_are_counted_exactly_once(
    spark, cell_rows, block_rows
):
    rng = np.random.default_rng(cell_rows)
    background = rng.standard_normal((500, 5))
    cluster = background[0] + 0.2 * rng.standard_normal((150, 5))
    vectors = rng.permutation(
        np.concatenate([background, cluster, cluster[:20], 3 * cluster[:5]])
    )
    rows = list(enumerate(vectors.tolist()))
    actual = link_embeddings(
        embeddings(spark, rows), cell_rows=cell_rows, block_rows=block_rows
    )
    assert_rows_equal(actual, reference_links(list(range(len(rows))), vectors))


def test_edge_case_vectors(spark):
    isolated_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    isolated_vectors += [[1.0, 1.0, 0.0], [-1.0, -1.0], [1.0] * 50_000]
    linked_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1.1e-300]),
        (22, [2.0, 2.0]),
        (22, [2.0, 2.0]),
    ]
    rows = [*enumerate(isolated_vectors), *linked_rows, (22, None), (None, [2.0, 2.0])]
    expected = [(n, 0, n, True) for n in (*range(len(isolated_vectors)), None)]
    expected += [(n, 2, 20, n == 20) for n in (20, 21, 22)]
    assert_rows_equal(link_embeddings(embeddings(spark, rows), cell_rows=2), expected)


def test_empty_table(spark):
    assert link_embeddings(embeddings(spark, [])).isEmpty()


def test_query_matches_all_pairs_reference(spark, market):
    table = run_sql("SELECT vec_id, embedding FROM embeddings", market).to_pydict()
    expected = reference_links(table["vec_id"], np.array(table["embedding"]))
    assert_rows_equal(queries.embedding_dedup(spark, market), expected)
