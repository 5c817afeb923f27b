import random

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import reference_token_ids, random_text, with_conflicting_columns
from tickloom.runtime import create_local_dataframe, materialize

RNG = random.Random(0)
ARTICLE, PASSAGE, QUESTION, NOTE = (
    random_text(RNG, n_words) for n_words in (200, 60, 15, 20)
)
TEXTS = [
    (1, f"{ARTICLE}\n{PASSAGE}"),
    (2, f"{ARTICLE}\n{PASSAGE}"),
    (3, f"{ARTICLE} abcde"),
    (4, f"{PASSAGE}\n{NOTE}"),
    (4, f"{PASSAGE}\n{NOTE}"),
    (5, f"{random_text(RNG, 40)} {QUESTION}"),
    (6, None),
    (7, ""),
    (8, "12 34"),
    (None, random_text(RNG, 50_000)),
]


def write_tables(spark, data_dir, texts):
    rows = [(doc_id, text, "en" if doc_id else None, None) for doc_id, text in texts]
    docs = create_local_dataframe(
        spark, "doc_id long, text string, lang string, source string", rows
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, "item_id long, text string", [(0, QUESTION)]
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, TEXTS)
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [[1, 2, 3, 4, 4, 5], [1, 3, 4, 4, 5], [1, 4, 5], [1, 4]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert_rows_equal(
            docs.select("doc_id"), [(doc_id,) for doc_id in [*expected_ids, None]]
        )

    pieces = corpus_pipeline.packing(spark, docs, data_dir)
    token_counts = map(len, reference_token_ids([TEXTS[0][1], NOTE, TEXTS[-1][1]], 1))
    assert_rows_equal(
        pieces.groupBy("doc_id").sum("length"), list(zip([1, 4, None], token_counts))
    )


@pytest.mark.parametrize(("texts", "kept"), [(TEXTS[:3], [(1,)]), ([], [])])
def test_pipeline_end_to_end(spark, tmp_path, texts, kept):
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts))
    assert_rows_equal(pieces.select("doc_id").distinct(), kept)
