"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Stage output is checkpointed to Parquet, so losing an executor recomputes at most part
of one stage. Every stage except the last preserves its input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.decontamination import drop_contaminated_docs
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.language import keep_languages
from tickloom.llm.packing import assemble_sequences, pack_documents
from tickloom.llm.queries import describe_pieces, read_corpus_table
from tickloom.llm.repeated_lines import dedup_lines
from tickloom.llm.trigrams import fit_trigrams
from tickloom.runtime import ScratchTables, build_session, materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Drops rows whose text is null, empty or has no letters. Label and source are optional.
    """
    return keep_languages(
        docs, fit_trigrams(read_corpus_table(spark, sf_dir, "documents"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of at least three lines or 50 words, keeping the first occurrence.

    Documents left empty by deduplication are dropped. Null and empty texts pass through, and
    duplicate rows get the same result.
    """
    return dedup_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows are reduced to one. Rows with no words or a null id pass through.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item.

    Null and empty texts pass through, and duplicate rows get the same result.
    """
    return drop_contaminated_docs(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces that fill fixed-length sequences, each with its token ids.

    A null or empty text is encoded as just the end-of-document token.
    """
    return describe_pieces(pack_documents(docs), "token_ids")


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchTables() as scratch:
        for _, stage in filter_stages:
            docs = scratch.store_instead(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.out)


if __name__ == "__main__":
    main()
