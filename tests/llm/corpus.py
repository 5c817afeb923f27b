"""Synthetic corpus builders and reference implementations shared across tests."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.runtime import create_local_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "key",
    "hash",
    "start",
    "lines",
    "runs",
    "spans",
    "words",
    "node",
    "host",
    "path",
    "rule",
    "verdict",
    "content",
    "payload",
    "position",
    "class_key",
    "count",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, "doc_id long, text string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n_words))


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: Iterable[str | None], end_id: int, path: str | None = None
) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(path or get_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def degrees_and_components(
    ids: list[int], edges: Iterable[tuple]
) -> dict[int, tuple[int, int]]:
    """Map each node id to its degree and the smallest id in its connected component."""
    neighbours = {node: set() for node in ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_ids: dict[int, int] = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}
