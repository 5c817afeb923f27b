"""Helpers for keying, filtering and updating documents while preserving their columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, translate, when, xxhash64

from tickloom.functions.columns import ColumnLike
from tickloom.runtime import broadcast_if_small


def doc_key() -> Column:
    """Build a join key that works even when ``doc_id`` is null or shared by different texts.

    The key sorts by ``doc_id``, nulls first. Duplicate rows have the same key.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each record into a ``row`` struct next to its ``doc_key`` to avoid name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents on ``doc_key`` against the materialized table ``excluded``."""
    keys = broadcast_if_small(excluded.select("doc_key"))
    return to_keyed_rows(docs).join(keys, "doc_key", "left_anti").select("row.*")


def unpack_with_text(rows: DataFrame) -> DataFrame:
    """Flatten ``row``, replacing its text with ``text`` and updating ``n_chars`` if present."""
    row = col("row").withField("text", col("text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        changed = col("text") != col("row.text")
        row = row.withField(
            "n_chars", when(changed, length).otherwise(col("row.n_chars"))
        )
    return rows.select(row.alias("row")).select("row.*")


def null_to_empty(text: ColumnLike) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: ColumnLike) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
