"""Helpers for resolving and aliasing columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return col(column) if isinstance(column, str) else column


def named(**expressions: Column) -> list[Column]:
    """Alias each expression by its keyword, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]
