"""Helpers for building Spark SQL expression strings.

Long formulas are written in SQL because it stays close to the mathematical notation, and Spark
parses an expression in one JVM call, whereas the Column API needs several calls per operator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double(value: float) -> str:
    """Format a full-precision double literal; Spark would parse a bare ``0.1`` as a decimal."""
    return f"({float(value)!r}D)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def array_sum(values: str) -> str:
    """Sum an array of doubles, returning 0 for an empty array."""
    return f"aggregate({values}, 0D, (total, value) -> total + value)"


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    Catalyst inlines a regular column's expression into every pushed-down predicate,
    but does not inline the output of a generator such as ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value)))
