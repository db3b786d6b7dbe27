"""Helpers that prevent Spark from recomputing expensive results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, without downstream filters re-evaluating the expression.

    Predicate pushdown inlines a projected expression into every filter that references it, so a
    parser would run several times per row. A generator blocks this, while filters on the other
    columns are still pushed down to the scan.
    """
    # Project first: inside the generator, JSON parsing would be interpreted instead of using codegen.
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
