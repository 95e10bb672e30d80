"""Predicate pushdown barrier that keeps expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the columns instead of recomputing them.

    The optimizer pushes a filter below a projection by inlining the column's expression, and joins add
    their own null checks. Filters on a generator's output are not pushed down, even if it emits a single row.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    exploded_df = df.withColumn("_once", F.explode(F.array(struct_col)))
    return exploded_df.withColumns(
        {name: F.col(f"_once.{name}") for name in columns}
    ).drop("_once")
