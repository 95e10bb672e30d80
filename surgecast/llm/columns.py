"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that delimits words, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """Return a non-null composite key of id and text hash that distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often it is referenced.

    Spark does not eliminate common subexpressions inside a ``transform`` or ``filter`` lambda, so an
    array referenced there would otherwise be recomputed for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
