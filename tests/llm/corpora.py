"""Small synthetic corpora for tests."""

import random
import struct

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.session import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "digest",
    "kept",
    "counts",
    "words",
    "node",
    "length",
    "start",
    "ids",
    "count",
    "_salt",
    "a.b",
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Élan ÉLAN élan",
    "élan élan élan",
    "no break space\x85and\x1cmore \x00 zero",
    "日本語のテキスト 🙂👍🏽 ٣٤٥ ½ é",
    "it's they'RE we'll ''s 's  'd x've'm <|endoftext|>   \n\n  end  ",
    "same line\nsame line\n \n \nother #$% line\nsame line",
    "a b c d e f a b c d e g a b c d e",
    "la " * 4000,
    "z" * 20000,
    make_random_text(1, 30000),
]

# Short texts dense in the characters and contractions that determine byte-level tokenizer boundaries.
tricky_texts = st.lists(
    st.sampled_from(
        [*"   \n\n\t\r''''stmdrevlSxZ19.,!é  \x85\x1f\x00½中🙂", "'re", "'ll", "'ve"]
    ),
    max_size=24,
).map("".join)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, with extra null columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(None).cast("string"))
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def pack_uint32(ids: list[int]) -> bytes:
    """Pack ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
