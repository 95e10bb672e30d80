"""Build packed training sequences from raw documents: quality filter, exact and near dedup, pseudonymize, pack.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.surgecast.pseudonym.secret=KEY \\
        corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input schema.
Empty input produces empty output, and nulls in columns other than ``text`` pass through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from surgecast.lake.folders import materialize, create_scratch_folder
from surgecast.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from surgecast.llm.inputs import get_pseudonym_key, read_table, get_tokenizer_path
from surgecast.llm.near_dedup import drop_near_duplicates
from surgecast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from surgecast.llm.pseudonyms import pseudonymize
from surgecast.llm.quality import drop_low_quality
from surgecast.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, TOKENIZER
from surgecast.llm.tokenizing import DocumentTokenizer
from surgecast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from ``labels``, including null and empty texts.

    The labels refer to the ``documents`` table in ``sf_dir``, so the rules are fit on that table, not on ``docs``.
    """
    return drop_low_quality(
        docs,
        read_table(spark, sf_dir, "labels"),
        read_table(spark, sf_dir, "documents"),
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, create_scratch_folder(spark, "digest-index"))
    )


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Texts are linked at 80% similarity over five-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length. No rows are dropped, and null texts stay null."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text chunk, with its token ids and position in a sequence. Null is treated as empty."""
    tokenizer = DocumentTokenizer.from_file(
        get_tokenizer_path(TOKENIZER), SEQUENCE_END_ID
    )
    return pack_pieces(
        tokenize_and_split(docs, tokenizer, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("pii", protect_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
