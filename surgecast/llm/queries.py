"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.lake.folders import create_scratch_folder
from surgecast.llm.byte_pairs import BytePairEncoding
from surgecast.llm.columns import text_or_empty
from surgecast.llm.exact_dedup import DigestIndex, find_exact_duplicates
from surgecast.llm.inputs import get_pseudonym_key, read_table, get_tokenizer_path
from surgecast.llm.near_dedup import SimilarityConfig, find_near_duplicates
from surgecast.llm.packing import tokenize_and_split, pack_pieces
from surgecast.llm.pseudonyms import pseudonymize_text
from surgecast.llm.quality import evaluate_quality
from surgecast.llm.repeats import remove_repeats
from surgecast.llm.sharding import assign_shards
from surgecast.llm.token_files import read_token_files, write_token_files
from surgecast.llm.tokenizing import DocumentTokenizer
from surgecast.llm.warc import read_archives, resolve_revisits, write_archives

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
INDEX_LOAD_BATCHES = 2
TOKENIZER = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
FILE_END_ID = 0
SEQUENCE_END_ID = 2
SEQUENCE_TOKENS = 1024


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more and return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balanced by row count and stratified by source."""
    text_bytes = text_or_empty().cast("binary")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    # Shards are balanced by row count, so assignments are not stable when the number of shards changes.
    metadata_columns = {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    sharded = assign_shards(doc_stats, SHARDS).withColumns(metadata_columns)
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from ``labels``."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "rejected_by"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a new digest index and map each to the document retained from its duplicate group."""
    index = DigestIndex(spark, create_scratch_folder(spark, "digest-index"))
    duplicates = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), index, batches=INDEX_LOAD_BATCHES
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the count and types of the replaced values."""
    result = pseudonymize_text(F.col("text"), get_pseudonym_key(spark))
    pseudonymized = read_table(spark, data_dir, "documents").select(
        "doc_id", F.inline(F.array(result))
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("kinds").cast("long").alias("n_replaced"), "kinds"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read them back and return each page's record."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return resolve_revisits(read_archives(spark, folder))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's location and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    tokenizer = DocumentTokenizer.from_file(get_tokenizer_path(TOKENIZER), FILE_END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% Jaccard similarity threshold on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    encoded = BytePairEncoding.from_file(get_tokenizer_path(RANKS_FILE)).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's position and token id checksum."""
    tokenizer = DocumentTokenizer.from_file(
        get_tokenizer_path(TOKENIZER), SEQUENCE_END_ID
    )
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), tokenizer, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
