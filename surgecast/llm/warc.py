"""Read and write deduplicated WARC archives, storing each payload once and its duplicates as revisit records."""

import datetime
import string
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.lake.folders import qualify_uri, materialize, staged
from surgecast.llm.columns import text_or_empty
from surgecast.llm.groups import with_group_aggregates
from surgecast.llm.tasks import CHUNK_ELEMENTS, create_file, map_partitions, open_file
from surgecast.llm.warc_records import (
    PAGE_ID_HEADER,
    build_warcinfo_record,
    build_page_record,
    read_records,
)

ARCHIVE_BYTES = 10**9
_MANIFEST_SCHEMA = "name string, records long, bytes long"
_HEADER_FIELDS = {
    "page_id": PAGE_ID_HEADER,
    "url": "WARC-Target-URI",
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to_record": "WARC-Refers-To",
    "stated_digest": "WARC-Payload-Digest",
}
# Maximum number of payloads converted to Python objects at a time.
_PAGE_BATCH_SIZE = 64


def _with_digest(df: DataFrame) -> DataFrame:
    """Add ``payload_bytes`` and ``payload_digest``, the SHA-1 of ``payload`` base32-encoded in 40-bit chunks."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(hex_digest, 1 + 10 * i, 10), 16, 32), 8, "0")
            for i in range(4)
        )
        return F.translate(
            F.concat(*chunks),
            (string.digits + string.ascii_uppercase)[:32],
            string.ascii_uppercase + "234567",
        )

    hashed_df = df.withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha1("payload"),
        }
    )
    return hashed_df.withColumn(
        "payload_digest", hex_to_base32(F.col("payload_digest"))
    )


def _find_revisits(headers_df: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return the headers of duplicate pages, with ``original`` set to the page that stores the payload."""
    eligible_df = headers_df.filter(F.col("payload_bytes") >= min_payload_bytes)
    linked_df = with_group_aggregates(
        eligible_df,
        "payload_digest",
        "page_id",
        {"original": (F.max, F.struct("page_id", "url"))},
    )
    return linked_df.filter(F.struct("page_id", "url") != F.col("original"))


def _write_partition_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator:
    page_batches = (
        batch.slice(offset, _PAGE_BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _PAGE_BATCH_SIZE)
    )
    records = (
        build_page_record(page, date)
        for page_batch in page_batches
        for page in page_batch.to_pylist()
    )
    for first_record in records:
        # Each task attempt uses unique file names; only the attempt that Spark commits is listed in the manifest.
        name = f"{uuid.uuid4().hex}.warc.gz"
        with create_file(f"{folder}/{name}") as archive:
            record_count, bytes_written = 0, archive.write(
                build_warcinfo_record(name, date)
            )
            for record in chain([first_record], records):
                record_count += 1
                bytes_written += archive.write(record)
                if bytes_written >= archive_bytes:
                    break
        yield [name], [record_count], [bytes_written]


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    min_payload_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id, url, html`` to ``.warc.gz`` files, listed in ``manifest``.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the page with the largest ``page_id`` is
    written as a response and the others as revisits. Only headers are shuffled by digest. All records get
    newly computed ids, digests and lengths, and are dated ``captured_at`` (default: now).

    Null html becomes an empty payload, and long html is not truncated. A null URL is written as
    ``about:blank``; invalid URI characters are percent-encoded. Null ids have the lowest priority, and
    ties go to the greater URL. Duplicate rows produce duplicate records. Empty input produces no
    archives, and other columns are ignored.
    """
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    captures_df = _with_digest(payloads_df).withColumn(
        "capture", F.struct("page_id", "url", "payload_digest")
    )
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = partial(
        _write_partition_archives,
        folder=qualify_uri(pages_df.sparkSession, folder),
        date=date,
        archive_bytes=archive_bytes,
    )
    with (
        staged(captures_df.drop("payload"), "headers") as headers_df,
        staged(
            _find_revisits(headers_df, min_payload_bytes), "revisits"
        ) as revisits_df,
    ):
        responses_df = captures_df.join(
            revisits_df.select("capture"), "capture", "left_anti"
        )
        records_df = responses_df.unionByName(
            revisits_df, allowMissingColumns=True
        ).drop("capture")
        map_partitions(records_df, writer, _MANIFEST_SCHEMA).write.json(
            f"{folder}/manifest"
        )


def _read_archive(uri: str) -> Iterator:
    rows, buffered_bytes = [], 0
    with open_file(uri) as archive:
        for fields, payload in read_records(archive):
            if fields["WARC-Type"] in ("response", "revisit"):
                rows.append(
                    (
                        *map(fields.get, _HEADER_FIELDS.values()),
                        payload if fields["WARC-Type"] == "response" else None,
                    )
                )
                buffered_bytes += int(fields["Content-Length"])
            if buffered_bytes >= CHUNK_ELEMENTS:
                yield zip(*rows, strict=True)
                rows, buffered_bytes = [], 0
    if rows:
        yield zip(*rows, strict=True)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records in a folder. Each archive is streamed by a single task.

    ``payload`` and the derived ``payload_bytes`` and ``payload_digest`` columns are null for revisits.
    """
    uri = qualify_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        return (
            columns
            for batch in batches
            for name in batch["name"].to_pylist()
            for columns in _read_archive(f"{uri}/{name}")
        )

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/manifest")
    schema = ", ".join(
        [*(f"{name} string" for name in _HEADER_FIELDS), "payload binary"]
    )
    records_df = map_partitions(
        manifest_df.repartition(max(manifest_df.count(), 1)), read_partition, schema
    )
    parsed_cols = {
        "page_id": F.col("page_id").cast("long"),
        "stated_digest": F.substring_index("stated_digest", ":", -1),
    }
    return _with_digest(records_df.withColumns(parsed_cols))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join records from :func:`read_archives` to their response by digest, without shuffling payloads.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the stored payload, ``record_type``
    and ``refers_to`` (the response's page id, for revisits). Revisits with no matching response
    are kept, with nulls in the columns that come from the response.
    """
    headers_df = materialize(
        records_df.drop("payload", "url", "record_id", "refers_to_record"), "headers"
    )
    is_response = F.col("record_type") == "response"
    response_struct = F.when(
        is_response, F.struct("page_id", "payload_bytes", "payload_digest")
    )
    linked_df = with_group_aggregates(
        headers_df, "stated_digest", "page_id", {"response": (F.max, response_struct)}
    )
    resolved_response = F.coalesce(response_struct, "response")
    return linked_df.select(
        "page_id",
        resolved_response.payload_bytes.alias("payload_bytes"),
        resolved_response.payload_digest.alias("payload_digest"),
        "record_type",
        F.when(~is_response, resolved_response.page_id).alias("refers_to"),
    )
