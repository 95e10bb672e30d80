"""Parse the historical track archive: text files in which a header line precedes each storm's track lines.

AL092026,              ALPHA,      2,
20260804, 0600,  , TS, 24.1N,  87.3W,  45, 1002, ...
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.functions.text import WHITE_SPACE, is_blank, strip, to_int
from surgecast.lake.folders import materialize
from surgecast.operators.keyed import deduplicate_by_key
from surgecast.operators.ordered import (
    Ordering,
    compute_partition_offsets,
    with_running_aggregate,
)

# Storm ids start with their basin: Atlantic, eastern Pacific or central Pacific.
BASINS = ("AL", "EP", "CP")
# The archive's sentinel for a missing wind speed, and the default for a blank storm name.
MISSING_WIND = "-999"
UNNAMED_STORM = "UNNAMED"
# Matches a link to an archive release on a mirror's index page.
RELEASE_LINK_PATTERN = r'href="(besttrack-1851-[0-9]{4}-[0-9]+\.txt)"'

HEADER_FIELDS = ("storm_id", "storm_name", "declared_lines")
TRACK_FIELDS = ("day", "time", "mark", "status", "lat", "lon", "wind_speed_kt")
LINES_PER_SLICE = 4096

_HEADER_PATTERN = rf"\A[{WHITE_SPACE}]*+({'|'.join(BASINS)})[^,]*+,[^,]*+,"


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with per-file line numbers, regardless of how Spark splits them across tasks.

    ``file_name`` is the file's full path and ``fetched_at`` is its modification time.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    materialized = materialize(lines, "archive-lines")
    return materialized.join(
        compute_partition_offsets(materialized, ["file_name"]), ["file_name", "_part"]
    ).select(
        "file_name",
        (F.col("_place") + F.col("_shift") + 1).alias("line_no"),
        "line_text",
        "fetched_at",
    )


def _fields(parts: Column, names: tuple[str, ...]) -> list[Column]:
    return [strip(F.get(parts, index)).alias(name) for index, name in enumerate(names)]


def _attach_block_headers(lines: DataFrame, lines_per_slice: int) -> DataFrame:
    """Return non-blank lines with their ``kind``, track fields and forward-filled block ``header``."""
    text = F.col("line_text")
    parts = F.split(text, ",", len(TRACK_FIELDS) + 1)
    kind = (
        F.when(text.rlike(_HEADER_PATTERN), "header")
        .when(F.size("parts") >= len(TRACK_FIELDS), "track")
        .when(is_blank(text), "blank")
        .otherwise("short")
    )
    # Split header text separately so that the header-only pass does not have to split track lines.
    parsed_header = F.when(
        text.rlike(_HEADER_PATTERN), F.struct("line_no", *_fields(parts, HEADER_FIELDS))
    )
    classified = lines.withColumn("parts", parts).select(
        "file_name",
        "line_no",
        "fetched_at",
        kind.alias("kind"),
        parsed_header.alias("own"),
        *_fields(F.col("parts"), TRACK_FIELDS),
    )
    line_ordering = Ordering(
        ["file_name"], ["line_no"], F.floor(F.col("line_no") / lines_per_slice)
    )
    forward_filled = with_running_aggregate(
        classified, line_ordering, "above", F.col("own"), F.max
    )
    return forward_filled.withColumn("header", F.coalesce("own", "above")).filter(
        "kind != 'blank'"
    )


def parse_archive_observations(
    lines: DataFrame, lines_per_slice: int = LINES_PER_SLICE
) -> DataFrame:
    """Return one bronze row per track line that has a wind speed and a preceding header in the same file."""
    tracks = _attach_block_headers(lines, lines_per_slice).filter(
        (F.col("kind") == "track")
        & F.col("header").isNotNull()
        & (F.col("wind_speed_kt") != MISSING_WIND)
    )
    padded_time = F.lpad("time", F.greatest(F.length("time"), F.lit(4)), "0")
    return tracks.select(
        "file_name",
        "line_no",
        "header.storm_id",
        F.coalesce(
            F.nullif("header.storm_name", F.lit("")), F.lit(UNNAMED_STORM)
        ).alias("storm_name"),
        "status",
        F.concat_ws(" ", "day", padded_time).alias("pub_date"),
        "lat",
        "lon",
        "wind_speed_kt",
        F.col("fetched_at").alias("ingested_at"),
    )


def audit_blocks(lines: DataFrame, lines_per_slice: int = LINES_PER_SLICE) -> DataFrame:
    """Compare each header's declared line count with the actual number of track lines in its block.

    Lines before a file's first header are reported as a block without a header.
    """
    is_track = F.col("kind") == "track"
    return (
        _attach_block_headers(lines, lines_per_slice)
        .groupBy(
            "file_name",
            F.col("header.line_no").alias("header_line"),
            "header.storm_id",
            "header.declared_lines",
        )
        .agg(
            F.count_if(is_track).alias("track_lines"),
            F.count_if(is_track & (F.col("wind_speed_kt") == MISSING_WIND)).alias(
                "missing_wind_lines"
            ),
            F.count_if(F.col("kind") == "short").alias("short_lines"),
        )
        .withColumn("declared_lines", to_int(F.col("declared_lines")))
        .withColumn(
            "complete", F.col("declared_lines").eqNullSafe(F.col("track_lines"))
        )
    )


def detect_release_changes(
    listings: DataFrame, link_pattern: str = RELEASE_LINK_PATTERN
) -> DataFrame:
    """Return the latest release linked from each fetched index page, with a ``changed`` flag.

    Each release is compared with the last one seen on the same mirror, ignoring pages without links.
    """
    # Pages are much larger than the extracted fields, so materialize the result to scan them only once.
    releases = materialize(
        listings.withColumn(
            "files", F.regexp_extract_all("html", F.lit(link_pattern))
        ).select(
            "listing_id",
            "page_url",
            "fetched_at",
            F.zeroifnull(F.array_size("files")).alias("links"),
            F.concat("page_url", F.array_max("files")).alias("latest_url"),
        ),
        "releases",
    )
    order_columns = ["fetched_at", "listing_id"]
    mirror_ordering = Ordering(["page_url"], order_columns)
    latest_url = F.col("latest_url")
    previous_url = F.col("last_seen.latest_url")
    observed_release = F.when(
        latest_url.isNotNull(), F.struct(*order_columns, latest_url)
    )
    return with_running_aggregate(
        releases, mirror_ordering, "last_seen", observed_release, F.max
    ).select(
        "listing_id",
        "page_url",
        "links",
        latest_url,
        previous_url.alias("previous_url"),
        (latest_url.isNotNull() & ~latest_url.eqNullSafe(previous_url)).alias(
            "changed"
        ),
    )


def get_latest_file_name(lines: DataFrame) -> str | None:
    """Return the name of the most recently fetched archive file, or None if there are no files."""
    return lines.agg(F.max(F.struct("fetched_at", "file_name")).file_name).first()[0]


def check_release_updates(
    listings: DataFrame,
    file_in_use: str | None,
    link_pattern: str = RELEASE_LINK_PATTERN,
) -> DataFrame:
    """Compare the latest release on each mirror's most recent index page with the file in use.

    Names are compared lexicographically. Any difference sets ``update_url``, since a release can be withdrawn.
    """
    latest_link = F.array_max(F.regexp_extract_all("html", F.lit(link_pattern)))
    releases = listings.select(
        "page_url", "listing_id", "fetched_at", latest_link.alias("latest_file")
    )
    latest_file = F.col("latest_file")
    current_file = F.lit(file_in_use).cast("string")
    status = (
        F.when(latest_file.isNull(), "no_file")
        .when(latest_file == current_file, "current")
        .when(latest_file < current_file, "older")
        .otherwise("newer")
    )
    update_url = F.when(
        ~latest_file.eqNullSafe(current_file), F.concat("page_url", latest_file)
    )
    latest_pages = deduplicate_by_key(
        releases, ["page_url"], ["fetched_at", "listing_id"]
    ).drop("fetched_at")
    return latest_pages.withColumns(
        {"file_in_use": current_file, "status": status, "update_url": update_url}
    )
