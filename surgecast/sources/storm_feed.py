"""Parse storm advisories from polled RSS documents.

Spark's ``from_xml`` matches prefixes instead of namespaces, accepts text after the root element and
cannot return an item's raw XML, while ``xpath`` fails the task on a malformed document. A small Python
function therefore splits each document into items; everything else uses column expressions.
"""

from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.functions.arrow import apply_in_batches
from surgecast.functions.text import WHITE_SPACE, is_blank
from surgecast.functions.times import (
    HOUR_SECONDS,
    periods_since_epoch,
    to_utc_date,
    week_of_instant,
)

STORM_NAMESPACE = "https://storms.example/ns"
# Title text of the single placeholder item in a feed with no active storms.
NO_STORM_PLACEHOLDER = "no current storm"
# First and last month of the hurricane season.
SEASON_MONTHS = (6, 11)
SLOT_HOURS = 6

# Maps each output column to its source element in an RSS item.
ITEM_ELEMENTS = {
    "storm_id": "guid",
    "status": "title",
    "pub_date": "pubDate",
    "lat": "wx:lat",
    "lon": "wx:lon",
    "wind_speed_kt": "wx:wind",
}
_ITEM_SCHEMA = (
    f"struct<{', '.join(f'{name}: string' for name in ITEM_ELEMENTS)}, raw_xml: string>"
)
_FEED_SCHEMA = f"struct<fault: string, items: array<{_ITEM_SCHEMA}>>"
# The namespace implicitly bound to the "xml" prefix.
_XML_NAMESPACE = "http://www.w3.org/XML/1998/namespace"


def split_feed(body: str | None, tags: dict[str, str], keep_xml: bool) -> dict:
    """Extract the text of the given tags from each channel item, or return a fault if no channel can be parsed."""
    try:
        channel = ElementTree.fromstring(body or "").find("channel")
    except ElementTree.ParseError:
        return {"fault": "malformed"}
    if channel is None:
        return {"fault": "no_payload"}
    return {
        "items": [
            {name: item.findtext(tag, "") for name, tag in tags.items()}
            | {"raw_xml": _serialise_item(item) if keep_xml else None}
            for item in channel.iterfind("item")
        ]
    }


def _serialise_item(item: ElementTree.Element) -> str:
    """Serialise an item as a standalone XML document, using an explicit stack to avoid the recursion limit."""
    prefixes = {}

    def qualify_name(name: str) -> str:
        uri, _, local_name = name.removeprefix("{").rpartition("}")
        if uri == _XML_NAMESPACE:
            return f"xml:{local_name}"
        return (
            f"{prefixes.setdefault(uri, f'ns{len(prefixes)}')}:{local_name}"
            if uri
            else local_name
        )

    item.tail = None
    fragments, stack = [], [item]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
            continue
        tag = qualify_name(node.tag)
        attributes = "".join(
            f" {qualify_name(name)}={quoteattr(value)}" for name, value in node.items()
        )
        fragments += [f"<{tag}", f"{attributes}>{escape(node.text or '')}"]
        stack += [f"</{tag}>{escape(node.tail or '')}", *reversed(node)]
    fragments[0] += "".join(
        f" xmlns:{prefix}={quoteattr(uri)}" for uri, prefix in prefixes.items()
    )
    return "".join(fragments)


def _parse_feed_body(
    columns: list[str], namespace: str, keep_xml: bool = False
) -> Column:
    tags = {
        name: ITEM_ELEMENTS[name].replace("wx:", f"{{{namespace}}}") for name in columns
    }
    return apply_in_batches(
        split_feed, F.col("body"), _FEED_SCHEMA, tags=tags, keep_xml=keep_xml
    )


def _is_advisory(title: Column) -> Column:
    return ~F.lower(title).contains(NO_STORM_PLACEHOLDER)


def storm_name(title: Column) -> Column:
    """Return the upper-cased word before the first "advisory" in a title, or an empty string if there is none."""
    words = F.split(F.upper(title), f"[{WHITE_SPACE}]+")
    return F.coalesce(
        F.get(words, (F.array_position(words, "ADVISORY") - 2).cast("int")), F.lit("")
    )


def feed_advisories(
    polls: DataFrame, namespace: str = STORM_NAMESPACE, keep_xml: bool = True
) -> DataFrame:
    """Return one bronze row per advisory item. Values stay raw strings; invalid documents produce no rows.

    Serialising ``raw_xml`` is slower than parsing, so it is left null unless ``keep_xml`` is set.
    """
    feeds = polls.withColumn(
        "feed", _parse_feed_body(list(ITEM_ELEMENTS), namespace, keep_xml)
    )
    return (
        feeds.select(
            "poll_id", F.inline("feed.items"), F.col("fetched_at").alias("ingested_at")
        )
        .filter(_is_advisory(F.col("status")))
        .withColumn("storm_name", storm_name(F.col("status")))
    )


def feed_faults(polls: DataFrame) -> DataFrame:
    """Return the polls whose document cannot be ingested, with a ``reason`` column."""
    feeds = polls.withColumn("feed", _parse_feed_body([], STORM_NAMESPACE))
    reason = F.when(is_blank(F.col("body")), "empty").otherwise(F.col("feed.fault"))
    return feeds.withColumn("reason", reason).drop("feed").filter("reason IS NOT NULL")


def watch_slots(polls: DataFrame, slot_hours: int = SLOT_HOURS) -> DataFrame:
    """Count polls, advisories and storms per time slot, and flag the slots that trigger a refresh.

    Any advisory seen during the hurricane season triggers a refresh.
    """
    slot_seconds = slot_hours * HOUR_SECONDS
    feeds = polls.withColumn(
        "feed", _parse_feed_body(["storm_id", "status"], STORM_NAMESPACE)
    )
    advisories = F.filter("feed.items", lambda item: _is_advisory(item["status"]))
    exploded = feeds.select(
        F.timestamp_seconds(
            periods_since_epoch(F.col("fetched_at"), slot_seconds) * slot_seconds
        ).alias("slot_start"),
        F.posexplode_outer(advisories["storm_id"]).alias("place", "storm_id"),
    )
    slots = exploded.groupBy("slot_start").agg(
        F.count_if(F.zeroifnull("place") == 0).alias("polls"),
        F.count("place").alias("items"),
        F.count_distinct(F.nullif("storm_id", F.lit(""))).alias("storms"),
    )
    in_season = F.month(to_utc_date(F.col("slot_start"))).between(*SEASON_MONTHS)
    return slots.withColumns(
        {"in_season": in_season, "triggered": in_season & (F.col("items") > 0)}
    )


def summarise_poll_outcomes(polls: DataFrame) -> DataFrame:
    """Count the polls that failed, found no storm or returned advisories, per feed and week.

    Broken feeds and feeds with no active storms both ingest zero rows; this summary distinguishes them.
    """
    feeds = polls.withColumn("feed", _parse_feed_body(["status"], STORM_NAMESPACE))
    has_advisories = F.exists("feed.items", lambda item: _is_advisory(item["status"]))
    return (
        feeds.select("feed_url", "fetched_at", has_advisories.alias("reports"))
        .groupBy("feed_url", week_of_instant(F.col("fetched_at")).alias("week"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(F.isnull("reports")).alias("failed_polls"),
            F.count_if(~F.col("reports")).alias("idle_polls"),
            F.count_if("reports").alias("reporting_polls"),
            F.max(F.when(F.isnotnull("reports"), F.col("fetched_at"))).alias(
                "last_sound_poll_at"
            ),
        )
    )
