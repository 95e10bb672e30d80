"""Tests for storm feed parsing. All documents, including the malformed ones, are synthetic."""

from xml.etree import ElementTree

from surgecast.sources.storm_feed import (
    STORM_NAMESPACE,
    feed_advisories,
    feed_faults,
    watch_slots,
)
from tests.builders import NOON, feed, create_input_df, item, to_sorted_tuples, utc


def polls(spark, *bodies):
    return create_input_df(
        spark,
        "feed_polls",
        [(poll_id, "url", NOON, body) for poll_id, body in enumerate(bodies)],
    )


def test_parses_item_into_raw_row(spark):
    (row,) = feed_advisories(polls(spark, feed(item() + "after"))).toArrow().to_pylist()
    item_element = ElementTree.fromstring(row.pop("raw_xml"))
    assert item_element.findtext(f"{{{STORM_NAMESPACE}}}wind") == "45"
    assert row == {
        "poll_id": 0,
        "storm_id": "AL012026",
        "storm_name": "ALPHA",
        "status": "TROPICAL STORM ALPHA Advisory 1",
        "pub_date": "Tue, 04 Aug 2026 09:00:00 GMT",
        "lat": "28.5N",
        "lon": "93.0W",
        "wind_speed_kt": "45",
        "ingested_at": NOON,
    }


def test_parses_only_direct_child_items_of_first_channel(spark):
    base_feed = feed(
        item("A"),
        item("A"),
        f"<old>{item('nested')}</old>",
        item("idle", "There is NO Current Storm."),
    )
    body = base_feed.replace(
        "</rss>", f"<channel>{item('second')}</channel>{item('loose')}</rss>"
    )
    assert to_sorted_tuples(
        feed_advisories(polls(spark, body, feed())), "storm_id"
    ) == [("A",), ("A",)]


def test_element_text_is_unescaped_but_not_trimmed(spark):
    edge_case_item = "<item><guid> a&amp;b </guid><guid>later</guid><title><![CDATA[<b>]]>&#233;</title><wx:lat/></item>"
    advisories_df = feed_advisories(polls(spark, feed(edge_case_item, "<item/>")))
    assert to_sorted_tuples(advisories_df, "storm_id", "status", "lat", "lon") == [
        ("", "", "", ""),
        (" a&b ", "<b>é", "", ""),
    ]


def test_matches_elements_by_namespace_not_prefix(spark):
    other_prefix_feed = feed(item()).replace("wx", "storm")
    other_namespace_feed = feed(item()).replace(STORM_NAMESPACE, "urn:other")
    assert to_sorted_tuples(
        feed_advisories(polls(spark, other_prefix_feed, other_namespace_feed)),
        "poll_id",
        "lat",
    ) == [(0, "28.5N"), (1, "")]
    assert to_sorted_tuples(
        feed_advisories(polls(spark, other_namespace_feed), namespace="urn:other"),
        "lat",
    ) == [("28.5N",)]


def test_storm_name_is_word_before_first_advisory_token(spark):
    expected_names = {
        "Hurricane\tÉloïse   advisory 2 Advisory": "ÉLOÏSE",
        " Advisory 3 for ALPHA Advisory": "",
        "Advisory": "",
        "ALPHA Advisory: 4": "",
        "Tropical Weather Outlook": "",
    }
    advisories_df = feed_advisories(
        polls(spark, feed(*(item(title=title) for title in expected_names)))
    )
    assert (
        dict(to_sorted_tuples(advisories_df, "status", "storm_name")) == expected_names
    )


def test_invalid_documents_yield_error_reason_and_no_advisories(spark):
    expected_reasons = {
        None: "empty",
        " \t\n": "empty",
        "upstream timed out": "malformed",
        feed(item())[:-3]: "malformed",
        feed(item()) + "<more/>": "malformed",
        feed(item(title="R&D")): "malformed",
        f"<rss><channel>{item()}</channel></rss>": "malformed",
        '<!DOCTYPE r [<!ENTITY e SYSTEM "file:///nowhere">]><r><channel>&e;</channel></r>': "malformed",
        "<html><body><channel/></body></html>": "no_payload",
    }
    polls_df = polls(spark, *expected_reasons, feed(), feed(item()))
    assert (
        dict(to_sorted_tuples(feed_faults(polls_df), "body", "reason"))
        == expected_reasons
    )
    assert to_sorted_tuples(feed_advisories(polls_df), "poll_id") == [
        (len(expected_reasons) + 1,)
    ]


def test_deeply_nested_item_does_not_fail_job(spark):
    nested_item = item().replace("</item>", "<a>" * 5000 + "</a>" * 5000 + "</item>")
    ((storm_id, raw_xml),) = to_sorted_tuples(
        feed_advisories(polls(spark, feed(nested_item))), "storm_id", "raw_xml"
    )
    assert storm_id == "AL012026" and raw_xml.endswith(
        "<a>" * 5000 + "</a>" * 5000 + "</item>"
    )


def test_watch_triggers_only_on_in_season_advisories(spark):
    responses = [
        ("2026-05-31 23:59:59", feed(item())),
        ("2026-06-01 00:00:00", feed(item("A"), item("A"), item(""))),
        ("2026-06-01 05:59:59", feed(item("idle", "No current storm"), item("B"))),
        ("2026-06-01 03:00:00", None),
        ("2026-11-30 18:00:00", feed(item("idle", "No current storm"))),
    ]
    rows = [
        (poll_id, "url", utc(fetched_at), body)
        for poll_id, (fetched_at, body) in enumerate(responses)
    ]
    assert to_sorted_tuples(
        watch_slots(create_input_df(spark, "feed_polls", rows))
    ) == [
        (utc("2026-05-31 18:00"), 1, 1, 1, False, False),
        (utc("2026-06-01 00:00"), 3, 4, 2, True, True),
        (utc("2026-11-30 18:00"), 1, 0, 0, True, False),
    ]
