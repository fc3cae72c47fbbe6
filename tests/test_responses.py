"""Fixed expected rows for awkward response bodies (all made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from creatorscope.sources import responses

WHEN = dt.datetime(2025, 1, 2)
GOOD = '{"id": {"videoId": "v1"}, "snippet": {"channelId": "c1", "title": "t", "channelTitle": "n", "publishedAt": "2025-01-01T00:00:00Z"}}'


def _video_log(spark, bodies):
    rows = [(i, 0, "q", WHEN, 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, query_idx long, query string, requested_at timestamp, status_code int, body string")


@pytest.mark.parametrize("odd", ['{"id": "pl"}', '"text"', "7", '{"id": {"videoId": null}}', '{"snippet": []}'])
def test_odd_item_spoils_only_itself(spark, odd):
    log = _video_log(spark, [f'{{"items": [{odd}, {GOOD}]}}'])
    assert [(r.position, r.video_id, r.channel_id) for r in responses.video_search_hits(log).collect()] == [(1, "v1", "c1")]


def test_reasons_of_unusable_bodies(spark):
    bodies = ["", "  ", "[]", "[1]", "null", '{"items": [', None, "{}", '{"items": []}', '{"items": "x"}', f'{{"items": [{GOOD}]}}']
    found = responses.quarantine(_video_log(spark, bodies), responses.VIDEO_SEARCH_BODY, "items", "videos").collect()
    assert {r.request_id: r.reason for r in found} == {
        0: "unparsable", 1: "unparsable", 2: "unparsable", 3: "unparsable", 4: "unparsable", 5: "unparsable",
        6: "null_body", 7: "empty", 8: "empty", 9: "empty",
    }


def test_blank_response_does_not_replace_channel_statistics(spark):
    body = '{"items": [{"id": "c1", "statistics": {"subscriberCount": "70", "viewCount": "5"}}]}'
    rows = [(1, "c1", WHEN, 200, body), (2, "c1", WHEN + dt.timedelta(days=1), 200, "")]
    log = spark.createDataFrame(rows, "request_id long, channel_id string, requested_at timestamp, status_code int, body string")
    latest = responses.latest_channel_stats(responses.channel_stat_responses(log)).collect()
    assert [(r.channel_id, r.subscriber_count, r.channel_views) for r in latest] == [("c1", 70, 5)]


def test_blank_search_does_not_count_as_a_request(spark):
    body = '{"organic_results": [{"link": "https://www.prolink.example/in/a", "title": "A"}]}'
    rows = [(1, "profile", None, "A", "q", WHEN, 200, body), (2, "profile", None, "A", "q", WHEN, 200, " ")]
    schema = "request_id long, kind string, query_idx long, name string, query string, requested_at timestamp, status_code int, body string"
    assert [r.request_id for r in responses.web_search_requests(spark.createDataFrame(rows, schema)).collect()] == [1]


VIDEO = f'{{"items": [{GOOD}]}}'
CHANNEL = '{"items": [{"id": "c1", "statistics": {"subscriberCount": "70"}}]}'
WEB = '{"organic_results": [{"link": "https://www.prolink.example/in/a", "title": "A"}]}'
#: Made-up ways in which a body is more, less or other than one JSON object.
SPOILT = ["{} x", "{}]", "{}}}", "{}{}", "{}, {}", "{}\n{}", "[{}]", '{}, "x"]', "x{}"]


def _spoilt(good: str) -> list[str]:
    return [form.replace("{}", good).replace("}}}}", "}}}") for form in SPOILT] + [good.replace('"', "'"), good[:-1]]


@pytest.mark.parametrize(("good", "schema", "items"), [(VIDEO, responses.VIDEO_SEARCH_BODY, "items"), (CHANNEL, responses.CHANNEL_STATS_BODY, "items"), (WEB, responses.WEB_SEARCH_BODY, "organic_results")])
def test_only_one_valid_object_counts_as_parsed(spark, good, schema, items):
    bodies = [good, f" \n{good}\t ", *_spoilt(good)]
    log = _video_log(spark, bodies)
    assert [r.request_id for r in responses.parse_body(log, schema).where("parsed_ok").orderBy("request_id").collect()] == [0, 1]
    found = responses.quarantine(log, schema, items, "log").collect()
    assert {r.request_id: r.reason for r in found} == dict.fromkeys(range(2, len(bodies)), "unparsable")
