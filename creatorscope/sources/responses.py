"""Parsers for the collected API response logs.

Each log holds one row per request: a request key, ``requested_at``,
``status_code`` and the JSON text in ``body``. A request may be replayed,
which repeats the whole row; replays are one request. The body schemas are
declared, so parsing never infers types; counters arrive as quoted
integers and are declared as strings, then cast.

A request is *parsed* when its status is 200 and its body is a JSON object.
A parsed request whose expected array is absent, null or empty yields no
rows but still counts as a request. Everything else is quarantined with a
reason: ``status``, ``null_body``, ``unparsable`` or ``empty``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorscope.functions.text import iso_date

#: A field of the item that :func:`parse_body` puts after each body.
AFTER_BODY = "after_body"

_S = T.StringType()

VIDEO_SEARCH_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StructType([T.StructField("videoId", _S)])),
                        T.StructField(
                            "snippet",
                            T.StructType(
                                [
                                    T.StructField("publishedAt", _S),
                                    T.StructField("channelId", _S),
                                    T.StructField("title", _S),
                                    T.StructField("channelTitle", _S),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

CHANNEL_STATS_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "statistics",
                            T.StructType(
                                [
                                    T.StructField("viewCount", _S),
                                    T.StructField("subscriberCount", _S),
                                    T.StructField("hiddenSubscriberCount", _S),
                                    T.StructField("videoCount", _S),
                                ]
                            ),
                        )
                    ]
                )
            ),
        ),
    ]
)

WEB_SEARCH_BODY = T.StructType(
    [
        T.StructField(
            "organic_results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("title", _S),
                        T.StructField("snippet", _S),
                        T.StructField("link", _S),
                    ]
                )
            ),
        ),
    ]
)

HITS_COLUMNS = [
    "request_id",
    "query_idx",
    "query",
    "requested_at",
    "position",
    "video_id",
    "channel_id",
    "channel_name",
    "video_title",
    "published_at",
]

WEB_RESULT_COLUMNS = [
    "request_id",
    "kind",
    "query_idx",
    "name",
    "query",
    "requested_at",
    "position",
    "url",
    "title",
    "snippet",
]

CHANNEL_STATS_COLUMNS = [
    "channel_id",
    "subscriber_count",
    "video_count",
    "channel_views",
    "hidden_subscribers",
    "requested_at",
    "request_id",
]


def _read_object(body: Column, schema: T.StructType) -> Column:
    """``body`` as a struct if it is one valid JSON object and nothing else, else NULL.

    The parser stops after the first value and ignores what follows. So the
    body is read as the first of two items, and counts if the second, which
    is known, is found right after it.
    """
    both = T.ArrayType(T.StructType([*schema.fields, T.StructField(AFTER_BODY, T.BooleanType())]))
    text = F.concat(F.lit("["), body, F.lit(f', {{"{AFTER_BODY}": true}}]'))
    read = F.from_json(text, both, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(read) == 2) & F.get(read, 1)[AFTER_BODY], F.get(read, 0))


def parse_body(log: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``parsed`` (the body's list of items, in a struct) and ``parsed_ok``.

    ``parsed_ok`` is true for status 200 with a body that is one valid JSON
    object. If some item has another shape than ``schema``, the list is read
    item by item, so that an odd item spoils only itself.
    """
    (items,) = schema.fields
    body = F.when((F.col("status_code") == 200) & F.col("body").rlike(r"^\s*\{"), F.col("body"))
    whole = _read_object(body, schema)
    loose = _read_object(body, T.StructType([T.StructField(items.name, T.StringType())]))[items.name]
    each = F.transform(F.from_json(loose, T.ArrayType(T.StringType())), lambda x: F.from_json(x, items.dataType.elementType))
    parsed = F.when(whole.isNotNull(), F.struct(F.coalesce(whole[items.name], each).alias(items.name)))
    return log.withColumn("parsed", parsed).withColumn("parsed_ok", F.col("parsed").isNotNull())


def quarantine_reason(array_field: str) -> Column:
    """Why a parsed-or-not request cannot be used; NULL when it is usable.

    Must be evaluated on the output of :func:`parse_body`.
    """
    arr = F.col(f"parsed.{array_field}")
    return (
        F.when(F.col("status_code") != 200, F.lit("status"))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(~F.col("parsed_ok"), F.lit("unparsable"))
        .when(arr.isNull() | (F.size(arr) == 0), F.lit("empty"))
    )


def quarantine(log: DataFrame, schema: T.StructType, array_field: str, source: str) -> DataFrame:
    """One row per unusable distinct request: ``source, request_id, status_code, reason``."""
    return (
        parse_body(log.select("request_id", "status_code", "body"), schema)
        .select(
            F.lit(source).alias("source"),
            "request_id",
            "status_code",
            quarantine_reason(array_field).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["request_id"])
    )


def video_search_hits(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Topic-search hits: one row per returned video of each parsed request.

    Items without a video id (playlists, channels) are skipped but keep their
    index, so ``position`` is the item's zero-based place in the response.
    Replayed requests are collapsed by ``(request_id, position)`` after
    parsing, so only the narrow hit columns are shuffled; a stream that has
    already dropped replayed request ids passes ``dedupe=False``.
    """
    parsed = parse_body(
        log.select("request_id", "query_idx", "query", "requested_at", "status_code", "body"), VIDEO_SEARCH_BODY
    ).where("parsed_ok")
    items = parsed.select(
        "request_id",
        "query_idx",
        "query",
        "requested_at",
        F.posexplode(F.col("parsed.items")).alias("position", "item"),
    )
    hits = (
        items.where(F.col("item.id.videoId").isNotNull())
        .select(
            F.col("request_id").cast("long").alias("request_id"),
            F.col("query_idx").cast("long").alias("query_idx"),
            "query",
            "requested_at",
            F.col("position").cast("long").alias("position"),
            F.col("item.id.videoId").alias("video_id"),
            F.col("item.snippet.channelId").alias("channel_id"),
            F.col("item.snippet.channelTitle").alias("channel_name"),
            F.col("item.snippet.title").alias("video_title"),
            iso_date(F.col("item.snippet.publishedAt")).alias("published_at"),
        )
    )
    return hits.dropDuplicates(["request_id", "position"]) if dedupe else hits


def _counter(c: Column) -> Column:
    return F.coalesce(c.try_cast("long"), F.lit(0).cast("long"))


def channel_stat_responses(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every parsed statistics response, one row per request.

    Counters are read from the first item's ``statistics``; an absent
    counter, absent statistics or an empty item list reads as 0. Replays are
    collapsed when ``dedupe`` is set; callers that only take a maximum per
    channel skip that shuffle, since a replay cannot change a maximum.
    """
    parsed = parse_body(
        log.select("request_id", "channel_id", "requested_at", "status_code", "body"), CHANNEL_STATS_BODY
    ).where("parsed_ok")
    stats = F.get(F.col("parsed.items"), 0).getField("statistics")
    out = parsed.select(
        F.col("request_id").cast("long").alias("request_id"),
        "channel_id",
        "requested_at",
        (F.coalesce(F.size(F.col("parsed.items")), F.lit(-1)) > 0).alias("has_item"),
        _counter(stats.getField("subscriberCount")).alias("subscriber_count"),
        _counter(stats.getField("videoCount")).alias("video_count"),
        _counter(stats.getField("viewCount")).alias("channel_views"),
        F.coalesce(F.lower(stats.getField("hiddenSubscriberCount")) == "true", F.lit(False)).alias(
            "hidden_subscribers"
        ),
    )
    return out.dropDuplicates(["request_id"]) if dedupe else out


def latest_channel_stats(responses: DataFrame) -> DataFrame:
    """Latest parsed statistics response per channel (ties to larger request_id).

    ``max`` over a struct led by ``(requested_at, request_id)`` is combined on
    the map side, so the busiest channel never gathers in one task.
    """
    latest = responses.groupBy("channel_id").agg(
        F.max(
            F.struct(
                "requested_at",
                "request_id",
                "subscriber_count",
                "video_count",
                "channel_views",
                "hidden_subscribers",
            )
        ).alias("s")
    )
    return latest.select(
        "channel_id",
        F.col("s.subscriber_count").alias("subscriber_count"),
        F.col("s.video_count").alias("video_count"),
        F.col("s.channel_views").alias("channel_views"),
        F.col("s.hidden_subscribers").alias("hidden_subscribers"),
        F.col("s.requested_at").alias("requested_at"),
        F.col("s.request_id").alias("request_id"),
    )


def web_search_requests(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parsed web-search requests (one row each), with their result arrays.

    A replayed request repeats its kind and name too. With those among the
    keys, a later filter on either reaches the scan, before any parsing.
    """
    requests = (
        parse_body(
            log.select("request_id", "kind", "query_idx", "name", "query", "requested_at", "status_code", "body"),
            WEB_SEARCH_BODY,
        )
        .where("parsed_ok")
        .select(
            F.col("request_id").cast("long").alias("request_id"),
            "kind",
            F.col("query_idx").cast("long").alias("query_idx"),
            "name",
            "query",
            "requested_at",
            F.col("parsed.organic_results").alias("results"),
        )
    )
    return requests.dropDuplicates(["request_id", "kind", "name"]) if dedupe else requests


def web_search_results(requests: DataFrame) -> DataFrame:
    """One row per organic result of the parsed requests, in array order.

    Absent ``link``, ``title`` or ``snippet`` become the empty string.
    """
    rows = requests.select(
        "request_id",
        "kind",
        "query_idx",
        "name",
        "query",
        "requested_at",
        F.posexplode(F.col("results")).alias("position", "r"),
    )
    return rows.select(
        "request_id",
        "kind",
        "query_idx",
        "name",
        "query",
        "requested_at",
        F.col("position").cast("long").alias("position"),
        F.coalesce(F.col("r.link"), F.lit("")).alias("url"),
        F.coalesce(F.col("r.title"), F.lit("")).alias("title"),
        F.coalesce(F.col("r.snippet"), F.lit("")).alias("snippet"),
    )


def web_search_hits(log: DataFrame) -> DataFrame:
    """Web-search results straight from the log: one row per organic result."""
    return web_search_results(web_search_requests(log))
