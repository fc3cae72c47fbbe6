"""Local search over the catalogue and the crawled pages.

A query is a structured row: required ``phrases`` (each must occur as
consecutive tokens), ranking ``terms`` (relevance is the number of distinct
terms present) and, for pages, a ``site`` substring the URL must contain.

Matching avoids a cross join of documents and queries. Each query gets an
anchor token (the first token of its first phrase); documents are exploded
into their distinct tokens and equi-joined to the queries on the anchor.
Only documents sharing the anchor reach the exact phrase test. The query
list is small, so Catalyst broadcasts it after checking its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import config
from creatorscope.functions.text import phrase_in_tokens, term_count, tokenize, utc_date
from creatorscope.operators.latest import upsert_web_pages
from creatorscope.session import materialise


def published_after(catalog: DataFrame, since: dt.date = config.PUBLISHED_SINCE) -> DataFrame:
    """Catalogue videos whose UTC publication date is on or after ``since``.

    The bound is an instant (midnight UTC), so the filter is pushed to the
    Parquet scan and does not depend on the session time zone.
    """
    bound = dt.datetime.combine(since, dt.time(), tzinfo=dt.timezone.utc)
    return catalog.where(F.col("published_at") >= F.lit(bound)).select(
        "video_id", "channel_id", "title", "published_at"
    )


def prepare_queries(queries: DataFrame) -> DataFrame:
    """Tokenise each query's phrases and pick its anchor token."""
    phrase_tokens = F.transform("phrases", lambda p: tokenize(p))
    return (
        queries.withColumn("phrase_tokens", phrase_tokens)
        .withColumn("anchor", F.get(F.flatten("phrase_tokens"), 0))
        .withColumn("terms", F.coalesce("terms", F.array().cast("array<string>")))
    )


def _match(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Join documents (with ``tokens``) to queries sharing the anchor token, then test phrases."""
    exploded = docs.withColumn("anchor", F.explode(F.array_distinct("tokens")))
    joined = exploded.join(queries, "anchor", "inner")
    all_phrases = F.forall("phrase_tokens", lambda p: phrase_in_tokens(p, F.col("tokens")))
    return joined.where(all_phrases).withColumn("relevance", term_count(F.col("terms"), F.col("tokens")))


def _top_per_query(matches: DataFrame, order: list, k: int | None, key: str = "query_idx") -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    ranked = matches.withColumn("_rn", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("_rn") <= k)
    return ranked.withColumn("position", (F.col("_rn") - 1).cast("long")).drop("_rn")


def keyword_video_search(
    catalog: DataFrame, topic_queries: DataFrame, k: int | None = config.VIDEO_SEARCH_TOP_K
) -> DataFrame:
    """Top ``k`` recent catalogue videos per video topic query.

    A video matches when every phrase occurs in its title's tokens and it
    was published (UTC date) on or after the query's ``published_after``.
    Ranked by relevance, ties to the lower video id; ``position`` is the
    zero-based rank. The top-k filter is applied per partition before the
    shuffle as well, so a query matching millions of videos moves few rows.
    """
    queries = prepare_queries(topic_queries.where(F.col("platform") == "video")).select(
        "query_idx", "query", "phrase_tokens", "anchor", "terms", "published_after"
    )
    docs = catalog.select(
        "video_id",
        "channel_id",
        F.col("channel_title").alias("channel_name"),
        F.col("title").alias("video_title"),
        utc_date("published_at").alias("published_at"),
        tokenize("title").alias("tokens"),
    )
    matches = _match(docs, queries).where(
        F.col("published_after").isNull() | (F.col("published_at") >= F.col("published_after"))
    )
    top = _top_per_query(matches, [F.col("relevance").desc(), F.col("video_id").asc()], k)
    return top.select(
        "query_idx",
        "query",
        "position",
        "video_id",
        "channel_id",
        "channel_name",
        "video_title",
        "published_at",
        "relevance",
    )


def _page_tokens() -> Column:
    return tokenize(F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("snippet", F.lit(""))))


def site_phrase_search(pages: DataFrame, topic_queries: DataFrame, k: int | None = config.PAGE_SEARCH_TOP_K) -> DataFrame:
    """Top ``k`` crawled pages per post query.

    A page matches when its URL contains the query's site (case-sensitive)
    and every phrase occurs in the tokens of title and snippet joined by a
    space (NULL read as ''). Ranked by relevance, ties to the lower URL then
    page id. Re-crawls under another page id are separate candidates.
    """
    queries = prepare_queries(topic_queries.where(F.col("platform") == "posts")).select(
        "query_idx", "query", "site", "phrase_tokens", "anchor", "terms"
    )
    docs = pages.select("page_id", "url", "title", "snippet", _page_tokens().alias("tokens"))
    matches = _match(docs, queries).where(F.col("site").isNull() | (F.instr("url", F.col("site")) > 0))
    top = _top_per_query(matches, [F.col("relevance").desc(), F.col("url").asc(), F.col("page_id").asc()], k)
    return top.select("query_idx", "query", "position", "page_id", "url", "title", "snippet", "relevance")


def profile_page_search(
    names: DataFrame,
    pages: DataFrame,
    k: int = config.PROFILE_RESULTS,
    site: str = config.PROFILE_PAGE_SITE,
    terms: str = config.TOPIC_HINT,
) -> DataFrame:
    """Top ``k`` crawled profile pages per ``name``, which must occur in the page as a phrase.

    Each URL counts with its latest crawl. Pages are ranked by how many of
    the ``terms`` they hold, ties to the lower URL. Names without tokens, or
    without a page, are absent.

    The number of names grows with the catalogue, so they are not tested
    against the pages one by one: a page is listed under each of its phrases
    that is as long as some name, once per phrase, and those are equi-joined
    to the names' phrases. Names with equal tokens share one ranking.
    """
    phrases = names.select("name", tokenize("name").alias("_t")).distinct()
    phrases = phrases.select("name", F.array_join("_t", " ").alias("phrase"), F.size("_t").alias("n")).where("n > 0")
    lengths = phrases.select(F.collect_set("n").alias("n")).scalar()
    wanted = upsert_web_pages(pages.where(F.col("url").contains(site)))
    tokens = F.col("tokens")
    runs = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - F.col("n") + 1), lambda i: F.array_join(F.slice(tokens, i, F.col("n")), " ")
    )
    listed = (
        wanted.select("url", _page_tokens().alias("tokens"))
        .withColumn("relevance", term_count(F.array(*map(F.lit, terms.split())), tokens))
        .withColumn("n", F.explode(lengths))
        .where(F.col("n") <= F.size(tokens))
        .select("url", "relevance", F.explode(F.array_distinct(runs)).alias("phrase"))
        .join(phrases.select("phrase").distinct(), "phrase", "left_semi")
    )
    top = _top_per_query(listed, [F.col("relevance").desc(), F.col("url").asc()], k, key="phrase")
    return (
        phrases.join(top, "phrase")
        .join(wanted.select("url", "page_id", "title", "snippet"), "url")
        .select("name", "position", "page_id", "url", "title", "snippet", "relevance")
    )


def weighted_page_search(pages: DataFrame, topic_queries: DataFrame, k: int | None = config.PAGE_SEARCH_TOP_K) -> DataFrame:
    """Top ``k`` crawled pages per topic query by BM25.

    A word counts the more the rarer it is among the pages, and repeats count
    less and less, the less the longer the page. The words of a query are those
    of its phrases and terms; a page needs one of them, and the query's site in
    its URL. Each URL counts with its latest crawl. Ties go to the lower page id.

    The tokenised pages are stored once: the number of pages and their mean
    length are needed before any page can be scored. Only the words that some
    query has are counted.
    """
    docs = materialise(upsert_web_pages(pages).select("page_id", "url", _page_tokens().alias("tokens")), "page-tokens")
    n, mean = docs.agg(F.count("*"), F.avg(F.size("tokens"))).first()
    texts = F.concat(F.coalesce("phrases", F.array().cast("array<string>")), F.coalesce("terms", F.array().cast("array<string>")))
    words = topic_queries.select("query_idx", "site", F.explode(F.array_distinct(F.flatten(F.transform(texts, lambda t: tokenize(t))))).alias("word"))
    held = docs.withColumn("word", F.explode(F.array_distinct("tokens"))).join(words.select("word").distinct(), "word")
    times = F.size(F.filter("tokens", lambda t: t == F.col("word")))
    held = materialise(held.select("page_id", "url", "word", times.alias("times"), F.size("tokens").alias("length")), "query-words")
    pages_with = held.groupBy("word").agg(F.count("*").alias("pages"))
    rarity = F.log(1 + (F.lit(n) - F.col("pages") + 0.5) / (F.col("pages") + 0.5))
    weight = rarity * 2.2 * F.col("times") / (F.col("times") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean)))
    on_site = F.col("site").isNull() | (F.instr("url", F.col("site")) > 0)
    scored = held.join(pages_with, "word").join(words, "word").where(on_site).groupBy("query_idx", "page_id", "url").agg(F.round(F.sum(weight), 6).alias("score"))
    top = _top_per_query(scored, [F.col("score").desc(), F.col("page_id").asc()], k)
    return top.select("query_idx", "position", "page_id", "url", "score")
