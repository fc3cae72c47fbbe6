"""Rules of names, phrases and scores on made-up values with known results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creatorscope.functions import scoring, text

POSTS = "https://www.prolink.example/posts/"


def _value(spark, column):
    return spark.range(1).select(column.alias("x")).first().x


@pytest.mark.parametrize(
    "url,author",
    [
        (POSTS + "jane-doe_fermenting-at-home-activity-1", "Jane Doe"),
        (POSTS + "jane-doe-123_title", "Jane Doe"),
        (POSTS + "maria-del-carmen-lopez_title", "Maria Del Carmen"),
        (POSTS + "j-42_title", ""),
        (POSTS + "Jane-Doe_title", "Unknown"),
        ("https://www.prolink.example/in/jane-doe", "Unknown"),
        ("", "Unknown"),
        (None, "Unknown"),
    ],
)
def test_author_of_a_post_url(spark, url, author):
    assert _value(spark, text.extract_author(F.lit(url).cast("string"))) == author


@pytest.mark.parametrize(
    "name,key", [("  Jane  DOE\t", "jane  doe"), (" Käse & Co.　", "käse & co."), (" ", ""), (None, None)]
)
def test_name_key(spark, name, key):
    assert _value(spark, text.name_norm(F.lit(name).cast("string"))) == key


@pytest.mark.parametrize(
    "phrase,found", [("food content", True), ("Food, CONTENT!", True), ("content food", False), ("foo", False), ("food creator", False)]
)
def test_phrase_must_be_consecutive_whole_tokens(spark, phrase, found):
    page = text.tokenize(F.lit("The best fermented-food content creator"))
    assert _value(spark, text.phrase_in_tokens(text.tokenize(F.lit(phrase)), page)) is found


@pytest.mark.parametrize(
    "score,value,expected",
    [
        (scoring.recency_score, 0, 1.0),
        (scoring.recency_score, 30, 0.5),
        (scoring.recency_score, 60, 0.0),
        (scoring.recency_score, 9999, 0.0),
        (scoring.cadence_score, 7.5, 0.75),
        (scoring.cadence_score, 999.0, 0.0),
        (scoring.engagement_score, 0.05, 0.25),
        (scoring.engagement_score, 0.0999, 0.4995),
        (scoring.engagement_score, 0.1, 0.5),
        (scoring.engagement_score, 0.15, 0.75),
        (scoring.engagement_score, 0.5, 1.0),
    ],
)
def test_score_thresholds(spark, score, value, expected):
    got = spark.createDataFrame([(value,)], ["v"]).select(score("v").alias("x")).first().x
    assert got == pytest.approx(expected)


def test_bonus_and_channel_score(spark):
    row = spark.createDataFrame([(1.0, 0.5, 0.25, 0.75, 1, 7)], ["f", "r", "c", "e", "profile", "posts"])
    got = row.select(scoring.final_score("f", "r", "c", "e").alias("s"), scoring.cross_source_bonus("profile", "posts").alias("b")).first()
    assert got.s == pytest.approx(0.65)
    assert got.b == pytest.approx(0.2)
