"""Text and date expressions shared by the discovery stages.

All of them are built from Spark built-ins, so they stay inside whole-stage
code generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorscope import config

_MICROS_PER_DAY = 86_400_000_000

# Post URLs carry the author's slug right after the posts path: one or more
# lower-case letters, digits or hyphens, ended by an underscore.
_POST_SLUG_PATTERN = r"prolink\.example/posts/([a-z0-9\-]+)_"
# A profile URL's slug runs from the profile path to the next '/', '?' or end.
_PROFILE_SLUG_PATTERN = r"prolink\.example/in/([^/?]*)"
# Token boundaries: anything that is not a Unicode letter or decimal digit.
_NON_WORD = r"[^\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def iso_date(text: Column | str) -> Column:
    """Date written in the first ten characters of an ISO timestamp string.

    The text is not parsed as a timestamp, so no time-zone shift can move the
    date; an unreadable date gives NULL.
    """
    return F.substring(_col(text), 1, 10).try_cast("date")


def name_norm(name: Column | str) -> Column:
    """Join key for creator names: lower-cased, outer whitespace removed.

    Inner spaces, accents, emoji and punctuation are kept and there is no
    Unicode normalisation. Whitespace is every character Python's
    ``str.strip`` removes, including tab and no-break space. NULL stays NULL
    and therefore matches nothing in an equi-join.
    """
    return F.btrim(F.lower(_col(name)), F.lit(config.WHITESPACE))


def post_slug(url: Column | str) -> Column:
    """Author slug of a post URL, or NULL when the URL has none.

    The slug is the first run of ``[a-z0-9-]`` after the posts path that is
    followed by an underscore; upper-case or percent-encoded slugs and other
    paths do not match.
    """
    slug = F.regexp_extract(F.coalesce(_col(url), F.lit("")), _POST_SLUG_PATTERN, 1)
    return F.when(slug != "", slug)


def extract_author(url: Column | str) -> Column:
    """Author name derived from a post URL's slug.

    No slug gives ``'Unknown'``. Otherwise the slug is split on hyphens,
    parts that are all digits or shorter than two characters are dropped,
    each remaining part is capitalised, and the first three are joined by
    spaces; with no part left the result is the empty string.
    """
    slug = post_slug(url)
    parts = F.filter(
        F.split(slug, "-"),
        lambda p: (F.length(p) >= 2) & ~p.rlike("^[0-9]+$"),
    )
    words = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(slug.isNull(), F.lit("Unknown")).otherwise(F.array_join(F.slice(words, 1, 3), " "))


def profile_slug(url: Column | str) -> Column:
    """Slug of a profile URL (text after the profile path up to '/', '?' or end)."""
    u = F.coalesce(_col(url), F.lit(""))
    return F.when(u.contains(config.PROFILE_MARKER), F.regexp_extract(u, _PROFILE_SLUG_PATTERN, 1))


def profile_query(name: Column | str, hint: str = config.TOPIC_HINT, site: str = config.PROFILE_SITE) -> Column:
    """Web search string that looks a creator name up on the professional network.

    The name is quoted as given, without escaping or trimming.
    """
    return F.concat(F.lit(site + ' "'), _col(name), F.lit('" ' + hint))


def tokenize(text: Column | str) -> Column:
    """Lower-cased tokens: split on every non letter/digit, empties dropped."""
    return F.filter(F.split(F.lower(_col(text)), _NON_WORD), lambda t: t != "")


def _spaced(tokens: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def phrase_in_tokens(phrase_tokens: Column, tokens: Column) -> Column:
    """True when ``phrase_tokens`` occurs as consecutive entries of ``tokens``.

    Tokens never contain a space, so joining both sides with single spaces and
    padding them turns the consecutive-token test into a substring test.
    """
    return F.instr(_spaced(tokens), _spaced(phrase_tokens)) > 0


def term_count(terms: Column, tokens: Column) -> Column:
    """Number of distinct ``terms`` that occur among ``tokens``."""
    return F.size(F.array_intersect(F.array_distinct(terms), tokens)).cast("long")
