"""Names that mean the same creator although their text differs, and profiles that do not."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorscope import config
from creatorscope.functions.text import name_norm, phrase_in_tokens, profile_slug, tokenize
from creatorscope.session import materialise

#: Most edits between two spellings of a name, and how many characters each edit needs.
MOST_EDITS, CHARS_PER_EDIT = 2, 5
#: Characters at the start of a key that spellings are looked up by.
LOOKED_UP = 24
#: Keys whose shortened texts are looked up in one task.
TASK_KEYS = 4096


def spelling_key(name: Column | str) -> Column:
    """The letters and digits of a name in lower case, so that spaces and punctuation do not count."""
    return F.array_join(tokenize(name), "")


def _shortened(key: Column) -> Column:
    """Every text that deleting up to ``MOST_EDITS`` characters of ``key`` can leave.

    Two keys so many edits apart have one of them in common. Only the first
    ``LOOKED_UP`` characters are used, and of what is left only as many as are
    sure to be there, so a long key has no more of them than a short one. A key
    too short for an edit (see :func:`near_spellings`) keeps all its characters.
    """
    start = F.substr(key, F.lit(1), F.lit(LOOKED_UP))
    without = lambda text, i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    n = F.length(start)
    one = F.transform(F.sequence(F.lit(1), n), lambda i: without(start, i))
    two = F.transform(
        F.sequence(F.lit(1), n - 1), lambda i: F.transform(F.sequence(i, n - 1), lambda j: without(without(start, i), j))
    )
    # The longer of two keys has at most as many characters more as there are edits.
    room = F.length(key) / (CHARS_PER_EDIT - 1)
    every = F.when(room >= 2, F.concat(F.array(start), one, F.flatten(two))).when(room >= 1, F.concat(F.array(start), one)).otherwise(F.array(start))
    return F.array_distinct(F.transform(every, lambda text: F.substr(text, F.lit(1), F.lit(LOOKED_UP - MOST_EDITS))))


def near_spellings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of distinct keys at most two edits apart, and at most a fifth of the longer key's length.

    ``left`` and ``right`` have a column ``key``. Returns ``left_key``,
    ``right_key`` and ``distance``. Keys meet through the shortened texts they
    have in common, so only near spellings are ever compared; the edit distance
    then decides. Empty keys match nothing. The number of tasks grows with that
    of the keys, so that each holds as many shortened texts whatever the input.
    """
    left, right = (materialise(keys.where(F.length("key") > 0).select("key").distinct(), "keys") for keys in (left, right))
    tasks = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), (left.count() + right.count()) // TASK_KEYS)
    # A hash shared by different texts only adds a comparison.
    short = F.explode(F.transform(_shortened(F.col("key")), lambda text: F.xxhash64(text))).alias("short")
    listed = lambda keys, name: keys.select(F.col("key").alias(name), short).repartition(tasks, "short")
    met = listed(left, "left_key").join(listed(right, "right_key").hint("merge"), "short").select("left_key", "right_key")
    distance = F.levenshtein("left_key", "right_key", MOST_EDITS).cast("long")
    longer = F.greatest(F.length("left_key"), F.length("right_key"))
    return met.withColumn("distance", distance).where((F.col("distance") >= 0) & (F.col("distance") * CHARS_PER_EDIT <= longer)).distinct()


def fuzzy_creator_match(authors: DataFrame, videos: DataFrame) -> DataFrame:
    """Post authors and channel names that are spelt alike.

    ``authors`` has ``author`` and ``appearances``; ``'Unknown'`` and ``''`` are
    left out. One row for each author and normalised channel title within the
    distance of :func:`near_spellings`, all of them, not just the nearest.
    """
    known = authors.where(~F.col("author").isin("Unknown", "")).withColumn("key", spelling_key("author"))
    names = videos.select(name_norm("channel_title").alias("name_norm")).distinct().withColumn("key", spelling_key("name_norm"))
    pairs = near_spellings(known, names)
    return (
        pairs.join(known.withColumnRenamed("key", "left_key"), "left_key")
        .join(names.withColumnRenamed("key", "right_key"), "right_key")
        .select("author", "name_norm", "distance", "appearances")
    )


MATCHES = ["title_match", "slug_match", "page_match"]


def profile_evidence(results: DataFrame, pages: DataFrame) -> DataFrame:
    """What speaks for each profile link found belonging to the name searched for.

    One row per ``name`` and ``profile_url`` of the profile searches.
    ``title_match``: the name occurs in the title of a result; ``slug_match``:
    the link's slug holds the name, whatever parts the words; ``page_match``: the
    name occurs in the title of a crawled page with that slug, NULL without
    one. A name without letters or digits matches nothing.
    """
    wanted = (F.col("kind") == "profile") & F.col("name").isNotNull() & F.col("url").contains(config.PROFILE_MARKER)
    tokens = tokenize("name")
    named = lambda title: ((F.size(tokens) > 0) & phrase_in_tokens(tokens, tokenize(F.coalesce(title, F.lit(""))))).cast("long")
    found = (
        results.where(wanted)
        .groupBy("name", F.col("url").alias("profile_url"))
        .agg(F.max(named(F.col("title"))).alias("title_match"))
        .withColumn("slug", profile_slug("profile_url"))
    )
    joined = lambda tokens: F.array_join(tokens, "")
    found = found.withColumn("slug_match", ((F.size(tokens) > 0) & joined(tokenize("slug")).contains(joined(tokens))).cast("long"))
    titles = pages.select(profile_slug("url").alias("slug"), F.col("title").alias("page_title")).where(F.col("slug").isNotNull()).distinct()
    crawled = found.select("name", "slug").distinct().join(titles, "slug").groupBy("name", "slug").agg(F.max(named(F.col("page_title"))).alias("page_match"))
    return found.join(crawled, ["name", "slug"], "left").select("name", "profile_url", *MATCHES)


def owner_probabilities(patterns: np.ndarray, counts: np.ndarray, starts: int = 24, rounds: int = 20_000) -> np.ndarray:
    """Probability of each pattern of matches belonging to an owner.

    The rows are taken for a mixture of two groups in which the matches (1, 0,
    or NaN where unknown) are independent, each with a rate of its own. The most
    likely sizes and rates are found by expectation-maximisation from many
    starts at once. Owners are the group in which the first match is commoner.
    """
    known, hit = ~np.isnan(patterns), np.nan_to_num(patterns)
    rng = np.random.default_rng(0)
    # Axes: start, group, match.
    rates = rng.uniform(0.05, 0.95, (starts, 2, patterns.shape[1]))
    share = rng.uniform(0.2, 0.8, (starts, 1))
    for _ in range(rounds):
        safe = np.clip(rates, 1e-12, 1 - 1e-12)
        chance = np.einsum("sgm,pm->sgp", np.log(safe), hit) + np.einsum("sgm,pm->sgp", np.log(1 - safe), known - hit)
        chance += np.log(np.clip(np.concatenate([share, 1 - share], 1), 1e-300, 1))[:, :, None]
        top = chance.max(1, keepdims=True)
        total = top + np.log(np.exp(chance - top).sum(1, keepdims=True))
        member = np.exp(chance - total)
        held = member * counts
        new = np.einsum("sgp,pm->sgm", held, hit) / np.maximum(np.einsum("sgp,pm->sgm", held, known.astype(float)), 1e-300)
        change = np.abs(new - rates).max()
        rates, share = new, held[:, :1].sum(2) / counts.sum()
        if change < 1e-10:
            break
    best = int(np.argmax(total[:, 0] @ counts))
    return member[best, int(np.argmax(rates[best, :, 0]))]


def profile_owner_check(results: DataFrame, pages: DataFrame) -> DataFrame:
    """The evidence for each profile link with ``owner_probability``.

    The probability is learnt from all rows without labels; rows with equal
    matches have equal ones. There are at most twelve patterns of matches, so
    only their counts leave the executors.
    """
    evidence = profile_evidence(results, pages)
    rows = evidence.groupBy(*MATCHES).agg(F.count("*").alias("n")).collect()
    if not rows:
        return evidence.withColumn("owner_probability", F.lit(None).cast("double"))
    patterns = np.array([[np.nan if r[m] is None else r[m] for m in MATCHES] for r in rows], float)
    found = owner_probabilities(patterns, np.array([r.n for r in rows], float))
    schema = "title long, slug long, page long, owner_probability double"
    learnt = evidence.sparkSession.createDataFrame([(*(r[m] for m in MATCHES), float(p)) for r, p in zip(rows, found, strict=True)], schema)
    same = (F.col("title") == F.col("title_match")) & (F.col("slug") == F.col("slug_match")) & F.col("page").eqNullSafe(F.col("page_match"))
    return evidence.join(F.broadcast(learnt), same).select("name", "profile_url", *MATCHES, "owner_probability")
