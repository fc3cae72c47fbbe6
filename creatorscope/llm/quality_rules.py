"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document; the ledger stores its
measurements and one bit for each rule it fails. A policy is a version name
and the set of rules it enforces, so a verdict is one bitwise AND, old and new
policies are compared on the same ledger, and the effect of dropping a rule
is read off the counts of distinct bit patterns without touching a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WORD = r"[^\x20\x09-\x0D]+"

#: Each rule's failure condition over the measurements. A rule's place in this list is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 4 * word_chars",
    "capitals": "100 * n_capitals > 20 * word_chars",
    "exclamations": "100 * n_marks > 20 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines",
    "stutters": "100 * n_stutters > 20 * n_words",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}
#: Rules that each version of the policy enforces.
POLICIES = {
    "basic": ["few_words", "repeated_words"],
    "strict": list(RULES),
}


def _windows(words: str) -> Column:
    """A hash of the three words from each place on; fewer are left at the last two places, so no other hash equals theirs."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def _ordered(windows: str) -> Column:
    """The window hashes in order, each with its place; null, without sorting, if no window occurs twice."""
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(placed))


def _repeat_words(ordered: str) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Equal windows are neighbours in ``ordered``; their places are sorted again
    and each adds the words it covers beyond the last.
    """
    # A null neighbour makes the comparison null, which filter() drops unless the other one is equal.
    repeated = F.filter(ordered, lambda x, j: (x["h"] == F.get(ordered, j - 1)["h"]) | (x["h"] == F.get(ordered, j + 1)["h"]))
    covered = F.aggregate(
        F.sort_array(repeated["i"]),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    return F.coalesce(covered, F.lit(0))


def measurements(text: Column, words: str, lines: str, ordered: str) -> dict[str, Column]:
    """Each measurement of a text, given the columns of its words, lines and ordered windows."""
    values = {
        "n_words": F.size(words),
        "n_stutters": F.size(F.filter(words, lambda x, i: x == F.get(words, i - 1))),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
        "n_marks": F.regexp_count(text, F.lit("!")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeat_words(ordered),
    }
    return {name: value.cast("long") for name, value in values.items()}


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure each document and evaluate every rule once.

    Returns the rows and columns of ``docs`` with the measurements and
    ``failed``, a bit for each rule that the text fails (columns of the same
    names are replaced). A null text counts as empty: it fails ``few_words``.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    t = F.coalesce(F.col(text), F.lit(""))
    # Several measurements read each part of a text. As columns the parts are made once; longer names than any of ``docs`` replace none.
    prefix = "_" * max(map(len, docs.columns))
    words, lines, windows, ordered = parts = [prefix + part for part in ("words", "lines", "windows", "ordered")]
    split = docs.withColumns({words: F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), lines: F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))})
    compared = split.withColumn(windows, _windows(words)).withColumn(ordered, _ordered(windows))
    return compared.withColumns(measurements(t, words, lines, ordered)).drop(*parts).withColumn("failed", failed)


def mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and documents kept if only it were dropped.

    Works on the counts of distinct bit patterns, of which there are at most
    ``2 ** len(RULES)``.
    """
    enforced = F.lit(mask(POLICIES[policy])).cast("long")
    patterns = rows.groupBy(F.col("failed").bitwiseAND(enforced).alias("failed")).agg(F.count("*").alias("docs"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.withColumn("r", rules)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("docs")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("kept_without"),
        )
    )
