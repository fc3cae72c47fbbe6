"""Rebuild conversations from messages that quote what they answer.

Lines that start with ``>`` quote; each further ``>`` is one level deeper. With
one mark taken off, the quotes of a reply repeat the message it answers, that
message's own quotes included. Each level is hashed in normalised form, and a
reply is linked to the latest earlier message that agrees with most levels, so
messages with the same words stay apart if they answer different ones. Where the
nearest quote is no whole message, as when it was trimmed, its lines are hashed one
by one and lead to the message that most of them come from. Chains of replies are
conversations. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorscope import session
from creatorscope.operators.graph import connected_components
from creatorscope.operators.ranking import global_rank

_MARKS = r"^((?:>[ \t]?)*)"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def lines_of(text: Column) -> Column:
    """Each line without its marks, and how many times it is quoted (``level``)."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"),
        lambda x: F.struct(F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 1), "[^>]", "")).alias("level"), F.regexp_replace(x, _MARKS, "").alias("line")),
    )


def at_level(lines: Column, level: Column | int) -> Column:
    """The lines quoted ``level`` times as one text; level 0 is a message's own text."""
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"]), "\n")


def passage_key(passage: Column) -> Column:
    """Hash of a passage that ignores case and white space; null if nothing is left."""
    normal = F.lower(F.regexp_replace(passage, r"\s+", ""))
    return F.when(normal != "", F.sha2(normal, 256))


def level_keys(lines: Column) -> Column:
    """The levels that hold any text, own text first, each with the hash of its passage."""
    levels = F.array_sort(F.array_distinct(F.transform(lines, lambda x: x["level"])))
    keys = F.transform(levels, lambda n: F.struct(n.alias("level"), passage_key(at_level(lines, n)).alias("key")))
    return F.filter(keys, lambda x: x["key"].isNotNull())


def line_keys(lines: Column, level: int) -> Column:
    """Hashes of the distinct lines that are quoted ``level`` times, blank ones left out."""
    keys = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: passage_key(x["line"]))
    return F.array_distinct(F.filter(keys, lambda x: x.isNotNull()))


def _contexts(levels: Column, up: Column | int, counts: Callable[[Column], Column]) -> Column:
    """Hashes of the first levels from level ``up`` on, numbered from there, for each of ``counts``.

    ``agrees`` grows with the number of levels; a hash of all levels that also
    says that no more follow counts above one that leaves this open.
    """

    def hashes(names: Column) -> Column:
        start = lambda n, end: F.sha2(F.concat(F.array_join(F.slice(names, 1, n), " "), F.lit(end)), 256)
        some = F.transform(counts(F.size(names)), lambda n: F.struct((n * 2).alias("agrees"), start(n, "").alias("key")))
        return F.when(F.size(names) > 0, F.array_append(some, F.struct((F.size(names) * 2 + 1).alias("agrees"), start(F.size(names), ".").alias("key")))).otherwise(
            F.slice(some, 1, 0)
        )

    return _bound(F.transform(F.filter(levels, lambda x: x["level"] >= up), lambda x: F.concat_ws(":", x["level"] - up, x["key"])), hashes)


def latest_earlier(held: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with ``found``, the latest earlier message that holds the same ``key``, if any.

    Both have ``key`` and ``message_id``. They are sorted together by key and
    message and cut into pieces of even size, wherever a key's rows end. What
    a piece finds is carried into the next ones, so a key that a large share
    of all messages hold neither meets in one task nor yields pairs.
    """
    n = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = wanted.unionByName(held.select("key", "message_id", F.col("message_id").alias("held")), allowMissingColumns=True)
    pieces = session.materialise(both.repartitionByRange(n, "key", "message_id").withColumn("piece", F.spark_partition_id()), "keys")
    # A message's own entry sorts after what it looks for.
    so_far = Window.partitionBy("piece", "key").orderBy("message_id", F.col("held").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.groupBy("key", "piece").agg(F.max("held").alias("last")).withColumn("carried", F.max("last").over(before)).where("carried is not null")
    here = pieces.withColumn("here", F.max("held").over(so_far)).where("held is null")
    return here.join(carried.drop("last"), ["key", "piece"], "left").withColumn("found", F.coalesce("here", "carried")).select(*wanted.columns, "found")


def _by_context(parsed: DataFrame) -> DataFrame:
    """The message that each row answers by its quoted levels: ``row``, ``reply_to`` and ``up``, the level that led to it.

    If no message has the first quoted level as its own text, the next level
    names the one before it.
    """
    held = parsed.select("message_id", F.explode(_contexts(F.col("levels"), 0, lambda n: F.sequence(F.lit(1), n))).alias("x")).select("message_id", "x.key")
    nearest = _contexts(F.col("levels"), 1, lambda n: F.sequence(F.lit(1), n))
    further = F.transform(
        F.filter("levels", lambda x: x["level"] > 1), lambda x: F.struct(x["level"].alias("up"), _contexts(F.col("levels"), x["level"], lambda n: F.array(F.lit(1))).alias("keys"))
    )
    quoting = parsed.where(F.exists("levels", lambda x: x["level"] > 0))
    steps = quoting.select("row", "message_id", F.explode(F.array_prepend(further, F.struct(F.lit(1).alias("up"), nearest.alias("keys")))).alias("step"))
    wanted = steps.select("row", "message_id", F.col("step.up").alias("up"), F.explode("step.keys").alias("x")).select("row", "message_id", "up", "x.agrees", "x.key")
    found = latest_earlier(held, wanted).where("found is not null")
    best = found.groupBy("row").agg(F.max(F.struct((-F.col("up")).alias("up"), "agrees", "found")).alias("best"))
    return best.select("row", F.col("best.found").alias("reply_to"), (-F.col("best.up")).alias("up"))


def _by_lines(parsed: DataFrame, quoting: DataFrame) -> DataFrame:
    """The message that most of the lines quoted by each row of ``quoting`` come from: ``row`` and ``part_of``.

    Each line leads to the latest earlier message that has it among its own. At
    least half of a row's lines must lead to the same message; ties go to the latest.
    """
    wanted = quoting.select("row", "message_id", F.size("quoted_lines").alias("lines"), F.explode("quoted_lines").alias("key"))
    held = parsed.select("message_id", F.explode("own_lines").alias("key")).join(wanted.select("key").distinct(), "key", "left_semi")
    shared = latest_earlier(held, wanted).where("found is not null").groupBy("row", "lines", "found").agg(F.count("*").alias("n")).where("2 * n >= lines")
    return shared.groupBy("row").agg(F.max(F.struct("n", "found"))["found"].alias("part_of"))


def conversations(messages: DataFrame) -> DataFrame:
    """Link replies and order the messages of each conversation.

    ``messages`` has ``message_id`` (ascending in time), ``role`` and ``text``;
    other columns are ignored. Returns one row per message: ``conversation_id``
    (its first message), ``position`` from 1 (a message follows the one it
    answers), ``message_id``, ``reply_to``, ``role`` and ``text`` without quotes.

    Of several messages with the quoted text, the one whose own quotes agree
    with most of the deeper quotes is taken, then the latest; a message never
    answers itself or a later one. An empty message is found by what it
    quotes; if it quotes nothing, its replies go to the message that their
    next level names. A reply that quotes only some lines, or lines of several
    messages, answers the one that most of them come from. A message without quotes, or whose quotes are all
    unknown, starts a conversation. A null text is an empty message. Rows with
    a null id are left out, and rows that share an id stand side by side.
    """
    parts = lambda x: F.struct(at_level(x, 0).alias("text"), level_keys(x).alias("levels"), line_keys(x, 0).alias("own_lines"), line_keys(x, 1).alias("quoted_lines"))
    lines = _bound(lines_of(F.col("text")), parts)
    parsed = messages.where(F.col("message_id").isNotNull()).select(F.col("message_id").cast("long").alias("message_id"), "role", lines.alias("parts"))
    parsed = session.materialise(parsed.select(F.monotonically_increasing_id().alias("row"), "message_id", "role", "parts.*"), "messages")
    answered = session.materialise(_by_context(parsed), "answered")
    trimmed = parsed.where(F.size("quoted_lines") > 0).join(answered.where("up = 1"), "row", "left_anti")
    found = parsed.join(answered, "row", "left").join(_by_lines(parsed, trimmed), "row", "left")
    linked = session.materialise(found.select("message_id", F.coalesce("part_of", "reply_to").alias("reply_to"), "role", "text"), "replies")
    chains = connected_components(linked.where("reply_to is not null").select(F.col("message_id").alias("src"), F.col("reply_to").alias("dst")))
    joined = linked.join(chains, F.col("message_id") == F.col("node"), "left").withColumn("conversation_id", F.coalesce("component", "message_id"))
    ranked = global_rank(joined.drop("node", "component"), [F.col("conversation_id"), F.col("message_id")], "_rank")
    first = ranked.groupBy("conversation_id").agg(F.min("_rank").alias("_first"))
    position = (F.col("_rank") - F.col("_first") + 1).alias("position")
    return ranked.join(first, "conversation_id").select("conversation_id", position, "message_id", "reply_to", "role", "text")
