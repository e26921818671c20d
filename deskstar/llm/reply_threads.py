"""Conversations rebuilt from messages that quote what they answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskstar.session import materialize

_BLANK = " \t\r\n"
_MARKS = r"^(?:\x20?>)+\x20?"
#: Lines that follow each other with the same quote marks, or with none.
_PASSAGES = r"(?md)^((?:\x20?>)*+)[^\n]*+(?:\n\1(?!\x20?>)[^\n]*+)*+"
#: What introduces a quote: a line, or two where a long one was wrapped before its last word.
_INTRODUCTION = r"(?:^|\n)(?:[^\n]+\n\x20*|[^\n]* )wrote:\s*$"


def _marks(line: Column) -> Column:
    """The number of quote marks that a line begins with."""
    return F.char_length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _plain(text: Column) -> Column:
    """A text without differences of case and white space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\x{00A0}]+", " "))


def _passages(text: Column) -> Column:
    """The passages of a message in their order: ``level`` (quote marks) and ``parts``, the plain
    text of the whole passage followed by that of each paragraph."""
    def passage(found: Column) -> Column:
        bare = F.regexp_replace(F.regexp_replace(found, r"(?md)^(?:\x20?>)++\x20?", ""), _INTRODUCTION, "")
        paragraphs = F.split(bare, r"\n[\s\x{00A0}]*\n")
        return F.struct(_marks(found).alias("level"), F.transform(F.concat(F.array(bare), paragraphs), _plain).alias("parts"))
    return F.filter(F.transform(F.regexp_extract_all(text, F.lit(_PASSAGES), F.lit(0)), passage), lambda p: p["parts"][0] != "")


def _names(passages: Column) -> Column:
    """What each passage can be recognised by, as ``level, length, name``: its text, each of its
    paragraphs, and its text with what it quotes itself."""
    def named(p: Column, i: Column) -> Column:
        below = F.get(passages, i + 1)
        both = F.when(below["level"] == p["level"] + 1, F.concat(p["parts"][0], F.lit("\n"), below["parts"][0]))
        texts = F.array_distinct(F.filter(F.concat(p["parts"], F.array(both)), lambda t: t != ""))
        return F.transform(texts, lambda t: F.struct(p["level"].alias("level"), F.char_length(t).alias("length"), F.unhex(F.md5(t)).alias("name")))
    return F.array_distinct(F.flatten(F.transform(passages, named)))


def _latest_before(names: DataFrame) -> DataFrame:
    """Add ``found`` to the rows of quotes: the latest earlier message that has their name as its own.

    Rows are sorted by name and message over all tasks, so a name of any frequency spreads over many;
    each task carries the last message forward, and hands it to the next one where a name goes on.
    """
    keys = ["name", "message_id", "own"]
    stored = materialize(names.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "names")
    source = F.when(F.col("own"), F.col("message_id"))
    ends = stored.groupBy("part").agg(F.max(F.struct("name", source.alias("id"))).alias("end"), F.min("name").alias("first")).collect()
    carried, last = [], None
    for part, end, first in sorted(ends, key=lambda r: r[0]):
        if last and last[0] == first and last[1] is not None:
            carried.append((part, *last))
        before = last[1] if last and last[0] == end["name"] else None
        last = (end["name"], before if end["id"] is None else end["id"])
    ids = names.schema["message_id"].dataType.simpleString()
    handed = names.sparkSession.createDataFrame(carried, f"part int, name binary, handed {ids}")
    run = Window.partitionBy("part", "name").orderBy("message_id", "own").rowsBetween(Window.unboundedPreceding, 0)
    return (stored.withColumn("found", F.last(source, ignorenulls=True).over(run)).where("not own")
            .join(F.broadcast(handed), ["part", "name"], "left").withColumn("found", F.coalesce("found", "handed")))


def link_replies(messages: DataFrame) -> DataFrame:
    """Rebuild conversations from ``message_id, text``, where lines that begin with ``>`` quote an
    earlier message and ids follow the order of sending.

    Returns ``conversation_id, position, message_id, parent_id, text, quote_levels``: the text
    without quotes and without the lines that introduce them, the message it answers, the first
    message of the conversation and the number of replies from there. Every quoted passage, and
    every paragraph of it, names the latest earlier message that has it as its own text or paragraph.
    The passages with the fewest quote marks that name a message decide, the longest of them first,
    as it says most; a passage counts together with what it quoted itself if both are known.
    Messages that quote nothing, or nothing known or earlier, begin a conversation, NULL and empty
    texts among them. Repeated rows give repeated rows; rows with a NULL id are left out, as nothing
    could refer to them.
    """
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    own = F.array_join(F.filter(lines, lambda x: _marks(x) == 0), "\n")
    parsed = materialize(messages.where(F.col("message_id").isNotNull()).select(
        "message_id", F.array_max(F.transform(lines, _marks)).alias("quote_levels"),
        F.btrim(F.regexp_replace(F.btrim(own, F.lit(_BLANK)), _INTRODUCTION, ""), F.lit(_BLANK)).alias("text"),
        _passages(F.col("text")).alias("passages")).withColumn("names", _names(F.col("passages"))).drop("passages"), "messages")

    names = parsed.select("message_id", F.explode("names").alias("n")).select(
        "message_id", (F.col("n.level") == 0).alias("own"), "n.level", "n.length", "n.name")
    best = F.min(F.struct("level", (-F.col("length")).alias("length"), (-F.col("found")).alias("found")))
    parents = materialize(_latest_before(names).where("found is not null").groupBy("message_id").agg(best.alias("best"))
                          .select("message_id", (-F.col("best.found")).alias("parent_id")), "parents")

    # Every message looks up twice as far in each round, until it has reached a first message.
    reached = parents.select("message_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("steps"), F.lit(True).alias("moved"))
    while not reached.where("moved").isEmpty():
        above = reached.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        further = reached.where("moved").join(above, "up", "left").select(
            "message_id", F.coalesce("next", "up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("moved"))
        reached = materialize(further.unionByName(reached.where("not moved")), "reached")
    places = reached.select("message_id", "up", "steps").join(parents, "message_id")
    return (parsed.select("message_id", "text", "quote_levels").join(places, "message_id", "left")
            .select(F.coalesce("up", "message_id").alias("conversation_id"), F.coalesce("steps", F.lit(0)).alias("position"),
                    "message_id", "parent_id", "text", "quote_levels"))
