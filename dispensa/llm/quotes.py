"""Quotation linking: rebuilds conversations from messages that quote one another.

A line's quote level is its number of leading ``>`` marks. Each quoted passage is
normalised and hashed, then joined to the earlier messages of the thread that hold it as
their own text. The message that a reply quotes most at the first level is its parent, and
the latest of several that it quotes equally; deeper levels count when nothing at the first
level is found. Messages linked by replies form a conversation, in which every reply follows
its parent.

Every earlier holder of a passage counts. Passages that many messages hold, such as
signatures and canned answers, are compared by set: messages that hold the same common
passages are quoted equally by them, so the latest earlier one stands for all.

Everything is a DataFrame expression, an aggregation or an equi-join. No group is ever
collected: a thread may hold a third of all messages.

Null and empty texts quote nothing and stay as empty text. A passage that no earlier
message holds is removed like any other quote but links nothing. Equal rows with
one message id are one message. A row without an id, or with an id under which a smaller row
stands, cannot be referred to: it is kept by itself, without parent or conversation id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensa.llm.text import Scratch, lines

# The last mark that only marks and blanks precede. Groups repeated by the regex engine would
# take a stack frame per mark.
_MARKS = r"^[ \t>]*>"
# The line that a mail program puts above a quotation, such as "On Monday, A wrote:".
_INTRODUCTION = r":[ \t]*$"
# A passage with more holders in its thread is common. This changes the work, not the result.
_FEW = 16


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]", ""))


def _normal(line: Column) -> Column:
    return F.lower(F.btrim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def own_text(text: Column) -> Column:
    """The text without quoted lines and the lines that introduce them."""
    rows = lines(text)
    following = F.concat(F.slice(rows, 2, F.size(rows)), F.array(F.lit("")))
    own = F.zip_with(rows, following, lambda a, b: F.when(
        (quote_level(a) == 0) & ~((quote_level(b) > 0) & a.rlike(_INTRODUCTION)), a))
    return F.btrim(F.array_join(F.filter(own, lambda x: x.isNotNull()), "\n"), F.lit("\n"))


def _openings(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, root)``: the message that each reply's chain of parents ends at.

    Every round doubles the length of the pointers, and only those that moved go on.
    """
    state = scratch.keep(replies.select("id", F.col("parent_id").alias("root"), F.lit(True).alias("moves")), "pointers")
    while not state.where("moves").isEmpty():
        further = state.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = state.where("moves").join(further, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moves"))
        state = scratch.keep(moved.unionByName(state.where("NOT moves")), "pointers")
    return state.select("id", "root")


def _latest_earlier(members: DataFrame, asked: DataFrame, block: Callable[[Column], Column]) -> DataFrame:
    """``asked`` with ``original``, the last message of its ``common`` set sent before ``when``.

    Each slice of time is searched by itself and takes over the last message of those before.
    """
    nothing = F.lit(None)
    events = asked.withColumn("member", nothing.cast(members.schema["original"].dataType)).unionByName(
        members.select("thread", "common", F.col("original").alias("when"), F.col("original").alias("member")),
        allowMissingColumns=True).withColumn("block", block(F.col("when.sent")))
    key = ["thread", "common", "block"]
    before = Window.partitionBy("thread", "common").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(key).agg(F.max("member").alias("last")).select(*key, F.max("last").over(before).alias("carried"))
    # A message's own row comes after what it asks for, so it never finds itself.
    within = Window.partitionBy(key).orderBy("when", F.col("member").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("nearest", F.max("member").over(within)).where("member IS NULL")
    return found.withColumnRenamed("thread", "t").withColumnRenamed("common", "c").withColumnRenamed("block", "b").join(
        carried, (F.col("t") == F.col("thread")) & (F.col("c") == F.col("common")) & (F.col("b") == F.col("block"))) \
        .withColumn("original", F.coalesce("nearest", "carried")).where("original IS NOT NULL")


def _parents(passages: DataFrame, block: Callable[[Column], Column], scratch: Scratch) -> DataFrame:
    """``(id, parent_id, n_quotes)`` of every message that quotes."""
    quote = ["thread", "when", "level"]
    quoted = scratch.keep(passages.where("level > 0").groupBy(*quote, "hash").agg(F.count("*").alias("n")), "quoted")
    own = passages.where("level = 0").select("thread", "hash", F.col("when").alias("original")).distinct().join(
        quoted.select("thread", "hash").distinct(), ["thread", "hash"], "left_semi")
    own = scratch.keep(own, "own")
    holders = own.groupBy("thread", "hash").agg((F.count("*") > _FEW).alias("many"))
    own = scratch.keep(own.join(holders, ["thread", "hash"]), "holders")

    members = scratch.keep(own.where("many").groupBy("thread", "original").agg(F.bit_xor("hash").alias("common")), "members")
    sets = own.where("many").join(members, ["thread", "original"]).select("thread", "hash", "common").distinct()
    alike = scratch.keep(quoted.join(sets, ["thread", "hash"]).groupBy(*quote, "common").agg(F.sum("n").alias("n_common")), "alike")
    rare = quoted.join(own.where("NOT many"), ["thread", "hash"]).where(F.col("original") < F.col("when")) \
        .groupBy(*quote, "original").agg(F.sum("n").alias("n"))
    # What a message holds of a quotation is its rare passages and those of its common set.
    by_rare = rare.join(members, ["thread", "original"], "left").join(alike, [*quote, "common"], "left").select(
        "when", "level", (F.col("n") + F.coalesce("n_common", F.lit(0))).alias("n"), "original")
    by_common = _latest_earlier(members, alike, block).select("when", "level", F.col("n_common").alias("n"), "original")
    # The nearest level decides, then the number of passages, then the later message.
    best = by_rare.unionByName(by_common).groupBy("when").agg(F.max(F.struct(-F.col("level"), "n", "original")).alias("best"))
    return quoted.groupBy("when").agg(F.sum("n").alias("n_quotes")).join(best, "when", "left").select(
        F.col("when.id").alias("id"), F.col("best.original.id").alias("parent_id"), "n_quotes")


def link_quotes(messages: DataFrame, message: str = "message_id", thread: str = "thread_id", sent: str = "sent",
                text: str = "text", blocks: int = 64) -> DataFrame:
    """One row per message: ``message_id``, ``thread_id``, ``parent_id`` (null where none is
    found), ``conversation_id`` (its first message), ``place`` from 0 in order of sending,
    ``n_quotes`` and ``text`` without quotes.

    Ids are of any type with an order and ``sent`` is a long; equal times are ordered by id. ``blocks`` is the number of
    slices of time that very long conversations are searched and numbered in.
    """
    scratch = Scratch(messages.sparkSession, "quotes")
    stated = messages.select(F.col(message).alias("id"), F.col(thread).alias("thread"), F.col(sent).alias("sent"),
                             F.col(text).alias("text"))
    named = stated.where("id IS NOT NULL")
    rows = named.groupBy("id").agg(F.min(F.struct("sent", "thread", "text")).alias("m")).select("id", "m.*")
    rows = scratch.keep(rows, "messages")
    content = F.struct("sent", "thread", F.xxhash64("text").alias("hash"))
    shared = named.groupBy("id").agg(F.min(content).alias("a"), F.max(content).alias("b")).where("a <> b").select("id")
    shared = scratch.keep(shared, "shared_ids")
    others = named.join(shared, "id", "left_semi").subtract(rows.select("id", "thread", "sent", "text").join(shared, "id", "left_semi"))
    quotes = F.filter(lines(F.col("text")), lambda x: (quote_level(x) > 0) & (_normal(x) != ""))
    nobody = F.lit(None).cast(stated.schema["id"].dataType)
    alone = stated.where("id IS NULL").unionByName(others).select(
        F.col("id").alias("message_id"), F.col("thread").alias("thread_id"), nobody.alias("parent_id"),
        nobody.alias("conversation_id"), F.lit(0).cast("long").alias("place"), F.size(quotes).cast("long").alias("n_quotes"),
        own_text(F.col("text")).alias("text"))

    when = F.struct("sent", "id").alias("when")
    passages = rows.select("thread", when, F.explode(lines(F.col("text"))).alias("line")).select(
        "thread", "when", quote_level(F.col("line")).alias("level"), _normal(F.col("line")).alias("passage")) \
        .where("passage <> ''").select("thread", "when", "level", F.xxhash64("passage").alias("hash"))
    cuts = rows.approxQuantile("sent", [k / blocks for k in range(1, blocks)], 0.001)

    def block(time: Column) -> Column:
        return sum((F.coalesce(time > c, F.lit(False)).cast("int") for c in sorted(set(cuts))), F.lit(0))

    parents = scratch.keep(_parents(passages, block, scratch), "parents")

    roots = _openings(parents.where("parent_id IS NOT NULL"), scratch)
    placed = rows.select("id", "thread", "sent", own_text(F.col("text")).alias("text")).join(parents, "id", "left") \
        .join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    placed = scratch.keep(placed.withColumn("block", block(F.col("sent"))), "placed")
    counts = placed.groupBy("root", "block").agg(F.count("*").alias("n"), F.min(F.struct("sent", "id")).alias("first"))
    earlier_blocks = Window.partitionBy("root").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opening = counts.groupBy("root").agg(F.min("first").alias("start"))
    offsets = counts.select("root", "block", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0)).alias("before")) \
        .join(opening.select("root", F.col("start.id").alias("conversation_id")), "root")
    within = F.row_number().over(Window.partitionBy("root", "block").orderBy("sent", "id")) - 1
    return placed.withColumn("within", within).join(offsets, ["root", "block"]).select(
        F.col("id").alias("message_id"), F.col("thread").alias("thread_id"), "parent_id", "conversation_id",
        (F.col("before") + F.col("within")).alias("place"), F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"), "text") \
        .unionByName(alone)
