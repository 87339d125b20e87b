"""Conversations rebuilt from quoted replies.

Messages quote what they answer with `>` marks, once per level. The hash of the
whole passage at a level, whatever its line breaks, and those of its lines are
joined to what messages wrote themselves. Each points to one earlier message,
and the fewer messages have that text, the more it counts, so that signatures
hardly do. A part of a message is thus enough to find it. Replies then form
threads, read in order without the quotes. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dailyvitals.llm.components import stored

# Possessive, so that any number of marks is read without going back.
QUOTE = r"^(?:\s?>)++\s?"
ATTRIBUTION = r"(?i)^\s*+on .{1,300} wrote:\s*+$"
BLANKS = " \t\n\x0b\f\r"
# What a text counts that only one message wrote, per line.
UNIT = 1_000_000


def _marks(line: Column) -> Column:
    """Quote level of a line: the number of leading `>` marks."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"\s", ""))


def _plain(line: Column) -> Column:
    """A line without quote marks, case and extra white space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"\s+", " "))


def _texts(lines: Column) -> Column:
    """Hashes of plain lines, one each, and of the whole passage they make,
    with the number of lines that each stands for."""
    distinct = F.array_distinct(lines)
    single = F.transform(distinct, lambda line: F.struct(F.xxhash64(line).alias("hash"), F.lit(1).alias("lines")))
    whole = F.struct(
        F.xxhash64(F.lit("whole"), F.array_join(lines, " ")).alias("hash"), F.size(distinct).alias("lines")
    )
    return F.when(F.size(lines) > 0, F.concat(single, F.array(whole)))


def _answered(quotes: DataFrame, written: DataFrame) -> DataFrame:
    """`message` and `answered`, the earlier message it quotes."""
    written = written.distinct()
    # The nearest message before the quote in the same conversation, by one pass
    # over what was written and quoted there. A message doesn't quote itself.
    said = written.select("conv_id", "hash", F.col("writer").alias("message"), F.lit(1).alias("said"))
    in_order = Window.partitionBy("conv_id", "hash").orderBy("message.turn", "said")
    nearest = F.last(F.when(F.col("said") == 1, F.col("message")), ignorenulls=True)
    near = (
        quotes.withColumn("said", F.lit(0)).unionByName(said, allowMissingColumns=True)
        .withColumn("nearest", nearest.over(in_order))
        .where("said = 0")
    )
    texts = written.groupBy("hash").agg(F.min("writer").alias("origin"), F.count("*").alias("writers"))
    writer = F.coalesce("nearest", F.when(F.col("origin") < F.col("message"), F.col("origin")))
    votes = (
        near.join(texts, "hash")
        .select("message", "level", writer.alias("writer"), F.floor(F.col("lines") * UNIT / F.col("writers")).alias("votes"))
        .where("writer is not null")
        .groupBy("message", "level", "writer").agg(F.sum("votes").alias("votes"))
    )
    here = F.col("writer.conv_id") == F.col("message.conv_id")
    return votes.groupBy("message").agg(
        F.max_by("writer", F.struct(-F.col("level"), "votes", here, "writer")).alias("answered")
    )


def link_quotes(messages: DataFrame) -> DataFrame:
    """Messages (`conv_id`, `turn`, `role`, `text`) in threads: adds
    `thread_conv_id` and `thread_turn`, the message the thread began with,
    `depth`, the number of replies from there, `reply_to_conv_id` and
    `reply_to_turn`, and leaves in `text` only what the message itself says.
    Sorting a thread by depth, `conv_id` and `turn` gives reply order.

    A message answers an earlier one, by `conv_id` and `turn`, that is quoted at
    the lowest level at which any can be found. There, the whole passage and
    each of its lines point to the nearest message before in the same
    conversation that has them, or else to the first anywhere. Each counts its
    lines divided by the messages that have it; the message with the highest
    sum is answered, of equals one in the same conversation, then the latest.
    Messages without a known quote, without an id or without a turn begin a
    thread. Null texts stay null; repeated rows stay and are placed alike.
    Other columns are ignored.
    """
    lines = F.split("text", "\n", -1)
    read = messages.select("conv_id", "turn", "role", "text").withColumn("lines", lines)
    own = F.filter("lines", lambda line: (_marks(line) == 0) & ~line.rlike(ATTRIBUTION))
    said = F.trim(F.array_join(own, "\n"), F.lit(BLANKS))
    known = read.where("conv_id is not null and turn is not null").withColumn(
        "message", F.struct("conv_id", "turn")
    )
    spoken = F.filter(F.transform(own, _plain), lambda line: line != "")
    written = known.select(
        "conv_id", F.col("message").alias("writer"), F.explode(_texts(spoken)).alias("text")
    ).select("conv_id", "writer", "text.hash")
    quoted = F.filter(
        F.transform("lines", lambda line: F.struct(_marks(line).alias("level"), _plain(line).alias("plain"))),
        lambda line: (line["level"] > 0) & (line["plain"] != "") & ~line["plain"].rlike(ATTRIBUTION),
    )
    passage = F.transform(
        F.filter("quoted", lambda line: line["level"] == F.col("level")), lambda line: line["plain"]
    )
    quotes = (
        known.select("conv_id", "message", quoted.alias("quoted"))
        .withColumn("level", F.explode(F.array_distinct("quoted.level")))
        .select("conv_id", "message", "level", F.explode(_texts(passage)).alias("text"))
        .select("conv_id", "message", "level", "text.hash", "text.lines")
        .distinct()
    )
    replies = _answered(quotes, written)
    placed = _thread_roots(stored(replies, "replies"))
    return (
        read.withColumn("text", said)
        .withColumn("message", F.struct("conv_id", "turn"))
        .join(placed, "message", "left")
        .select(
            F.coalesce("root.conv_id", "conv_id").alias("thread_conv_id"),
            F.coalesce("root.turn", "turn").alias("thread_turn"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "conv_id",
            "turn",
            F.col("answered.conv_id").alias("reply_to_conv_id"),
            F.col("answered.turn").alias("reply_to_turn"),
            "role",
            "text",
        )
    )


def _thread_roots(replies: DataFrame) -> DataFrame:
    """`message`, `answered`, `root` and `depth` of every reply. Each round
    doubles the steps taken towards the root; replies that have reached it sit
    out the rounds that longer threads need."""
    placed = stored(
        replies.withColumns({"root": F.col("answered"), "depth": F.lit(1), "open": F.lit(True)}),
        "threads",
    )
    while placed.where("open").limit(1).count():
        further = placed.select(
            F.col("message").alias("root"),
            F.col("root").alias("next_root"),
            F.col("depth").alias("more"),
            F.col("open").alias("goes_on"),
        )
        moved = placed.where("open").join(further, "root", "left").select(
            "message",
            "answered",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("goes_on", F.lit(False)).alias("open"),
        )
        placed = stored(placed.where("not open").unionByName(moved), "threads")
    return placed.drop("open")
