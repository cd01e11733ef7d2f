"""Conversations from messages that quote one another, in SQL functions only.

A line's quote level is the number of ``>`` marks before it.  Lines of one level
in a row form a block.  Its sentences, however they are wrapped, and its lines are
normalised, hashed and joined to the first message of the thread that has them
as its own.  The message answers the one that most of its directly quoted text
comes from.  Deeper quotes belong to earlier answers; they count only if no
message has what is quoted above them.  Following the answers
back gives each message the root of its conversation.  An answer always comes
after what it answers, so the order of the thread is the reply order.

Messages without quotes, with null texts or with quotes that no earlier message
has start conversations of their own.  Rows equal in thread and order count as
one message in links, and each is returned.  Rows without a thread or an order
link to nothing.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursa.llm.tables import written

MARKS = r"^\s*+(?:>\s?+)++"
#: Where a sentence or a paragraph ends.
ENDS = r"(?<=[.!?\u2026\u3002\uff01\uff1f])\s+|\n\s*\n"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[^>]", ""))


def _passages(text: Column) -> Column:
    """The lines and sentences of a text with their quote levels, normalised."""
    lines = F.transform(_lines(F.translate(text, "\x01\x02", "  ")), lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, MARKS, "").alias("line")))
    # A block starts with its level between two control characters.
    starts = lambda at: (at == 0) | (F.get(lines, at - 1)["level"] != F.get(lines, at)["level"])
    joined = F.transform(lines, lambda l, at: F.concat(F.when(starts(at), F.concat(F.lit("\x01"), l["level"], F.lit("\x02"))).otherwise("\n"), l["line"]))
    blocks = F.filter(F.split(F.array_join(joined, ""), "\x01"), lambda block: block != "")

    def normalised(block: Column) -> Column:
        body = F.substring_index(block, "\x02", -1)
        words = F.transform(F.array_union(F.split(body, "\n"), F.split(body, ENDS)), lambda part: F.trim(F.regexp_replace(F.lower(part), r"[^\p{L}\p{N}]+", " ")))
        level = F.substring_index(block, "\x02", 1).cast("int")
        return F.transform(F.array_distinct(words), lambda w: F.struct(level.alias("level"), w.alias("words")))

    return F.flatten(F.transform(blocks, normalised))


def own_text(text: Column) -> Column:
    """The text without quoted lines; null stays null."""
    own = F.array_join(F.filter(_lines(text), lambda line: ~line.rlike(MARKS)), "\n")
    return F.when(text.isNotNull(), F.trim(own, F.lit(" \n\t")))


def link_quotations(messages: DataFrame, thread_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """``messages`` without quotes, with ``reply_to`` (the order of the answered
    message), ``root`` (that of the conversation's first) and ``depth`` (answers
    in between).  Columns with these names are replaced."""
    messages = messages.drop("reply_to", "root", "depth")
    held = messages.select(F.col(thread_col).alias("thread"), F.col(order_col).alias("at"), F.col(text_col).alias("text"))
    lines = held.where("thread is not null and at is not null and text is not null").select("thread", "at", F.inline(_passages(F.col("text"))))
    lines = lines.where("words <> ''").select("thread", "at", "level", F.xxhash64("words").alias("passage"), F.length("words").alias("size"))
    lines = written(lines, "passages")
    first = lines.where("level = 0").groupBy("thread", "passage").agg(F.min("at").alias("original"))
    first = written(first, "original_passages")
    quoted = lines.where("level > 0").join(first, ["thread", "passage"]).where("original < at")
    shares = quoted.groupBy("thread", "at", "level", "original").agg(F.sum("size").alias("size"))
    replies = shares.groupBy("thread", "at").agg(F.max_by("original", F.struct(-F.col("level"), "size", "original")).alias("reply_to"))
    replies = written(replies.withColumn("root", F.col("reply_to")).withColumn("depth", F.lit(1)), "replies")
    while True:  # each round doubles the answers that a message looks back over
        up = replies.select("thread", F.col("at").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        further = replies.join(up, ["thread", "root"], "left")
        moved = further.select(
            "thread", "at", "reply_to", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), "next"
        )
        moved = written(moved, "replies")
        replies = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            break
    of = lambda column: F.col(f"message.`{column}`")
    same = (of(thread_col) == F.col("reply.thread")) & (of(order_col) == F.col("reply.at"))
    joined = messages.alias("message").join(replies.alias("reply"), same, "left")
    kept = [own_text(of(c)).alias(c) if c == text_col else of(c) for c in messages.columns]
    root, depth = F.coalesce("reply.root", of(order_col)).alias("root"), F.coalesce("reply.depth", F.lit(0)).alias("depth")
    return joined.select(*kept, "reply.reply_to", root, depth)
