"""Conversations from messages that quote each other.

Replies often repeat what they answer, each line marked with one '>' per reply level. The
lines of every message are parsed into its own text and the passages that it quotes. The message
replied to is the latest earlier one whose own text, with as many of its quotes as possible, is
what the reply quotes. Where only a part is quoted, single lines tell which text it comes from.
Following these links to their start gives conversations, in which each message keeps only its
own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassabok.functions.prefix import running_totals
from kassabok.llm.skew import join_groups
from kassabok.llm.staging import staged

MARKS = r"^[ \t]*(>[> \t]*)"
MAX_DEPTH_DOUBLINGS = 40
# Messages with equal passages that one task lines up.
BLOCK_MESSAGES = 1 << 16


def _normalised(line: Column) -> Column:
    """Case, blanks and quote marks don't tell lines apart."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))


def quoted_lines(messages: DataFrame) -> DataFrame:
    """Every line that isn't blank: message_id, line (number), level (0: own text), hash, text."""
    lines = messages.select("message_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\r?\n")).alias("line", "text"))
    level = F.length(F.regexp_replace(F.regexp_extract("text", MARKS, 1), "[^>]", ""))
    return lines.select("message_id", "line", level.alias("level"), _normalised(F.col("text")).alias("plain"), "text").where(
        "plain != ''"
    ).select("message_id", "line", "level", F.xxhash64("plain").alias("hash"), "text")


def _passages(lines: DataFrame) -> DataFrame:
    """message_id, level, wrote and quoted: hashes of what a message says down to this level, as
    it stands there and as the message that it replies to would have written it."""
    text = F.xxhash64(F.transform(F.array_sort(F.collect_list(F.struct("line", "hash"))), lambda x: x["hash"]))
    down = Window.partitionBy("message_id").orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lines.groupBy("message_id", "level").agg(text.alias("said")).select(
        "message_id", "level", F.bit_xor(F.xxhash64("level", "said")).over(down).alias("wrote"),
        F.bit_xor(F.when(F.col("level") > 0, F.xxhash64(F.col("level") - 1, "said"))).over(down).alias("quoted"),
    )


def _line_authors(lines: DataFrame, block_messages: int) -> DataFrame:
    """message_id and author: the first message that wrote most lines of the outermost quote.

    A line belongs to the first message that wrote it, so a line that everyone writes has one
    author and costs one row. Ties go to the latest message.
    """
    author = lines.where("level <= 1").groupBy("hash").agg(
        F.min(F.when(F.col("level") == 0, F.col("message_id"))).alias("author"), F.count_if(F.col("level") == 1).alias("quoters")
    )
    quoted = lines.where("level = 1").select("message_id", "hash")
    found = join_groups(quoted, author, ["hash"], "quoters", group_rows=block_messages).where("author < message_id")
    votes = found.groupBy("message_id", "author").agg(F.count("*").alias("n"))
    return votes.groupBy("message_id").agg(F.expr("max_by(author, struct(n, author))").alias("author"))


def reply_links(lines: DataFrame, *, block_messages: int = BLOCK_MESSAGES) -> DataFrame:
    """message_id and reply_to: the latest earlier message that wrote what this one quotes.

    The more levels of the quote agree, the better, so equal texts are told apart by what they
    answer. If no message wrote the whole outermost quote, it is the latest copy of the one that
    wrote most of its lines.
    """
    passages = staged(_passages(lines), "passages")
    whole = passages.groupBy("message_id").agg(F.xxhash64(F.lit("whole"), F.max_by("wrote", "level")).alias("passage"))
    authors = staged(_line_authors(lines, block_messages), "line-authors")
    replies = authors.groupBy("author").agg(F.count("*").alias("replies")).join(whole.withColumnRenamed("message_id", "author"), "author")
    by_lines = join_groups(authors, replies, ["author"], "replies", group_rows=block_messages)
    wrote = passages.select("message_id", F.col("wrote").alias("passage")).unionByName(whole)
    quoted = passages.where("level > 0").select("message_id", F.col("quoted").alias("passage"), "level").unionByName(
        by_lines.select("message_id", "passage", F.lit(0).alias("level"))
    )
    # Writers and quoters of a passage in one line: each quoter takes the last writer before it.
    both = staged(wrote.withColumn("level", F.lit(None).cast("int")).unionByName(quoted), "passages-in-line")
    writer = F.when(F.col("level").isNull(), F.col("message_id"))
    found = running_totals(both, ["passage"], "message_id", maxes={"writer": writer}, inclusive=False, block_rows=block_messages)
    return found.where("level IS NOT NULL AND writer IS NOT NULL").groupBy("message_id").agg(F.max_by("writer", "level").alias("reply_to"))


def conversations(messages: DataFrame) -> DataFrame:
    """Link messages by their quotes and return them without quotes, by conversation.

    Takes message_id (unique BIGINT, rising with time), role and text; other columns are
    ignored. Returns one row per message: conversation_id (the first message's id), depth
    (replies between it and this one), message_id, reply_to, role, text. Ordering by
    (conversation_id, depth, message_id) gives reply order. A message that quotes nothing
    known starts a conversation. Blank lines and quotes are left out of text; a null text or one
    with quotes only becomes an empty one.
    """
    lines = staged(quoted_lines(messages), "message-lines")
    links = staged(messages.select("message_id").join(reply_links(lines), "message_id", "left"), "reply-links")
    # Each message points up by a jump that doubles in every round, until it reaches the start.
    jumps = links.select("message_id", F.coalesce("reply_to", "message_id").alias("up"), F.col("reply_to").isNotNull().cast("int").alias("depth"))
    for _ in range(MAX_DEPTH_DOUBLINGS):
        step = jumps.where("depth > 0").select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        jumps = staged(
            jumps.join(step, "up", "left").select(
                "message_id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("next").isNotNull().alias("moved"),
            ),
            "reply-roots",
        )
        if jumps.where("moved").isEmpty():
            break
        jumps = jumps.drop("moved")
    own = lines.where("level = 0").groupBy("message_id").agg(F.array_sort(F.collect_list(F.struct("line", "text"))).alias("own"))
    return (
        messages.select("message_id", "role").join(links, "message_id").join(jumps.select("message_id", "up", "depth"), "message_id")
        .join(own, "message_id", "left")
        .select(
            F.col("up").alias("conversation_id"), "depth", "message_id", "reply_to", "role",
            F.coalesce(F.array_join("own.text", "\n"), F.lit("")).alias("text"),
        )
    )
