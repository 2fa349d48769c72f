"""Sessions and replies of exported conversations, by each message's own send time.

Exports date whole conversations only; the platforms' message logs give the send
times of single records.  Both functions take messages with a ``sent_at`` column,
null where a log has no time, and split conversations and pairs of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.dates import seconds_between
from tracefold.operators.scan import chunked_scan, session_starts
from tracefold.sources.storage import checkpoint_root

BLOCK = ["export_id", "conv_seq"]
PAIR = ["sender_email", "answered_email"]

# Messages of one conversation are read in slices of this many sequence numbers.
SEQUENCE_CHUNK = 1 << 16


def with_send_times(messages: DataFrame, times: DataFrame) -> DataFrame:
    """Add ``sent_at`` from the log line of each message's source record ``(export_id, ord)``."""
    known = times.where("sent_at IS NOT NULL").select("export_id", "ord", "sent_at")
    return messages.join(known.dropDuplicates(["export_id", "ord"]), ["export_id", "ord"], "left")


def session_summary_by_export(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each conversation block, split where it is silent for over ``gap_seconds``.

    Messages are taken in order of time, not of the file; those without a send time
    belong to no session.
    """
    timed = messages.where("sent_at IS NOT NULL")
    sessions = session_starts(timed, BLOCK, "sent_at", "row_num", gap_seconds).groupBy(*BLOCK, "session_start").agg(
        F.max("conversation_uid").alias("conversation_uid"),
        F.max("sent_at").alias("session_end"),
        F.count(F.lit(1)).alias("message_count"),
        F.count_distinct("sender_email").alias("sender_count"),
        F.count_if(F.col("message_status") == F.lit("deleted")).alias("deleted_count"),
    )
    # A block has no more sessions than silences fit into its time span, so one task can number them.
    number = F.row_number().over(Window.partitionBy(*BLOCK).orderBy("session_start")).cast("long")
    return sessions.select(
        *BLOCK,
        number.alias("session_number"),
        "conversation_uid",
        "session_start",
        "session_end",
        seconds_between(F.col("session_start"), F.col("session_end")).alias("duration_seconds"),
        "message_count",
        "sender_count",
        "deleted_count",
    )


def reply_network(messages: DataFrame) -> DataFrame:
    """Who answers whom, how often, and the exact median delay.

    A message answers the message just before it in its block when that has another
    sender.  Delays are negative where clocks disagree with the order of the file.
    """
    checkpoint_root(messages.sparkSession)
    sliced = messages.withColumn("_slice", F.expr(f"message_sequence div {SEQUENCE_CHUNK}"))
    before = F.struct("sender_email", "sent_at")
    scanned = chunked_scan(sliced, BLOCK, ["_slice"], [F.col("message_sequence")], carry=before, previous_col="_before")
    delay = seconds_between(F.col("_before.sent_at"), F.col("sent_at"))
    replies = (
        scanned.where(F.col("_before.sender_email") != F.col("sender_email"))
        .select("sender_email", F.col("_before.sender_email").alias("answered_email"), *BLOCK, "row_num", delay.alias("delay"))
        .checkpoint()  # counted, ranked and joined below
    )
    counts = replies.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_distinct(*BLOCK).alias("conversations"),
        F.count("delay").alias("timed_replies"),
    )
    timed = replies.where("delay IS NOT NULL").withColumn("_second", F.floor("delay").cast("long"))
    order = [F.col("delay"), F.col("export_id"), F.col("row_num")]
    ranked = chunked_scan(timed, PAIR, ["_second"], order, position_col="_rank")
    middle = F.expr("_rank IN ((timed_replies + 1) div 2, (timed_replies + 2) div 2)")
    medians = (
        ranked.select(*PAIR, "delay", "_rank")
        .join(counts.select(*PAIR, "timed_replies"), PAIR)
        .where(middle)
        .groupBy(*PAIR)
        .agg(F.avg("delay").alias("median_reply_seconds"))
    )
    return counts.join(medians, PAIR, "left").select(
        *PAIR, "replies", "conversations", "timed_replies", "median_reply_seconds"
    )
