"""Timing features of export conversations: gaps, durations and bursts.

On exports every message carries its block's date, so each non-null gap and
duration is 0; the functions take a ``time_col`` so that the same plans work
on messages with their own times.  Gaps come from ``ordered_scan``, which
splits a long conversation across tasks instead of sorting it in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.dates import seconds_between
from tracefold.operators.scan import HOUR_MICROS, ordered_scan
from tracefold.sources.storage import checkpoint_root

CONVERSATION_KEY = ["export_id", "conversation_uid"]

# The time that all messages of a conversation block share; they are scanned in slices
# of this many sequence numbers.  Other times are a message's own, scanned in hours.
BLOCK_TIME = "conversation_datetime"
SEQUENCE_CHUNK = 1 << 16


def _keyed(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("conversation_uid").isNotNull())


def _has_text():
    return F.col("message_text") != F.lit("")


def with_time_gaps(messages: DataFrame, time_col: str = BLOCK_TIME) -> DataFrame:
    """``messages`` with ``time_gap_seconds``, the seconds since the previous one of the conversation."""
    # Messages without a uid share the group key '' (a uid always holds a
    # hyphen, so it is never empty); their gaps are nulled afterwards.  One
    # scan then covers every message, with no union of two plans.
    grouped = messages.withColumn(
        "_conversation", F.coalesce(F.col("conversation_uid"), F.lit(""))
    )
    scanned = ordered_scan(
        grouped,
        ["export_id", "_conversation"],
        time_col,
        "message_sequence",
        **({"tiebreak_chunk": SEQUENCE_CHUNK} if time_col == BLOCK_TIME else {"time_bucket_micros": HOUR_MICROS}),
        previous_col="_prev_time",
    )
    gap = F.when(
        F.col("conversation_uid").isNotNull(),
        seconds_between(F.col("_prev_time"), F.col(time_col)),
    )
    return scanned.select(*messages.columns, gap.alias("time_gap_seconds"))


def order_keys(time_col: str = "conversation_datetime") -> list:
    """Review order of messages: conversation, time, sequence, nulls last."""
    return [
        F.col("export_id").asc(),
        F.col("conversation_uid").asc_nulls_last(),
        F.col(time_col).asc_nulls_last(),
        F.col("message_sequence").asc(),
        F.col("row_num").asc(),
    ]


def message_time_gaps(messages: DataFrame, time_col: str = "conversation_datetime") -> DataFrame:
    """Seconds since the previous message of the same conversation.

    Within ``(export_id, conversation_uid)`` messages are ordered by time
    (nulls last), then ``message_sequence``.  The gap is null for the first
    message, when either time is null, and for messages without a uid.
    """
    keep = [
        "export_id", "row_num", "conversation_uid", "sender_email", time_col,
        "message_sequence", "message_status",
    ]
    return with_time_gaps(messages.select(*keep), time_col)


def conversation_duration(messages: DataFrame, time_col: str = "conversation_datetime") -> DataFrame:
    """First and last time, duration, messages with text, senders, deletion flag."""
    t = F.col(time_col)
    agg = _keyed(messages).groupBy(*CONVERSATION_KEY).agg(
        F.min(t).alias("conversation_start"),
        F.max(t).alias("conversation_end"),
        F.count_if(_has_text()).alias("message_count"),
        F.count_distinct("sender_email").alias("participant_count"),
        F.bool_or("has_deleted_in_conversation").alias("has_deleted"),
    )
    return agg.withColumn(
        "conversation_duration_seconds",
        seconds_between(F.col("conversation_start"), F.col("conversation_end")),
    )


def burst_activity(
    messages: DataFrame,
    burst_threshold_seconds: int = 60,
    time_col: str = "conversation_datetime",
) -> DataFrame:
    """Messages that followed the previous one within the threshold, and their share.

    ``total_messages`` counts messages with non-empty text, so the ratio can
    exceed 1; it is null when that count is 0.
    """
    keep = ["export_id", "row_num", "conversation_uid", time_col, "message_sequence", "message_text"]
    return bursts_of_gaps(with_time_gaps(_keyed(messages).select(*keep), time_col), burst_threshold_seconds)


def bursts_of_gaps(gaps: DataFrame, burst_threshold_seconds: int = 60) -> DataFrame:
    """``burst_activity`` from messages that already have their ``time_gap_seconds``."""
    threshold = float(burst_threshold_seconds)
    agg = _keyed(gaps).groupBy(*CONVERSATION_KEY).agg(
        F.count_if(F.col("time_gap_seconds") <= F.lit(threshold)).alias("burst_message_count"),
        F.count_if(_has_text()).alias("total_messages"),
    )
    return agg.select(
        *CONVERSATION_KEY,
        "burst_message_count",
        "total_messages",
        F.try_divide(F.col("burst_message_count"), F.col("total_messages")).cast("double").alias(
            "burst_ratio"
        ),
        F.lit(int(burst_threshold_seconds)).cast("long").alias("burst_threshold_seconds"),
    )


def order_messages(messages: DataFrame, time_col: str = "conversation_datetime") -> DataFrame:
    """Every message with its dense, unique position in review order.

    Order: export, conversation uid as text (nulls last), time (nulls last),
    sequence, row number.  One range shuffle on this whole key, which no two
    messages share, splits exports and conversations of any size.  The sorted
    rows are stored, so that their places hold, and each partition is shifted by
    the rows of the partitions before it, a table of one row per partition.
    """
    checkpoint_root(messages.sparkSession)
    columns = ["export_id", "row_num", "conversation_uid", time_col, "message_sequence"]
    order = order_keys(time_col)
    ranged = messages.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition's number above its lowest 33 bits, and the row's place in them.
    placed = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_partition", F.shiftright("_id", 33))
    sizes = placed.groupBy("_partition").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_partition", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), "_partition").select(
        *columns, (F.col("_before") + place + 1).alias("position")
    )
