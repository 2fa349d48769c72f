"""Triage reports over the message table.

Two message counts exist on purpose: summaries count message rows, while the
activity reports count messages whose text is not empty.  Groupings on the
conversation uid leave out messages before the first marker of an export
(their uid is null).  Ranked reports break ties by their key so that the
order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.dates import day_of, hour_floor

CONVERSATION_KEY = ["export_id", "conversation_uid"]


def _has_text():
    return F.col("message_text") != F.lit("")


def _deleted():
    return F.col("message_status") == F.lit("deleted")


def conversations_with_deleted_messages(messages: DataFrame, true_totals: bool = False) -> DataFrame:
    """Conversations with deleted messages, most deletions first.

    ``total_messages`` counts the same filtered rows, so it equals
    ``deleted_message_count``; ``true_totals=True`` counts every message of
    the conversation instead.
    """
    keyed = messages.where(F.col("conversation_uid").isNotNull())
    if true_totals:
        agg = keyed.groupBy(*CONVERSATION_KEY).agg(
            F.count_if(_deleted()).alias("deleted_message_count"),
            F.count(F.lit(1)).alias("total_messages"),
        ).where(F.col("deleted_message_count") > 0)
    else:
        agg = keyed.where(_deleted()).groupBy(*CONVERSATION_KEY).agg(
            F.count("message_status").alias("deleted_message_count"),
            F.count(F.lit(1)).alias("total_messages"),
        )
    return agg.orderBy(F.desc("deleted_message_count"), "export_id", "conversation_uid")


def participant_activity(messages: DataFrame) -> DataFrame:
    """Per sender: messages with text and distinct conversations, busiest first."""
    agg = messages.groupBy("sender_email").agg(
        F.count_if(_has_text()).alias("message_count"),
        F.count_distinct("export_id", "conversation_uid").alias("conversations_involved"),
    )
    return agg.orderBy(F.desc("message_count"), "sender_email")


def conversation_volume(messages: DataFrame) -> DataFrame:
    """Per conversation: messages with text, distinct senders, deletion flag."""
    agg = messages.where(F.col("conversation_uid").isNotNull()).groupBy(*CONVERSATION_KEY).agg(
        F.count_if(_has_text()).alias("message_count"),
        F.count_distinct("sender_email").alias("participant_count"),
        F.bool_or("has_deleted_in_conversation").alias("has_deleted"),
    )
    return agg.orderBy(F.desc("message_count"), "export_id", "conversation_uid")


def timeline_activity(messages: DataFrame) -> DataFrame:
    """Message rows per clock hour of the conversation date, in time order."""
    dated = messages.where(F.col("conversation_datetime").isNotNull())
    agg = dated.groupBy(hour_floor(F.col("conversation_datetime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("message_count")
    )
    return agg.orderBy("hour")


def daily_activity(messages: DataFrame) -> DataFrame:
    """Per calendar day: message rows, distinct conversation blocks, deleted messages."""
    dated = messages.where(F.col("conversation_datetime").isNotNull())
    return dated.groupBy(day_of(F.col("conversation_datetime")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("export_id", "conv_seq").alias("conversations"),
        F.count_if(_deleted()).alias("deleted_messages"),
    )


def top_participants(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active senders by messages with text; ties by address.

    A top-k report, so the limit is the feature: ordering then limiting plans
    as a TakeOrderedAndProject that keeps only ``k`` rows per task, and the
    final ranking runs over those ``k`` rows alone.
    """
    top = participant_activity(messages).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("message_count"), "sender_email"))
    return top.select(
        rank.cast("long").alias("rank"),
        "sender_email",
        "message_count",
        "conversations_involved",
    )


def participant_activity_by_export(messages: DataFrame) -> DataFrame:
    """Per export and sender: messages with text, conversations, deleted messages."""
    return messages.groupBy("export_id", "sender_email").agg(
        F.count_if(_has_text()).alias("message_count"),
        F.count_distinct("conversation_uid").alias("conversations_involved"),
        F.count_if(_deleted()).alias("deleted_messages"),
    )


def deleted_conversation_participants(summary: DataFrame) -> DataFrame:
    """Blocks with deleted messages and who took part, from the conversation summary."""
    return summary.where(F.col("has_deleted_messages")).select(
        "export_id", "conv_seq", "conversation_uid", "conversation_datetime",
        "message_count", "deleted_count", "participants",
    )


def sender_first_last_seen(messages: DataFrame) -> DataFrame:
    """Per sender: first and last conversation time, exports and message rows."""
    return messages.groupBy("sender_email").agg(
        F.min("conversation_datetime").alias("first_seen"),
        F.max("conversation_datetime").alias("last_seen"),
        F.count_distinct("export_id").alias("exports"),
        F.count(F.lit(1)).alias("messages"),
    )


def sender_case_variants(messages: DataFrame) -> DataFrame:
    """Addresses written in more than one letter case, without merging them."""
    spellings = messages.groupBy("sender_email").agg(F.count(F.lit(1)).alias("_n"))
    folded = spellings.groupBy(F.lower(F.col("sender_email")).alias("sender_folded")).agg(
        F.array_sort(F.collect_list("sender_email")).alias("variants"),
        F.sum("_n").cast("long").alias("message_count"),
    )
    return folded.where(F.size("variants") >= 2)
