"""Jobs that read the written message table: triage reports and timing features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefold.operators.feed import feed_bursts_of_gaps, feed_conversation_duration, feed_time_gaps
from tracefold.operators.reports import (
    conversation_volume,
    conversations_with_deleted_messages,
    participant_activity,
    timeline_activity,
)
from tracefold.operators.timing import bursts_of_gaps, conversation_duration, with_time_gaps
from tracefold.plans.common import JobResult, read_table, write_and_count
from tracefold.schemas import CLEAN_MESSAGES
from tracefold.sources.storage import checkpoint_root

GAP_COLUMNS = [
    "export_id", "row_num", "conversation_uid", "sender_email", "conversation_datetime",
    "message_sequence", "message_status",
]


def read_message_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The message table written by the transform job, with its declared schema."""
    return read_table(spark, path, CLEAN_MESSAGES, fmt)


def investigation_job(
    spark: SparkSession, messages_path: str, out_dir: str, fmt: str = "parquet"
) -> JobResult:
    """Write the four triage reports computed from the stored message table."""
    messages = read_message_table(spark, messages_path, fmt)
    reports = {
        "conversations_with_deleted_messages": conversations_with_deleted_messages(messages),
        "participant_activity": participant_activity(messages),
        "conversation_volume": conversation_volume(messages),
        "timeline_activity": timeline_activity(messages),
    }
    return JobResult(tables=write_and_count(spark, reports, out_dir, fmt))


def features_job(
    spark: SparkSession,
    messages_path: str,
    out_dir: str,
    burst_threshold_seconds: int = 60,
    fmt: str = "parquet",
) -> JobResult:
    """Write message time gaps, conversation durations and burst activity.

    The gaps are worked out and stored once; all three tables come from them.
    """
    checkpoint_root(spark)
    messages = read_message_table(spark, messages_path, fmt)
    gaps = with_time_gaps(messages.select(*GAP_COLUMNS, "message_text", "has_deleted_in_conversation")).checkpoint()
    features = {
        "message_time_gaps": gaps.select(*GAP_COLUMNS, "time_gap_seconds"),
        "conversation_duration": conversation_duration(gaps),
        "burst_activity": bursts_of_gaps(gaps, burst_threshold_seconds),
    }
    return JobResult(tables=write_and_count(spark, features, out_dir, fmt))


def feed_features_job(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    burst_threshold_seconds: int = 60,
    fmt: str = "parquet",
) -> JobResult:
    """Write gaps, durations and bursts of the live capture; the gaps are worked out once."""
    checkpoint_root(spark)
    gaps = feed_time_gaps(feed).checkpoint()
    features = {
        "feed_time_gaps": gaps,
        "feed_conversation_duration": feed_conversation_duration(feed),
        "feed_burst_activity": feed_bursts_of_gaps(gaps, burst_threshold_seconds),
    }
    return JobResult(tables=write_and_count(spark, features, out_dir, fmt))
