"""The live message capture: message state and timing features per channel.

Every captured post has its own send time, so gaps, durations and bursts are
real measurements here.  Redelivered events are identical copies and count
once.  One channel carries a large share of all events, so gaps are computed
with ``ordered_scan`` over hour buckets of send time rather than one window
per channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.functions.dates import seconds_between
from tracefold.operators.scan import HOUR_MICROS, ordered_scan, session_starts
from tracefold.sources.storage import checkpoint_root

FEED_COLUMNS = [
    "event_id", "kind", "target_event_id", "conversation_ref", "sender_email",
    "sent_at", "received_at", "message_text",
]


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event_id; redelivered copies are identical, so any copy stands."""
    return feed.select(*FEED_COLUMNS).dropDuplicates(["event_id"])


def posts(feed: DataFrame) -> DataFrame:
    return distinct_events(feed.where(F.col("kind") == F.lit("post")))


def feed_message_state(feed: DataFrame) -> DataFrame:
    """Every post with its deletion state; captured text is kept as evidence.

    ``deleted_at`` is the earliest non-null send time among the delete events
    naming the post.  Deletions naming no post are ignored.
    """
    deletions = (
        feed.where((F.col("kind") == F.lit("delete")) & F.col("target_event_id").isNotNull())
        .groupBy(F.col("target_event_id").alias("event_id"))
        .agg(F.min("sent_at").alias("deleted_at"))
        .withColumn("_deleted", F.lit(True))
    )
    return posts(feed).join(deletions, "event_id", "left").select(
        "event_id",
        "conversation_ref",
        "sender_email",
        "sent_at",
        "message_text",
        F.coalesce(F.col("_deleted"), F.lit(False)).alias("is_deleted"),
        "deleted_at",
    )


def feed_time_gaps(feed: DataFrame) -> DataFrame:
    """Seconds since the previous post of the channel, by send time then event_id."""
    scanned = ordered_scan(
        posts(feed).select("event_id", "conversation_ref", "sender_email", "sent_at"),
        ["conversation_ref"],
        "sent_at",
        "event_id",
        time_bucket_micros=HOUR_MICROS,
        position_col="message_sequence",
        previous_col="_prev_sent",
    )
    return scanned.select(
        "event_id",
        "conversation_ref",
        "sender_email",
        "sent_at",
        "message_sequence",
        seconds_between(F.col("_prev_sent"), F.col("sent_at")).alias("time_gap_seconds"),
    )


def feed_conversation_duration(feed: DataFrame) -> DataFrame:
    """First and last send time, duration, posts, distinct senders, deletion flag."""
    state = feed_message_state(feed)
    agg = state.groupBy("conversation_ref").agg(
        F.min("sent_at").alias("conversation_start"),
        F.max("sent_at").alias("conversation_end"),
        F.count(F.lit(1)).alias("message_count"),
        F.count_distinct("sender_email").alias("participant_count"),
        F.bool_or("is_deleted").alias("has_deleted"),
    )
    return agg.select(
        "conversation_ref",
        "conversation_start",
        "conversation_end",
        seconds_between(F.col("conversation_start"), F.col("conversation_end")).alias(
            "conversation_duration_seconds"
        ),
        "message_count",
        "participant_count",
        "has_deleted",
    )


def feed_burst_activity(feed: DataFrame, burst_threshold_seconds: int = 60) -> DataFrame:
    """Posts sent within the threshold after the previous post, and their share."""
    return feed_bursts_of_gaps(feed_time_gaps(feed), burst_threshold_seconds)


def feed_bursts_of_gaps(gaps: DataFrame, burst_threshold_seconds: int = 60) -> DataFrame:
    """``feed_burst_activity`` from the result of ``feed_time_gaps``."""
    agg = gaps.groupBy("conversation_ref").agg(
        F.count_if(F.col("time_gap_seconds") <= F.lit(float(burst_threshold_seconds))).alias(
            "burst_message_count"
        ),
        F.count(F.lit(1)).alias("total_messages"),
    )
    return agg.select(
        "conversation_ref",
        "burst_message_count",
        "total_messages",
        F.try_divide(F.col("burst_message_count"), F.col("total_messages")).cast("double").alias(
            "burst_ratio"
        ),
        F.lit(int(burst_threshold_seconds)).cast("long").alias("burst_threshold_seconds"),
    )


# Silence longer than this many seconds starts a new session.
SESSION_GAP_SECONDS = 1800


def conversation_sessions(posts_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each channel's posts into sessions separated by long silences.

    Posts with a send time are ordered by ``sent_at`` then ``event_id``; a post
    more than ``gap_seconds`` after the previous one starts a session.  Returns
    ``conversation_ref, session_start, session_end, posts, senders``.
    """
    dated = posts_df.where(F.col("sent_at").isNotNull()).select(
        "event_id", "conversation_ref", "sender_email", "sent_at"
    )
    sessioned = session_starts(dated, ["conversation_ref"], "sent_at", "event_id", gap_seconds)
    return sessioned.groupBy("conversation_ref", "session_start").agg(
        F.max("sent_at").alias("session_end"),
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("sender_email").alias("senders"),
    )


def deletion_episodes(feed: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Runs of two or more deletions by one sender, none over ``gap_seconds`` after the last.

    Deletions count over all channels, once each; those without a sender or a send
    time belong to no episode.  ``deleted_posts`` counts the captured posts that the
    deletions name, so a deletion that names none adds nothing.
    """
    checkpoint_root(feed.sparkSession)
    known = (F.col("kind") == F.lit("delete")) & F.col("sender_email").isNotNull() & F.col("sent_at").isNotNull()
    named = feed.where(F.col("kind") == F.lit("post")).select(
        F.col("event_id").alias("target_event_id"), F.col("event_id").alias("post_id")
    )
    deletions = (
        distinct_events(feed.where(known))
        .join(named.distinct(), "target_event_id", "left")
        .select("event_id", "sender_email", "sent_at", "conversation_ref", "post_id")
        .checkpoint()  # the scan reads it several times
    )
    return (
        session_starts(deletions, ["sender_email"], "sent_at", "event_id", gap_seconds)
        .groupBy("sender_email", F.col("session_start").alias("episode_start"))
        .agg(
            F.max("sent_at").alias("episode_end"),
            F.count(F.lit(1)).alias("deletions"),
            F.count_distinct("post_id").alias("deleted_posts"),
            F.count_distinct("conversation_ref").alias("conversations"),
        )
        .where(F.col("deletions") >= 2)
    )
