"""Validation, run totals, timing on real per-message times, and the feed.

All addresses, texts and identifiers written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import export_rows, rows_by
from tracefold import schemas
from tracefold.operators import feed, quality, timing
from tracefold.operators.messages import clean_messages, conversation_summary
from tracefold.operators.quality import ValidationError

BASIC = [
    ("APD40", None),
    ("Date and time:", "6/2/21 9:05:30 AM"),
    ("lena@harbor.example", "The crates are on the quay"),
    ("omar@harbor.example", "Which gate?"),
    ("lena@harbor.example", "[Deleted Message]"),
    ("Platform Call ID:", "call-9"),
    ("Conversation Identifier:", "case-77"),
]


def test_validation_passes_on_clean_messages(spark):
    messages = clean_messages(export_rows(spark, BASIC))
    row = quality.validate_messages(messages).first()
    assert row["passed"] and row["missing_columns"] == [] and row["null_senders"] == 0
    assert quality.validate_messages(messages.limit(0)).first()["passed"]


def test_validation_failures(spark):
    messages = clean_messages(export_rows(spark, BASIC))
    with pytest.raises(ValidationError, match=r"\['message_text', 'sender_email'\]"):
        quality.assert_valid(messages.drop("sender_email", "message_text"))
    with pytest.raises(ValidationError, match="sender"):
        quality.assert_valid(messages.withColumn("sender_email", F.lit(None).cast("string")))
    with pytest.raises(ValidationError, match="sequence"):
        quality.assert_valid(messages.withColumn("message_sequence", F.lit(0).cast("long")))


def test_run_totals(spark):
    rows = export_rows(spark, BASIC).unionByName(export_rows(spark, BASIC, export_id=2))
    totals = rows_by(quality.run_totals(conversation_summary(clean_messages(rows))), "export_id")
    assert [(t["export_id"], t["conversations"], t["messages"]) for t in totals] == [
        (None, 2, 6), (1, 1, 3), (2, 1, 3)
    ]


def _timed_messages(spark, offsets, texts=None):
    base = dt.datetime(2022, 5, 1, 12, 0, 0)
    texts = texts or ["x"] * len(offsets)
    data = [
        (1, f"APD1-1", "lena@harbor.example", base + dt.timedelta(seconds=o) if o is not None else None, i + 1, i + 1, t)
        for i, (o, t) in enumerate(zip(offsets, texts))
    ]
    df = spark.createDataFrame(
        data,
        "export_id bigint, conversation_uid string, sender_email string, t timestamp_ntz, "
        "message_sequence bigint, row_num bigint, message_text string",
    )
    return df.withColumns({
        "message_status": F.lit("normal"),
        "has_deleted_in_conversation": F.lit(False),
        "conversation_datetime": F.col("t"),
    })


def test_gaps_durations_bursts_on_real_times(spark):
    msgs = _timed_messages(spark, [0, 60, 121, 121])
    gaps = rows_by(timing.message_time_gaps(msgs, "t"), "row_num")
    assert [g["time_gap_seconds"] for g in gaps] == [None, 60.0, 61.0, 0.0]
    dur = timing.conversation_duration(msgs, "t").first()
    assert dur["conversation_duration_seconds"] == 121.0
    burst = timing.burst_activity(msgs, 60, "t").first()
    assert (burst["burst_message_count"], burst["total_messages"], burst["burst_ratio"]) == (2, 4, 0.5)


def test_gaps_order_by_time_not_sequence(spark):
    # Sequence order disagrees with time order; a null time sorts last.
    msgs = _timed_messages(spark, [30, 0, None, 10])
    gaps = {g["row_num"]: g["time_gap_seconds"] for g in timing.message_time_gaps(msgs, "t").collect()}
    assert gaps == {2: None, 4: 10.0, 1: 20.0, 3: None}


def test_zero_text_gives_null_ratio(spark):
    msgs = _timed_messages(spark, [0, 0], texts=["", ""])
    burst = timing.burst_activity(msgs, 60, "t").first()
    assert (burst["burst_message_count"], burst["total_messages"], burst["burst_ratio"]) == (1, 0, None)


def _feed(spark, events):
    return spark.createDataFrame(events, schemas.MESSAGE_FEED)


def test_feed_state_applies_deletions_and_ignores_orphans(spark):
    t = dt.datetime(2022, 1, 1, 10, 0, 0)
    later = dt.datetime(2022, 1, 2, 10, 0, 0)
    events = [
        (1, "post", None, "c1", "lena@harbor.example", t, t, "hi"),
        (1, "post", None, "c1", "lena@harbor.example", t, t, "hi"),
        (2, "post", None, "c1", "B@b.com", t + dt.timedelta(seconds=30), later, "yo"),
        (3, "delete", 2, "c1", "B@b.com", t + dt.timedelta(seconds=90), later, None),
        (4, "delete", 2, "c1", "B@b.com", t + dt.timedelta(seconds=60), later, None),
        (5, "delete", 99, "c1", "x@b.com", t, t, None),
    ]
    state = {r["event_id"]: r for r in feed.feed_message_state(_feed(spark, events)).collect()}
    assert sorted(state) == [1, 2]
    assert state[1]["is_deleted"] is False and state[1]["deleted_at"] is None
    assert state[2]["is_deleted"] is True and state[2]["message_text"] == "yo"
    assert state[2]["deleted_at"] == t + dt.timedelta(seconds=60)
    gaps = {r["event_id"]: (r["message_sequence"], r["time_gap_seconds"]) for r in feed.feed_time_gaps(_feed(spark, events)).collect()}
    assert gaps == {1: (1, None), 2: (2, 30.0)}


def test_sessions_split_on_long_silence(spark):
    t = dt.datetime(2022, 3, 1, 0, 0, 0)
    offsets = [0, 1800, 3601, 3601, 9000]
    events = [
        (i + 1, "post", None, "c", f"s{i % 2}@x.io", t + dt.timedelta(seconds=o), t, "m")
        for i, o in enumerate(offsets)
    ]
    sessions = rows_by(feed.conversation_sessions(_feed(spark, events)), "session_start")
    assert [(s["posts"], s["senders"]) for s in sessions] == [(2, 2), (2, 2), (1, 1)]
    assert sessions[1]["session_start"] == t + dt.timedelta(seconds=3601)


def test_positions_are_dense_across_large_and_small_exports(spark):
    # Made-up messages: export 2 holds most rows, and many share a conversation and a time.
    messages = spark.range(3000).selectExpr(
        "IF(id % 10 < 8, 2, id % 10) AS export_id",
        "id AS row_num",
        "IF(id % 7 = 0, NULL, concat('u-', id % 3)) AS conversation_uid",
        "IF(id % 5 = 0, NULL, timestamp_ntz '2020-01-01 00:00:00') AS conversation_datetime",
        "id % 4 AS message_sequence",
    )
    rows = timing.order_messages(messages).collect()

    def review_order(r):
        uid, time = r["conversation_uid"], r["conversation_datetime"]
        return r["export_id"], uid is None, uid or "", time is None, r["message_sequence"], r["row_num"]

    by_position = sorted(rows, key=lambda r: r["position"])
    assert [r["position"] for r in by_position] == list(range(1, 3001))
    assert by_position == sorted(rows, key=review_order)
