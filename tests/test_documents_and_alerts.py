"""Conversation documents, and alerts on deleted evidence.  All addresses and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import data_dir
from tests.helpers import rows_by
from tracefold.operators.feed import feed_message_state
from tracefold.operators.search import DEFAULT_TERMS, term_hits
from tracefold.plans import documents, runs
from tracefold.schemas import MESSAGE_FEED
from tracefold.sources import tables


def test_untimed_messages_stay_with_the_day_before_them(spark, monkeypatch):
    monkeypatch.setattr(documents, "SLICE_RECORDS", 1)  # every message in a slice of its own
    day = [dt.datetime(2022, 3, n, 9, 30, 1, 900_000) for n in range(1, 4)]
    rows = [
        (1, 1, 1, day[2], None, "a"), (1, 1, 2, day[2], day[0], "b"), (1, 1, 3, day[2], None, "c\n"), (1, 1, 4, day[2], day[1], ""),
        (1, 0, 9, None, None, "d"),
    ]
    rows = [(*r, "x@example.org", "U", "normal") for r in rows]
    schema = "export_id long, conv_seq long, row_num long, conversation_datetime timestamp_ntz, sent_at timestamp_ntz, message_text string, "
    messages = spark.createDataFrame(rows, schema + "sender_email string, conversation_uid string, message_status string")
    got = [(r["conv_seq"], r["day"] and r["day"].day, r["first_row_num"], r["body"]) for r in rows_by(documents.conversation_documents(messages), "conv_seq", "day")]
    assert got == [
        (0, None, 9, "no time x@example.org: d"),
        (1, 1, 2, "2022-03-01 09:30:01 x@example.org: b\nno time x@example.org: c\n"),
        (1, 2, 4, "2022-03-02 09:30:01 x@example.org: "),
        (1, 3, 1, "no time x@example.org: a"),
    ]


def test_alerts_match_the_batch_state(spark):
    folder = data_dir("odd")
    state = feed_message_state(tables.message_feed(spark, folder)).where("is_deleted")
    state = state.withColumn("hit_terms", term_hits(state["message_text"], DEFAULT_TERMS)).where("size(hit_terms) > 0")
    got = runs.stream_spoliation_alerts(spark, folder)
    assert sorted(map(str, got.collect())) == sorted(map(str, state.select(*got.columns).collect()))
