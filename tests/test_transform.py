"""The export transform on hand-written exports.

All addresses, texts and identifiers written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import export_rows, rows_by
from tracefold.config import TransformConfig
from tracefold.operators.messages import clean_messages, conversation_summary
from tracefold.operators.records import sequence_records
from tracefold.schemas import CLEAN_MESSAGE_COLUMNS

BASIC = [
    ("APD40", None),
    ("Date and time:", "6/2/21 9:05:30 AM"),
    ("lena@harbor.example", "The crates are on the quay"),
    ("omar@harbor.example", "Which gate?"),
    ("lena@harbor.example", "[Deleted Message]"),
    ("Platform Call ID:", "call-9"),
    ("Conversation Identifier:", "case-77"),
]

EDGE = [
    ("early@x.io", "before any marker"),
    ("APD7", None),
    ("Conversation Identifier:", None),
    ("Conversation Identifier:", "123e4567-e89b-12d3-a456-426614174000"),
    ("Conversation Identifier:", "ignored"),
    ("Date and time:", "10/10/19 4:10:12 PM"),
    ("b@x.io", "hi"),
    ("B@x.io", "[Deleted Message]"),
    ("b@x.io", None),
    ("Platform Call ID:", "p-1"),
    ("not an email", "dropped"),
    ("APD7", None),
    ("APD7", None),
    ("Conversation Identifier:", "abc-123"),
    ("Date and time:", "2/30/19 1:00:00 PM"),
    ("b@x.io", "[deleted message]"),
    ("c@x.io", "ok"),
    ("APD9", None),
    ("Date and time:", "1/2/69 12:00:00 AM"),
    ("c@x.io", None),
    ("c@x.io", None),
]


def test_basic_export(spark):
    msgs = clean_messages(export_rows(spark, BASIC))
    assert msgs.columns == CLEAN_MESSAGE_COLUMNS
    rows = rows_by(msgs, "row_num")
    assert [r["message_sequence"] for r in rows] == [1, 2, 3]
    assert [r["message_status"] for r in rows] == ["normal", "normal", "deleted"]
    assert all(r["has_deleted_in_conversation"] for r in rows)
    assert [r["row_num"] for r in rows] == [3, 4, 5]
    assert [r["message_len"] for r in rows] == [26, 11, 17]
    first = rows[0]
    assert first["conversation_uid"] == "APD40-1"
    assert first["conversation_id"] == "case-77"
    assert first["conversation_id_is_uuid"] is False
    assert first["platform_call_id"] == "call-9"
    assert first["conversation_datetime"] == dt.datetime(2021, 6, 2, 9, 5, 30)

    summary = rows_by(conversation_summary(msgs), "conv_seq")
    assert len(summary) == 1
    assert summary[0]["message_count"] == 3
    assert summary[0]["participants"] == ["lena@harbor.example", "omar@harbor.example"]
    assert summary[0]["deleted_count"] == 1
    assert summary[0]["has_deleted_messages"] is True


@pytest.mark.parametrize("chunk_size", [1, 3, 7, 1 << 18])
def test_edge_cases_any_chunking(spark, chunk_size):
    config = TransformConfig(chunk_size=chunk_size)
    rows = export_rows(spark, EDGE)
    # Copies of records and a reversed physical order must change nothing.
    shuffled = rows.union(rows.where("ord % 3 = 0")).orderBy("ord", ascending=False)
    msgs = rows_by(clean_messages(shuffled, config), "row_num")
    by_block: dict[int, list[dict]] = {}
    for r in msgs:
        by_block.setdefault(r["conv_seq"], []).append(r)
    assert sorted(by_block) == [0, 1, 3, 4]
    assert [r["row_num"] for r in by_block[0]] == [1]
    assert [r["row_num"] for r in by_block[1]] == [7, 8, 9]
    assert [r["row_num"] for r in by_block[3]] == [16, 17]
    assert [r["row_num"] for r in by_block[4]] == [20, 21]
    assert [r["message_len"] for r in msgs] == [17, 2, 17, 0, 17, 2, 0, 0]
    assert [r["message_sequence"] for r in msgs] == [1, 1, 2, 3, 1, 2, 1, 2]

    b0, b1, b3, b4 = by_block[0][0], by_block[1][0], by_block[3][0], by_block[4][0]
    assert b0["conversation_uid"] is None and b0["extraction_group_id"] is None
    assert b1["conversation_uid"] == "APD7-1"
    assert b3["conversation_uid"] == "APD7-3"
    assert b4["conversation_uid"] == "APD9-4"
    assert b1["conversation_id"] == "123e4567-e89b-12d3-a456-426614174000"
    assert b1["conversation_id_is_uuid"] is True
    assert b3["conversation_id"] == "abc-123" and b3["conversation_id_is_uuid"] is False
    assert b4["conversation_id"] is None and b4["conversation_id_is_uuid"] is False
    assert b1["platform_call_id"] == "p-1"
    assert b1["conversation_datetime"] == dt.datetime(2019, 10, 10, 16, 10, 12)
    assert b3["conversation_datetime"] is None
    assert b4["conversation_datetime"] == dt.datetime(1969, 1, 2, 0, 0, 0)
    assert [r["has_deleted_in_conversation"] for r in msgs] == [
        False, True, True, True, False, False, False, False
    ]

    summary = rows_by(conversation_summary(clean_messages(rows, config)), "conv_seq")
    assert [(s["conv_seq"], s["message_count"], s["deleted_count"]) for s in summary] == [
        (0, 1, 0), (1, 3, 1), (3, 2, 0), (4, 2, 0)
    ]
    assert summary[1]["participants"] == ["B@x.io", "b@x.io"]
    assert summary[2]["participants"] == ["b@x.io", "c@x.io"]


def test_byte_order_mark_only_opens_an_export(spark):
    records = [
        ("﻿APD3", None),
        ("lena@harbor.example", "x"),
        ("﻿APD4", None),  # not at the start of the export: not a marker
        ("lena@harbor.example", "y"),
    ]
    seq = rows_by(sequence_records(export_rows(spark, records), TransformConfig(chunk_size=2)), "row_num")
    assert [r["is_conv_start"] for r in seq] == [True, False, False, False]
    assert [r["conv_seq"] for r in seq] == [1, 1, 1, 1]
    msgs = rows_by(clean_messages(export_rows(spark, records)), "row_num")
    assert [m["extraction_group_id"] for m in msgs] == ["APD3", "APD3"]
    assert [m["conversation_uid"] for m in msgs] == ["APD3-1", "APD3-1"]


def test_marker_rules(spark):
    records = [
        ("APD١٢", None),  # Arabic-Indic digits count
        ("lena@harbor.example", "1"),
        ("APD5 ", None),  # trailing space: not a marker
        ("apd5", None),
        ("APD5\n", None),
        ("APD", None),
        (None, None),
        ("lena@harbor.example ", "trailing space: not a message"),
        ("Name <lena@harbor.example>", "display form: not a message"),
        ("lena@harbor.example", "2"),
    ]
    seq = rows_by(sequence_records(export_rows(spark, records)), "row_num")
    assert [r["is_conv_start"] for r in seq] == [True] + [False] * 9
    assert [r["is_message"] for r in seq] == [False, True] + [False] * 7 + [True]
    msgs = rows_by(clean_messages(export_rows(spark, records)), "row_num")
    assert [m["message_sequence"] for m in msgs] == [1, 2]
    assert msgs[0]["conversation_uid"] == "APD١٢-1"
