"""The word index, parallel sessions and busiest hours on small rows.  All addresses and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_dir
from tests.helpers import rows_by
from tracefold.operators.presence import parallel_sessions, sender_activity_peaks
from tracefold.operators.search import DEFAULT_TERMS, term_hits
from tracefold.plans import runs
from tracefold.plans.word_index import term_messages, word_index, word_index_job

DAY = dt.datetime(2022, 3, 1)
TIMED = "sender_email string, export_id long, conv_seq long, row_num long, sent_at timestamp_ntz"


def _timed(spark, *rows):
    return spark.createDataFrame(
        [(who, export, block, n, None if at is None else DAY + dt.timedelta(minutes=at)) for n, (who, export, block, at) in enumerate(rows)],
        TIMED,
    )


def test_index_counts_positions_and_finds_phrases(spark, scratch):
    texts = ["One two, one-TWO three", "two one", "", None, "7 é é", "one x two"]
    messages = spark.createDataFrame([(1, n, t) for n, t in enumerate(texts)], "export_id long, row_num long, message_text string")
    index = word_index_job(spark, messages, scratch + "/index")
    assert {r["word"]: r["positions"] for r in index.where("row_num = 0").collect()} == {"one": [1, 3], "two": [2, 4], "three": [5]}
    terms = ["ONE TWO", "two one", "one", "é É", "é é é", "--", "absent", "one", "two one two three"]
    found = sorted((r["term"], r["row_num"]) for r in term_messages(index, terms).collect())
    assert found == sorted([
        ("ONE TWO", 0), ("two one", 0), ("two one", 1), ("one", 0), ("one", 1), ("one", 5), ("é É", 4), ("two one two three", 0)
    ])
    assert word_index(messages.limit(0)).count() == 0


def test_index_moves_each_word_of_a_message_once(spark):
    messages = spark.createDataFrame([(1, 1, "a b a"), (1, 2, "b")], "export_id long, row_num long, message_text string")
    index = word_index(messages)
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange") == 1
    assert [(r["word"], r["row_num"], r["positions"]) for r in rows_by(index, "word", "row_num")] == [
        ("a", 1, [1, 3]), ("b", 1, [2]), ("b", 2, [1])
    ]


def test_index_and_texts_give_the_same_hits(spark):
    messages = runs.clean_messages(spark, data_dir("sf0.001")).select("export_id", "row_num", "message_text")
    terms = [*DEFAULT_TERMS, "the", "see", "of the", *(f"{a} {b}" for a in ("to", "in", "on") for b in ("the", "a", "all"))]
    hit = messages.selectExpr("export_id", "row_num", "message_text")
    hit = hit.withColumn("term", term_hits(hit["message_text"], terms)).selectExpr("explode(term) AS term", "export_id", "row_num")
    found = term_messages(word_index(messages), terms)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, hit.collect())) != []


def test_sessions_at_the_same_time_are_paired_once(spark):
    messages = _timed(
        spark, ("a", 1, 1, 0), ("a", 1, 1, 30), ("a", 1, 1, 60), ("a", 1, 1, 91),  # 0 to 60, then 91
        ("a", 1, 2, 60), ("a", 2, 1, 59), ("a", 2, 1, 61), ("a", 2, 2, 92), ("b", 2, 2, 30), ("a", 3, 1, None),
    )
    got = [
        (r["export_id"], r["conv_seq"], r["other_export_id"], r["other_conv_seq"], *((r[k] - DAY).seconds // 60 for k in ("overlap_start", "overlap_end")))
        for r in parallel_sessions(messages).collect()
    ]
    assert sorted(got) == [(1, 1, 1, 2, 60, 60), (1, 1, 2, 1, 59, 60), (1, 2, 2, 1, 60, 60)]
    assert parallel_sessions(messages.limit(0)).count() == 0


def test_peaks_reach_over_midnight_and_leave_out_their_first_instant(spark):
    messages = _timed(
        spark, ("a", 1, 1, 0), ("a", 1, 1, 1400), ("a", 1, 2, 1439), ("a", 2, 1, 1440), ("a", 2, 1, 9000), ("a", 2, 1, 9000),
        ("b", 1, 1, 5), ("b", 1, 1, 5000), ("c", 1, 1, None),
    )
    got = [
        (r["sender_email"], r["timed_messages"], r["peak_messages"], (r["peak_start"] - DAY) // dt.timedelta(minutes=1),
         (r["peak_end"] - DAY) // dt.timedelta(minutes=1), r["peak_conversations"])
        for r in rows_by(sender_activity_peaks(messages), "sender_email")
    ]
    assert got == [("a", 6, 3, 0, 1439, 2), ("b", 2, 1, 5, 5, 1)]
    assert rows_by(sender_activity_peaks(messages, hours=1), "sender_email")[0]["peak_messages"] == 3
