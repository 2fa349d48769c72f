"""Jobs, streaming restarts, sender components and sketch accuracy.

All addresses, texts and identifiers written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracefold.operators import graph
from tracefold.operators.messages import clean_messages
from tracefold.plans.analysis import features_job, investigation_job
from tracefold.plans.reprocess import read_stored_messages, reprocess_exports, store_messages
from tracefold.plans.transform import transform_job
from tracefold.schemas import MESSAGE_FEED
from tracefold.sources import tables


def test_transform_then_reports(spark, scratch):
    rows = tables.export_rows(spark, data_dir("sf0.001"))
    out = os.path.join(scratch, "transform")
    result = transform_job(spark, rows, out)
    expected = clean_messages(rows).count()
    assert result.tables["clean_messages"] == expected
    assert result.totals["messages"] == expected
    again = transform_job(spark, rows.orderBy(F.rand(7)), out)
    assert again.tables == result.tables
    messages_path = os.path.join(out, "clean_messages")
    reports = investigation_job(spark, messages_path, os.path.join(scratch, "reports"))
    assert set(reports.tables) == {
        "conversations_with_deleted_messages", "participant_activity",
        "conversation_volume", "timeline_activity",
    }
    features = features_job(spark, messages_path, os.path.join(scratch, "features"))
    assert features.tables["message_time_gaps"] == expected


def test_transform_writes_audit_beside_messages(spark, scratch):
    rows = tables.export_rows(spark, data_dir("sf0.001"))
    result = transform_job(spark, rows, scratch, audit=True)
    distinct = rows.select("export_id", "ord").distinct().count()
    assert result.tables["non_message_records"] + result.tables["clean_messages"] == distinct
    assert os.path.isdir(os.path.join(scratch, "non_message_records"))


def test_reprocess_replaces_only_chosen_exports(spark, scratch):
    rows = tables.export_rows(spark, data_dir("sf0.001"))
    stored = os.path.join(scratch, "stored")
    full = clean_messages(rows)
    # Start from a table whose odd exports are stale: their texts are blanked.
    stale = full.withColumn(
        "message_text", F.when(F.col("export_id") % 2 == 1, F.lit("stale")).otherwise(F.col("message_text"))
    )
    store_messages(stale, stored)
    reprocess_exports(spark, rows, stored, F.col("export_id") % 2 == 1)
    table = reprocess_exports(spark, rows, stored, F.col("export_id") % 2 == 1)
    assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0
    assert read_stored_messages(spark, stored).count() == full.count()


def _split_feed(spark, folder, parts):
    feed = tables.message_feed(spark, data_dir("sf0.01")).orderBy("received_at", "event_id")
    pieces = feed.randomSplit([1.0] * parts, seed=3)
    return pieces


def test_reprocess_removes_vanished_rows(spark, scratch):
    rows = spark.createDataFrame(
        [(e, n, c, "text") for e in (1, 2, 3) for n, c in enumerate(["APD1", "ann@x.example", "bo@x.example"], 1)],
        "export_id long, ord long, col1 string, col2 string",
    )
    stored = f"{scratch}/vanishing"
    store_messages(clean_messages(rows), stored)
    left = rows.where("export_id = 3 OR (export_id = 1 AND ord < 3)")  # export 2 is empty now
    for _ in range(2):
        table = reprocess_exports(spark, left, stored, [1, 2])
        assert sorted((r["export_id"], r["row_num"]) for r in table.collect()) == [(1, 2), (3, 2), (3, 3)]


def _components_by_brute_force(pairs):
    """Union-find over (block, sender) memberships."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_block = defaultdict(list)
    for block, sender in pairs:
        by_block[block].append(sender)
        find(sender)
    for senders in by_block.values():
        for s in senders[1:]:
            a, b = find(senders[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for s in parent:
        members[find(s)].append(s)
    return {s: (min(m), len(m)) for m in members.values() for s in m}


def test_sender_components_match_union_find(spark):
    messages = clean_messages(tables.export_rows(spark, data_dir("odd")))
    got = {
        r["sender_email"]: (r["component_id"], r["component_size"])
        for r in graph.sender_network_components(messages).collect()
    }
    pairs = [
        ((r["export_id"], r["conv_seq"]), r["sender_email"])
        for r in messages.select("export_id", "conv_seq", "sender_email").distinct().collect()
    ]
    assert got == _components_by_brute_force(pairs)


def test_sender_components_on_a_chain(spark):
    # A chain of blocks a-b, b-c, c-d, plus a loner e: made-up senders.
    data = [(1, i, s, i, s) for i, s in enumerate(["b", "a", "c", "b", "d", "c", "e"])]
    blocks_of = [(1, 1), (1, 1), (1, 2), (1, 2), (1, 3), (1, 3), (1, 4)]
    rows = [(b[0], b[1], s) for b, (_, _, s, _, _) in zip(blocks_of, data)]
    messages = spark.createDataFrame(rows, "export_id bigint, conv_seq bigint, sender_email string")
    got = {r["sender_email"]: (r["component_id"], r["component_size"]) for r in graph.sender_network_components(messages).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}
