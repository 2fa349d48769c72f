"""Physical plans stay JVM-side and shuffle the raw rows once; table laws hold.

All addresses, texts and identifiers written here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracefold.operators import audits, feed, reports
from tracefold.operators.messages import clean_messages, conversation_summary, messages_from_sequence
from tracefold.operators.records import sequence_records
from tracefold.plans import runs
from tracefold.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _executed_plan(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_no_python_evaluation_in_the_plans(spark):
    folder = data_dir("sf0.001")
    for name in ("clean_messages", "conversation_summary", "participant_activity",
                 "message_time_gaps", "order_messages", "feed_time_gaps", "export_inventory",
                 "approx_top_senders"):
        plan = getattr(runs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES), name


def test_raw_rows_are_shuffled_once(spark):
    plan = _executed_plan(clean_messages(tables.export_rows(spark, data_dir("sf0.001"))))
    raw_exchanges = [
        line for line in plan.splitlines()
        if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line
    ]
    assert len(raw_exchanges) == 1, plan
    assert "ReusedExchange" in plan


def test_filters_and_columns_reach_the_scan(spark):
    rows = tables.export_rows(spark, data_dir("sf0.001")).where(F.col("export_id") == 1)
    plan = _executed_plan(clean_messages(rows))
    assert "EqualTo(export_id,1)" in plan
    gaps_plan = _executed_plan(feed.feed_time_gaps(tables.message_feed(spark, data_dir("sf0.001"))))
    read_schemas = [line for line in gaps_plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("message_text" not in line for line in read_schemas)


def test_table_laws(spark):
    rows = tables.export_rows(spark, data_dir("sf0.01"))
    seq = sequence_records(rows)
    messages = messages_from_sequence(seq)
    n_messages = messages.count()
    summary = conversation_summary(messages)
    assert summary.agg(F.sum("message_count")).first()[0] == n_messages
    # Sequences are dense from 1 inside every block.
    dense = messages.groupBy("export_id", "conv_seq").agg(
        F.count(F.lit(1)).alias("n"), F.min("message_sequence").alias("lo"),
        F.max("message_sequence").alias("hi"), F.count_distinct("message_sequence").alias("d"),
    ).where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
    assert dense.count() == 0
    # Row numbers run 1..n per export without gaps.
    numbered = seq.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("row_num").alias("hi"), F.count_distinct("row_num").alias("d")
    ).where((F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
    assert numbered.count() == 0
    # Every message points at its source record; nothing vanishes.
    assert audits.traceability_audit(messages, seq).agg(F.sum("untraced")).first()[0] == 0
    distinct_records = rows.select("export_id", "ord").distinct().count()
    assert audits.non_message_records(seq).count() + n_messages == distinct_records
    # Reports count what they say.
    by_sender = reports.participant_activity(messages).agg(F.sum("message_count")).first()[0]
    assert by_sender == messages.where(F.col("message_text") != "").count()
    timeline = reports.timeline_activity(messages).agg(F.sum("message_count")).first()[0]
    assert timeline == messages.where(F.col("conversation_datetime").isNotNull()).count()
