"""The timing jobs write the same tables as the single features, from gaps worked out once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_matches_reference
from tracefold.operators.timing import message_time_gaps
from tracefold.plans import runs
from tracefold.plans.analysis import features_job, feed_features_job
from tracefold.sources import tables


def test_written_features_match_their_statements(spark, scratch):
    folder = data_dir("odd")
    runs.clean_messages(spark, folder).write.parquet(f"{scratch}/messages")
    counts = features_job(spark, f"{scratch}/messages", f"{scratch}/out").tables
    counts |= feed_features_job(spark, tables.message_feed(spark, folder), f"{scratch}/out").tables
    assert len(counts) == 6
    for name, rows in counts.items():
        written = spark.read.parquet(f"{scratch}/out/{name}")
        assert written.count() == rows
        assert_matches_reference(written, name, folder)


def test_own_times_give_the_gaps_of_a_plain_window(spark):
    rows = spark.range(400).select(
        F.lit(1).cast("long").alias("export_id"), F.col("id").alias("row_num"), F.lit("APD1-1").alias("conversation_uid"),
        F.lit("a@example.org").alias("sender_email"), F.lit("normal").alias("message_status"), F.col("id").alias("message_sequence"),
        F.expr("IF(id % 50 = 7, NULL, timestampadd(SECOND, pmod(id * 7919, 90000), TIMESTAMP_NTZ '2022-03-01 00:00:00'))").alias("sent_at"),
    )
    got = {r["row_num"]: r["time_gap_seconds"] for r in message_time_gaps(rows, "sent_at").collect()}
    timed = sorted((r["sent_at"], r["row_num"]) for r in rows.where("sent_at IS NOT NULL").collect())
    expected = {n: (t - before).total_seconds() for (before, _), (t, n) in zip(timed, timed[1:])}
    assert got == dict.fromkeys(range(400)) | expected
