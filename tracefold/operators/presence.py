"""When single people were active: conversations at the same time, and their busiest hours.

Both take messages with a ``sent_at`` column and leave out those without one.  Senders
are addresses as written.  A busy sender's messages are cut by time, so they spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.dates import epoch_micros
from tracefold.operators.scan import HOUR_MICROS, session_starts
from tracefold.sources.storage import checkpoint_root

BLOCK = ["export_id", "conv_seq"]
#: Sessions are compared with those that touch the same ten minutes.
OVERLAP_MICROS = 600_000_000


def _slot(time: Column, width: int) -> Column:
    return F.floor(epoch_micros(time) / F.lit(width)).cast("long")


def parallel_sessions(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Pairs of one sender's sessions in different conversations that share an instant.

    A session is a run of the sender's messages in one block without a silence of more
    than ``gap_seconds``.  Each pair appears once, the smaller ``(export_id, conv_seq)``
    first.
    """
    checkpoint_root(messages.sparkSession)
    timed = messages.where("sent_at IS NOT NULL").select("sender_email", *BLOCK, "row_num", "sent_at")
    group = ["sender_email", *BLOCK]
    sessions = session_starts(timed, group, "sent_at", "row_num", gap_seconds)
    sessions = sessions.groupBy(*group, "session_start").agg(F.max("sent_at").alias("_end")).checkpoint()
    first = _slot(F.col("session_start"), OVERLAP_MICROS)
    placed = sessions.select("*", first.alias("_first"), F.explode(F.sequence(first, _slot(F.col("_end"), OVERLAP_MICROS))).alias("_slot"))
    others = placed.select(
        "sender_email", "_slot", F.col("export_id").alias("other_export_id"), F.col("conv_seq").alias("other_conv_seq"),
        F.col("session_start").alias("other_session_start"), F.col("_end").alias("_other_end"), F.col("_first").alias("_other_first"),
    )
    start, end = F.greatest("session_start", "other_session_start"), F.least("_end", "_other_end")
    smaller = F.struct("export_id", "conv_seq") < F.struct("other_export_id", "other_conv_seq")
    # Two sessions can share many slots; the pair counts in the first of them.
    once = F.col("_slot") == F.greatest("_first", "_other_first")
    return placed.join(others, ["sender_email", "_slot"]).where(smaller & once & (start <= end)).select(
        "sender_email", *BLOCK, "session_start", "other_export_id", "other_conv_seq", "other_session_start",
        start.alias("overlap_start"), end.alias("overlap_end"),
    )


def sender_activity_peaks(messages: DataFrame, hours: int = 24) -> DataFrame:
    """Each sender's busiest ``hours``, over all exports, ending with one of their messages.

    Of equally busy windows the earliest counts.  A window reaches back over one border
    between slices at most, so every slice also gets the messages of the slice before it.
    """
    checkpoint_root(messages.sparkSession)
    width = hours * HOUR_MICROS
    timed = messages.where("sent_at IS NOT NULL").select("sender_email", *BLOCK, "sent_at")
    timed = timed.withColumn("_t", epoch_micros(F.col("sent_at"))).checkpoint()  # counted, then read again below
    own = _slot(F.col("sent_at"), width)
    sliced = timed.select("sender_email", "sent_at", "_t", own.alias("_own"), F.explode(F.array(own, own + 1)).alias("_slice"))
    window = Window.partitionBy("sender_email", "_slice").orderBy("_t").rangeBetween(1 - width, 0)
    counted = sliced.withColumn("_held", F.count(F.lit(1)).over(window)).where("_own = _slice")
    best = F.max_by(F.struct("_held", "sent_at", "_t"), F.struct(F.col("_held"), -F.col("_t"))).alias("_best")
    peaks = counted.groupBy(F.col("sender_email").alias("_sender")).agg(F.count(F.lit(1)).alias("timed_messages"), best)
    peaks = peaks.checkpoint()  # stored, so that Spark can split a busy sender in the join
    inside = (F.col("_t") <= F.col("_best._t")) & (F.col("_t") > F.col("_best._t") - width)
    joined = timed.join(peaks, (F.col("sender_email") == F.col("_sender")) & inside)
    return joined.groupBy("sender_email", "timed_messages", F.col("_best._held").alias("peak_messages"), F.col("_best.sent_at").alias("peak_end")).agg(
        F.min("sent_at").alias("peak_start"), F.count_distinct(*BLOCK).alias("peak_conversations")
    ).select("sender_email", "timed_messages", "peak_messages", "peak_start", "peak_end", "peak_conversations")
