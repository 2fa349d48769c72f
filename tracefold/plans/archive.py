"""One archive of exported and live-captured messages, kept by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH, UNDATED = "month", "undated"
ARCHIVE = (
    "source string, message_key string, conversation_key string, sender_email string, sent_at timestamp_ntz, "
    "time_basis string, message_text string, is_deleted boolean"
)


def _text(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def archived_messages(messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Exported ``messages`` (with ``sent_at``) and captured ``posts`` in one shape.

    An exported message without a send time of its own takes its conversation's;
    ``time_basis`` says which of them ``sent_at`` is.  A message that was both exported
    and captured has two rows.
    """
    own, conversation = F.col("sent_at"), F.col("conversation_datetime")
    exported = messages.select(
        F.lit("export").alias("source"),
        _text("E", F.col("export_id"), "-", F.col("row_num")).alias("message_key"),
        _text("E", F.col("export_id"), "-", F.col("conv_seq")).alias("conversation_key"),
        "sender_email",
        F.coalesce(own, conversation).alias("sent_at"),
        F.when(own.isNotNull(), "message").when(conversation.isNotNull(), "conversation").otherwise("none").alias("time_basis"),
        "message_text",
        (F.col("message_status") == "deleted").alias("is_deleted"),
    )
    captured = posts.select(
        F.lit("capture").alias("source"),
        _text("C", F.col("event_id")).alias("message_key"),
        _text("C", F.col("conversation_ref")).alias("conversation_key"),
        "sender_email",
        "sent_at",
        F.when(own.isNotNull(), "message").otherwise("none").alias("time_basis"),
        F.coalesce("message_text", F.lit("")).alias("message_text"),
        "is_deleted",
    )
    return exported.unionByName(captured)


def write_archive(archive: DataFrame, path: str) -> None:
    """Write one folder per month, ``month=2022-03``, and ``month=undated``, replacing earlier output.

    Rows are gathered by month so that files are few, and Spark splits a month that
    holds very many of them.
    """
    month = F.coalesce(F.left(F.col("sent_at").cast("string"), F.lit(7)), F.lit(UNDATED))
    gathered = archive.withColumn(MONTH, month).hint("rebalance", MONTH)
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH).parquet(path)


def read_archive(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """The archived messages, or those of one ``month`` (``2022-03``, or ``undated``) read alone."""
    archive = spark.read.schema(f"{ARCHIVE}, {MONTH} string").parquet(path)
    return (archive if month is None else archive.where(F.col(MONTH) == month)).drop(MONTH)


def message_archive_job(spark: SparkSession, messages: DataFrame, posts: DataFrame, path: str) -> DataFrame:
    """Write the archive to ``path`` and return it."""
    write_archive(archived_messages(messages, posts), path)
    return read_archive(spark, path)
