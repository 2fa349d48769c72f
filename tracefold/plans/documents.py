"""Turn conversations into readable documents, one per conversation and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators.scan import chunked_scan
from tracefold.plans.common import write_table

BLOCK = ["export_id", "conv_seq"]
#: Messages of one conversation are read in slices of this many records.
SLICE_RECORDS = 1 << 16


def conversation_documents(messages: DataFrame) -> DataFrame:
    """One row per conversation block and day, with all its messages as ``body``.

    ``messages`` have a ``sent_at``, null where it is unknown.  Such a message belongs to
    the day of the nearest earlier one of its block that has a time, else to the day of
    the conversation, else to a document without a day.  Every message stands in exactly
    one document, unshortened.
    """
    own_day = F.to_date("sent_at")
    dated = messages.withColumns({
        "_slice": F.expr(f"row_num div {SLICE_RECORDS}"),
        "_dated": F.when(own_day.isNotNull(), F.struct("row_num", own_day.alias("day"))),
    })
    latest = chunked_scan(dated, BLOCK, ["_slice"], [F.col("row_num")], running_max=F.col("_dated"), running_max_col="_latest")
    # A zone-less time is written through its text, so that no time zone can move it.
    time = F.coalesce(F.left(F.col("sent_at").cast("string"), F.lit(19)), F.lit("no time"))
    entry = F.concat(time, F.lit(" "), "sender_email", F.lit(": "), "message_text")
    day = F.coalesce(F.col("_latest.day"), F.to_date("conversation_datetime"))
    lines = F.array_sort(F.collect_list(F.struct("row_num", entry.alias("entry"))))
    return latest.withColumn("day", day).groupBy(*BLOCK, "day").agg(
        F.max("conversation_uid").alias("conversation_uid"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("message_status") == "deleted").alias("deleted_messages"),
        F.array_sort(F.collect_set("sender_email")).alias("participants"),
        F.min("row_num").alias("first_row_num"),
        F.array_join(lines["entry"], "\n").alias("body"),
    )


def conversation_documents_job(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write the documents to ``path``, replacing earlier ones, and return them."""
    write_table(conversation_documents(messages), path)
    return spark.read.parquet(path)
