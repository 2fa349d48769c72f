"""The message table and the per-block conversation summary.

``clean_messages`` keeps one row per message record with the attributes its
block already carries from the numbering pass, so building it adds no shuffle.
Positions inside a block come from the running message count of the export,
so no window is ever partitioned by block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.config import DEFAULT_CONFIG, TransformConfig
from tracefold.functions.text import text_length
from tracefold.operators.records import sequence_records


def message_status(text, marker: str = DEFAULT_CONFIG.deleted_marker):
    """``'deleted'`` when the text is exactly the deletion marker, else ``'normal'``."""
    return F.when(text == F.lit(marker), F.lit("deleted")).otherwise(F.lit("normal"))


def _message_rows(seq: DataFrame) -> DataFrame:
    return seq.where(F.col("is_message")).select(
        "export_id",
        "row_num",
        "conv_seq",
        F.col("col1").alias("sender_email"),
        F.coalesce(F.col("col2"), F.lit("")).alias("message_text"),
        "msg_cum",
    )


def messages_from_sequence(
    seq: DataFrame, config: TransformConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()
) -> DataFrame:
    """Build ``clean_messages`` from the output of ``sequence_records``, plus its columns ``keep``.

    The numbered records already carry their block's attributes, so this is a
    filter and a projection: no join and no further shuffle.
    """
    text = F.coalesce(F.col("col2"), F.lit(""))
    return seq.where(F.col("is_message")).select(
        "export_id",
        "extraction_group_id",
        F.concat(F.col("extraction_group_id"), F.lit("-"), F.col("conv_seq").cast("string")).alias(
            "conversation_uid"
        ),
        F.col("conv_seq").alias("conversation_block_id"),
        "conversation_id",
        "conversation_id_is_uuid",
        "platform_call_id",
        "conversation_datetime",
        F.col("col1").alias("sender_email"),
        text.alias("message_text"),
        text_length(text).alias("message_len"),
        message_status(text, config.deleted_marker).alias("message_status"),
        F.col("block_has_deleted").alias("has_deleted_in_conversation"),
        (F.col("msg_cum") - F.col("block_first_msg_cum") + F.lit(1)).alias("message_sequence"),
        "row_num",
        "conv_seq",
        *keep,
    )


def clean_messages(rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every message of every export with its block, metadata, flags and position.

    ``rows`` is the raw record table ``export_id, ord, col1, col2``; copies and
    physical order do not matter.  ``(export_id, row_num)`` identifies the
    source record of each message.
    """
    return messages_from_sequence(sequence_records(rows, config), config)


def conversation_summary(messages: DataFrame) -> DataFrame:
    """One row per block with messages: metadata, counts and sorted participants.

    The block attributes are constant inside a block, so they ride along as
    grouping keys; the participant set is combined per task before the shuffle.
    """
    grouped = messages.groupBy(
        "export_id",
        "conv_seq",
        "extraction_group_id",
        "conversation_uid",
        "conversation_id",
        "platform_call_id",
        "conversation_datetime",
    ).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.array_sort(F.collect_set("sender_email")).alias("participants"),
        F.count_if(F.col("message_status") == F.lit("deleted")).alias("deleted_count"),
    )
    return grouped.withColumn("has_deleted_messages", F.col("deleted_count") > 0)


# Single-column views of the message table, one per message-level rule.


def select_messages(rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """``export_id, row_num, conv_seq, sender_email, message_text`` of message records."""
    return _message_rows(sequence_records(rows, config)).drop("msg_cum")


def flag_deleted(messages: DataFrame) -> DataFrame:
    return messages.select("export_id", "row_num", "message_text", "message_status")


def conversation_keys(messages: DataFrame) -> DataFrame:
    return messages.select("export_id", "row_num", "conversation_block_id", "conversation_uid")


def message_length(messages: DataFrame) -> DataFrame:
    return messages.select("export_id", "row_num", "message_len")


def propagate_deleted(messages: DataFrame) -> DataFrame:
    return messages.select("export_id", "row_num", "conv_seq", "has_deleted_in_conversation")


def sequence_messages(messages: DataFrame) -> DataFrame:
    return messages.select("export_id", "row_num", "conv_seq", "message_sequence")
