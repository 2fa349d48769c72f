"""Block tables: one row per conversation block, from the numbered records.

Every record already carries its block's attributes (see
``tracefold.operators.records``), so a block table is a plain aggregation with
the block-constant attributes riding along as grouping keys: a hash aggregate
that combines partial counts inside each task before the shuffle, so even a
block with millions of records leaves each task as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.config import DEFAULT_CONFIG, TransformConfig
from tracefold.operators.records import sequence_records

BLOCK_KEY = ["export_id", "conv_seq"]

_CONSTANT = [
    "extraction_group_id",
    "conversation_id",
    "platform_call_id",
    "datetime_raw",
    "conversation_datetime",
    "conversation_id_is_uuid",
    "block_has_deleted",
    "block_first_msg_cum",
]


def block_table(seq: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per existing block of ``sequence_records`` output.

    Columns: ``export_id, conv_seq, extraction_group_id, conversation_id,
    platform_call_id, datetime_raw, conversation_datetime,
    conversation_id_is_uuid, has_deleted, first_msg_cum, first_message_row_num,
    message_count, deleted_count, record_count, first_row_num, last_row_num``.
    """
    deleted = F.col("is_message") & (
        F.coalesce(F.col("col2"), F.lit("")) == F.lit(config.deleted_marker)
    )
    blocks = seq.groupBy(*BLOCK_KEY, *_CONSTANT).agg(
        F.min(F.when(F.col("is_message"), F.col("row_num"))).alias("first_message_row_num"),
        F.count_if(F.col("is_message")).alias("message_count"),
        F.count_if(deleted).alias("deleted_count"),
        F.count(F.lit(1)).alias("record_count"),
        F.min("row_num").alias("first_row_num"),
        F.max("row_num").alias("last_row_num"),
    )
    return blocks.withColumnsRenamed({
        "block_has_deleted": "has_deleted",
        "block_first_msg_cum": "first_msg_cum",
    })


def block_marker(rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """``export_id, row_num, conv_seq, extraction_group_id`` for every record."""
    return sequence_records(rows, config).select(
        "export_id", "row_num", "conv_seq", "extraction_group_id"
    )


def block_metadata(rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """``export_id, conv_seq, conversation_id, platform_call_id, datetime_raw`` per block."""
    return block_table(sequence_records(rows, config), config).select(
        *BLOCK_KEY, "conversation_id", "platform_call_id", "datetime_raw"
    )


def block_datetime(rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """``export_id, conv_seq, datetime_raw, conversation_datetime`` per block."""
    return block_table(sequence_records(rows, config), config).select(
        *BLOCK_KEY, "datetime_raw", "conversation_datetime"
    )


def flag_uuid(rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """``export_id, conv_seq, conversation_id, conversation_id_is_uuid`` per block."""
    return block_table(sequence_records(rows, config), config).select(
        *BLOCK_KEY, "conversation_id", "conversation_id_is_uuid"
    )
