"""Declared schemas of inputs and outputs; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

EXPORT_ROWS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("ord", T.LongType()),
    T.StructField("col1", T.StringType()),
    T.StructField("col2", T.StringType()),
])

EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("custodian_email", T.StringType()),
    T.StructField("source_platform", T.StringType()),
    T.StructField("line_sep", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("matter_code", T.StringType()),
])

MESSAGE_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("target_event_id", T.LongType()),
    T.StructField("conversation_ref", T.StringType()),
    T.StructField("sender_email", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("message_text", T.StringType()),
])

MESSAGE_TIMES = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("ord", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
])

# A raw export file: two text fields, no header.
RAW_EXPORT_CSV = T.StructType([
    T.StructField("col1", T.StringType()),
    T.StructField("col2", T.StringType()),
])

CLEAN_MESSAGES = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("extraction_group_id", T.StringType()),
    T.StructField("conversation_uid", T.StringType()),
    T.StructField("conversation_block_id", T.LongType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("conversation_id_is_uuid", T.BooleanType()),
    T.StructField("platform_call_id", T.StringType()),
    T.StructField("conversation_datetime", T.TimestampNTZType()),
    T.StructField("sender_email", T.StringType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("message_len", T.LongType()),
    T.StructField("message_status", T.StringType()),
    T.StructField("has_deleted_in_conversation", T.BooleanType()),
    T.StructField("message_sequence", T.LongType()),
    T.StructField("row_num", T.LongType()),
    T.StructField("conv_seq", T.LongType()),
])

CLEAN_MESSAGE_COLUMNS = [f.name for f in CLEAN_MESSAGES.fields]

CONVERSATION_SUMMARY = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("conv_seq", T.LongType()),
    T.StructField("extraction_group_id", T.StringType()),
    T.StructField("conversation_uid", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("platform_call_id", T.StringType()),
    T.StructField("conversation_datetime", T.TimestampNTZType()),
    T.StructField("message_count", T.LongType()),
    T.StructField("participants", T.ArrayType(T.StringType())),
    T.StructField("deleted_count", T.LongType()),
    T.StructField("has_deleted_messages", T.BooleanType()),
])
