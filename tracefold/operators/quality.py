"""Checks that a message table is fit for review, and run totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = (
    "conversation_id",
    "platform_call_id",
    "conversation_datetime",
    "sender_email",
    "message_text",
    "message_sequence",
)


class ValidationError(ValueError):
    """The message table failed a check; nothing downstream should be written."""


def validate_messages(messages: DataFrame) -> DataFrame:
    """One row: ``missing_columns, null_senders, bad_sequences, passed``.

    Counts are 0 when their column is missing.  A table with all columns and
    no rows passes.  The two counts take a single pass over the table.
    """
    present = set(messages.columns)
    missing = sorted(c for c in REQUIRED_COLUMNS if c not in present)
    null_senders = (
        F.count_if(F.col("sender_email").isNull()) if "sender_email" in present else F.lit(0)
    )
    bad_sequences = (
        F.count_if(F.col("message_sequence") < 1) if "message_sequence" in present else F.lit(0)
    )
    counts = messages.agg(
        null_senders.cast("long").alias("null_senders"),
        bad_sequences.cast("long").alias("bad_sequences"),
    )
    missing_col = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
    return counts.select(
        missing_col.alias("missing_columns"),
        "null_senders",
        "bad_sequences",
        (
            (F.size(missing_col) == 0)
            & (F.col("null_senders") == 0)
            & (F.col("bad_sequences") == 0)
        ).alias("passed"),
    )


def assert_valid(messages: DataFrame) -> dict:
    """Raise ``ValidationError`` at the first failure: columns, senders, sequences."""
    result = validate_messages(messages).first().asDict()
    if result["missing_columns"]:
        raise ValidationError(f"missing required columns: {result['missing_columns']}")
    if result["null_senders"]:
        raise ValidationError(f"{result['null_senders']} messages have no sender_email")
    if result["bad_sequences"]:
        raise ValidationError(f"{result['bad_sequences']} messages have message_sequence < 1")
    return result


def run_totals(summary: DataFrame) -> DataFrame:
    """Conversations and messages per export, plus an overall row with a null export_id."""
    rolled = summary.rollup("export_id").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.coalesce(F.sum("message_count"), F.lit(0)).cast("long").alias("messages"),
        F.grouping_id().alias("_level"),
    )
    return rolled.select(
        F.when(F.col("_level") == 0, F.col("export_id")).alias("export_id"),
        "conversations",
        "messages",
    )
