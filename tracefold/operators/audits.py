"""Evidence audits: what the message table leaves out, and how the raw export
is shaped (repeated records, reused markers, conflicting or late metadata).

Nothing here repairs a value; each audit reports records or blocks as they
are, so an investigator can see every decision the transform made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.config import DEFAULT_CONFIG, NA_TOKENS, TransformConfig
from tracefold.functions.text import is_na_token, strip_leading_bom
from tracefold.operators.blocks import BLOCK_KEY


def _metadata_records(seq: DataFrame, config: TransformConfig) -> DataFrame:
    """Metadata records with a usable value: key in col1, non-empty col2."""
    return seq.where(
        F.col("col1").isin(list(config.metadata_keys)) & (F.col("col2") != F.lit(""))
    ).select(*BLOCK_KEY, "row_num", F.col("col1").alias("metadata_key"), F.col("col2").alias("value"))


def non_message_records(seq: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every record that is not a message, as ``marker``, ``metadata`` or ``other``."""
    kind = (
        F.when(F.col("is_conv_start"), F.lit("marker"))
        .when(F.col("col1").isin(list(config.metadata_keys)), F.lit("metadata"))
        .otherwise(F.lit("other"))
    )
    return seq.where(~F.col("is_message")).select(
        "export_id", "row_num", "conv_seq", "col1", "col2", kind.alias("record_kind")
    )


def empty_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks without any message, with their record count and row span."""
    return blocks.where(F.col("message_count") == 0).select(
        *BLOCK_KEY, "extraction_group_id", "record_count", "first_row_num", "last_row_num"
    )


def repeated_records(rows: DataFrame) -> DataFrame:
    """Records stored more than once, with the number of copies.

    Copies are identical in every column, so grouping on all four columns
    keeps the aggregation hash-based and gives the stored values directly.
    """
    grouped = rows.groupBy("export_id", "ord", "col1", "col2").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("copies") > 1).select("export_id", "ord", "copies", "col1", "col2")


def traceability_audit(messages: DataFrame, seq: DataFrame) -> DataFrame:
    """Per export: messages whose source record has the same sender and text."""
    source = seq.select("export_id", "row_num", "col1", "col2")
    joined = messages.select("export_id", "row_num", "sender_email", "message_text").join(
        source, ["export_id", "row_num"], "left"
    )
    traced = F.col("col1").eqNullSafe(F.col("sender_email")) & (
        F.coalesce(F.col("col2"), F.lit("")) == F.col("message_text")
    )
    agg = joined.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce(traced, F.lit(False))).alias("traced"),
    )
    return agg.withColumn("untraced", F.col("messages") - F.col("traced"))


def na_token_messages(messages: DataFrame, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Messages whose whole text is a missing-value token, kept as text."""
    return messages.where(is_na_token(F.col("message_text"), tokens)).select(
        "export_id", "row_num", "conversation_uid", "sender_email", "message_text"
    )


def marker_reuse(seq: DataFrame) -> DataFrame:
    """How many blocks each marker text starts within an export."""
    markers = seq.where(F.col("is_conv_start")).select(
        "export_id", "conv_seq", strip_leading_bom(F.col("col1")).alias("extraction_group_id")
    )
    return markers.groupBy("export_id", "extraction_group_id").agg(
        F.count(F.lit(1)).alias("block_count"),
        F.min("conv_seq").alias("first_conv_seq"),
        F.max("conv_seq").alias("last_conv_seq"),
    )


def metadata_conflicts(seq: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """Blocks where a metadata key holds two or more distinct values.

    Distinct values are counted first (a hash aggregate); only conflicting
    keys have their values collected, in row order with repeats.
    """
    meta = _metadata_records(seq, config)
    key = [*BLOCK_KEY, "metadata_key"]
    conflicted = (
        meta.groupBy(*key)
        .agg(F.count_distinct("value").alias("_distinct"))
        .where(F.col("_distinct") >= 2)
        .select(*key)
    )
    values = meta.join(conflicted, key, "left_semi").groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("row_num", "value"))).alias("_ordered")
    )
    block_values = F.transform(F.col("_ordered"), lambda x: x["value"])
    return values.select(
        *key,
        block_values.alias("block_values"),
        F.element_at(block_values, 1).alias("kept_value"),
    )


def late_metadata_blocks(
    seq: DataFrame, blocks: DataFrame, config: TransformConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Metadata keys with a usable record after the block's first message."""
    firsts = blocks.where(F.col("message_count") > 0).select(*BLOCK_KEY, "first_message_row_num")
    late = _metadata_records(seq, config).join(firsts, BLOCK_KEY, "inner").where(
        F.col("row_num") > F.col("first_message_row_num")
    )
    return late.groupBy(*BLOCK_KEY, "metadata_key").agg(
        F.min("first_message_row_num").alias("first_message_row_num"),
        F.min("row_num").alias("late_row_num"),
        F.min_by("value", "row_num").alias("late_value"),
    )


def identifier_quality_by_export(blocks: DataFrame) -> DataFrame:
    """Per export: blocks with a UUID-shaped, another, or no conversation identifier."""
    with_messages = blocks.where(F.col("message_count") > 0)
    return with_messages.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count_if(F.col("conversation_id_is_uuid")).alias("uuid_ids"),
        F.count_if(F.col("conversation_id").isNotNull() & ~F.col("conversation_id_is_uuid")).alias(
            "other_ids"
        ),
        F.count_if(F.col("conversation_id").isNull()).alias("missing_ids"),
    )


def unparsed_dates(blocks: DataFrame) -> DataFrame:
    """Blocks with messages whose date text is present but does not parse."""
    bad = blocks.where(
        (F.col("message_count") > 0)
        & F.col("datetime_raw").isNotNull()
        & F.col("conversation_datetime").isNull()
    )
    uid = F.concat(F.col("extraction_group_id"), F.lit("-"), F.col("conv_seq").cast("string"))
    return bad.select(*BLOCK_KEY, uid.alias("conversation_uid"), "datetime_raw", "message_count")


def deleted_message_context(messages: DataFrame) -> DataFrame:
    """For each deleted message, its neighbours by sequence within the block.

    Neighbours are found by equi-joins on ``message_sequence ± 1``, so a long
    block spreads over many tasks instead of one window partition.
    """
    key = [*BLOCK_KEY, "message_sequence"]
    deleted = messages.where(F.col("message_status") == F.lit("deleted")).select(
        *key, "row_num", "conversation_uid", "sender_email"
    )
    narrow = messages.select(*BLOCK_KEY, "message_sequence", "sender_email", "message_text")
    prev = narrow.select(
        *BLOCK_KEY,
        (F.col("message_sequence") + 1).alias("message_sequence"),
        F.col("sender_email").alias("prev_sender"),
        F.col("message_text").alias("prev_text"),
    )
    nxt = narrow.select(
        *BLOCK_KEY,
        (F.col("message_sequence") - 1).alias("message_sequence"),
        F.col("sender_email").alias("next_sender"),
        F.col("message_text").alias("next_text"),
    )
    joined = deleted.join(prev, key, "left").join(nxt, key, "left")
    return joined.select(
        "export_id", "row_num", "conversation_uid", "sender_email",
        "prev_sender", "prev_text", "next_sender", "next_text",
    )


def export_gaps(seq: DataFrame) -> DataFrame:
    """Records whose ``ord`` jumps by more than one from the previous record.

    A jump marks lines the exporting reader skipped (blank lines) or records
    missing from the landed table.  The previous record is found by an
    equi-join on ``row_num - 1``, so no window spans an export.  Returns
    ``export_id, row_num, ord, previous_ord, skipped`` with ``skipped`` the
    number of positions between the two records.
    """
    current = seq.select("export_id", "row_num", "ord")
    previous = seq.select(
        "export_id",
        (F.col("row_num") + 1).alias("row_num"),
        F.col("ord").alias("previous_ord"),
    )
    joined = current.join(previous, ["export_id", "row_num"], "inner")
    return joined.where(F.col("ord") - F.col("previous_ord") > 1).select(
        "export_id",
        "row_num",
        "ord",
        "previous_ord",
        (F.col("ord") - F.col("previous_ord") - 1).alias("skipped"),
    )
