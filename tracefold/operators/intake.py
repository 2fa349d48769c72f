"""Intake reports that combine the message table with the export manifest.

Messages are first reduced to one row per export (or per export and sender,
or per export and day) and only then joined to the manifest.  The join
therefore sees one row per export on each side, however large an export is,
and no export's messages travel to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.config import DEFAULT_CONFIG
from tracefold.functions.dates import day_of

MANIFEST_COLUMNS = ["export_id", "file_name", "custodian_email", "source_platform", "matter_code"]


def manifest(exports: DataFrame) -> DataFrame:
    """One manifest row per export_id; repeated manifest lines are identical."""
    return exports.select(*MANIFEST_COLUMNS).dropDuplicates(["export_id"])


def _deleted():
    return F.col("message_status") == F.lit("deleted")


def export_message_stats(messages: DataFrame) -> DataFrame:
    """Per export with messages: message, deletion, undated and block counts, date range."""
    return messages.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(_deleted()).alias("deleted_messages"),
        F.count_if(F.col("conversation_datetime").isNull()).alias("undated_messages"),
        F.count_distinct("conv_seq").alias("conversations"),
        F.min("conversation_datetime").alias("first_datetime"),
        F.max("conversation_datetime").alias("last_datetime"),
    )


def export_inventory(
    seq: DataFrame, exports: DataFrame, deleted_marker: str = DEFAULT_CONFIG.deleted_marker
) -> DataFrame:
    """One intake row per export found in the raw records.

    Every count comes from one aggregation over the numbered records (message
    figures are conditional aggregates over message records), so the records
    are read once; only one row per export meets the manifest.
    """
    message = F.col("is_message")
    deleted = message & (F.coalesce(F.col("col2"), F.lit("")) == F.lit(deleted_marker))
    dated = F.when(message, F.col("conversation_datetime"))
    per_export = seq.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("conv_seq").alias("blocks"),
        F.count_if(message).alias("messages"),
        F.count_if(deleted).alias("deleted_messages"),
        F.count_distinct(F.when(message, F.col("col1"))).alias("senders"),
        F.min(dated).alias("first_datetime"),
        F.max(dated).alias("last_datetime"),
    )
    return per_export.join(manifest(exports), "export_id", "left").select(
        "export_id", "file_name", "custodian_email", "source_platform", "matter_code",
        "records", "blocks", "messages", "deleted_messages", "senders",
        "first_datetime", "last_datetime",
    )


def activity_rollup(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """Message counts by matter, export and day with subtotals and a grand total.

    ``level`` 3 is (matter, export, day), 2 is (matter, export), 1 is
    (matter) and 0 is the grand total; columns outside a level are null.
    """
    daily = messages.groupBy("export_id", day_of(F.col("conversation_datetime")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(_deleted()).alias("deleted_messages"),
    )
    matters = manifest(exports).select("export_id", "matter_code")
    with_matter = daily.join(matters, "export_id", "left")
    rolled = with_matter.rollup("matter_code", "export_id", "day").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.sum("deleted_messages").cast("long").alias("deleted_messages"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3)
        .when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 3, 1)
        .otherwise(0)
        .cast("long")
    )
    return rolled.select(
        level.alias("level"), "matter_code", "export_id", "day", "messages", "deleted_messages"
    )


def custodian_activity(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """Per custodian (null for unknown or unlisted exports): exports, blocks, messages, senders."""
    custodians = manifest(exports).select("export_id", "custodian_email")
    stats = export_message_stats(messages).join(custodians, "export_id", "left")
    per_custodian = stats.groupBy("custodian_email").agg(
        F.count(F.lit(1)).alias("exports"),
        F.sum("conversations").cast("long").alias("conversations"),
        F.sum("messages").cast("long").alias("messages"),
        F.sum("deleted_messages").cast("long").alias("deleted_messages"),
    )
    pairs = messages.select("export_id", "sender_email").distinct().join(
        custodians, "export_id", "left"
    )
    senders = pairs.groupBy("custodian_email").agg(
        F.count_distinct("sender_email").alias("senders")
    )
    return per_custodian.join(senders, per_custodian["custodian_email"].eqNullSafe(
        senders["custodian_email"]
    ), "left").select(
        per_custodian["custodian_email"],
        "exports", "conversations", "messages", "deleted_messages",
        F.coalesce(senders["senders"], F.lit(0).cast("long")).alias("senders"),
    )


def platform_summary(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """Per source platform: exports, blocks, messages, deletion and undated shares."""
    platforms = manifest(exports).select("export_id", "source_platform")
    stats = export_message_stats(messages).join(platforms, "export_id", "left")
    agg = stats.groupBy("source_platform").agg(
        F.count(F.lit(1)).alias("exports"),
        F.sum("conversations").cast("long").alias("conversations"),
        F.sum("messages").cast("long").alias("messages"),
        F.sum("deleted_messages").alias("_deleted"),
        F.sum("undated_messages").alias("_undated"),
    )
    return agg.select(
        "source_platform", "exports", "conversations", "messages",
        F.try_divide(F.col("_deleted"), F.col("messages")).cast("double").alias("deleted_share"),
        F.try_divide(F.col("_undated"), F.col("messages")).cast("double").alias("undated_share"),
    )
