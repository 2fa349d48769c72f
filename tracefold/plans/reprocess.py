"""Recompute chosen exports and replace only their rows in the stored message table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.config import DEFAULT_CONFIG, TransformConfig
from tracefold.operators.messages import clean_messages
from tracefold.schemas import CLEAN_MESSAGE_COLUMNS, CLEAN_MESSAGES
from tracefold.sources.storage import checkpoint_root


def store_messages(messages: DataFrame, path: str) -> None:
    """Write the stored message table, one parquet partition per export."""
    messages.write.mode("overwrite").partitionBy("export_id").parquet(path)


def read_stored_messages(spark: SparkSession, path: str) -> DataFrame:
    """The stored messages, without the placeholders of exports that have none left."""
    stored = spark.read.schema(CLEAN_MESSAGES).parquet(path).select(*CLEAN_MESSAGE_COLUMNS)
    return stored.where("row_num IS NOT NULL")


def reprocess_exports(
    spark: SparkSession,
    export_rows: DataFrame,
    stored_path: str,
    exports: Iterable[int] | Column,
    config: TransformConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rerun the transform for the chosen exports and replace their partitions.

    ``exports`` is a list of export ids or a predicate on ``export_id``.  Only
    the chosen exports' records are read (the predicate reaches the parquet
    scan), and dynamic partition overwrite replaces exactly their partitions,
    so rows of every other export are neither read nor rewritten.  Running it
    twice gives the same table.  An export whose messages have all vanished keeps a
    placeholder row, which replaces its old rows and is never read back.  Returns the stored table afterwards.
    """
    checkpoint_root(spark)
    if not isinstance(exports, Column):
        exports = F.col("export_id").isin([int(e) for e in exports])
    fresh = clean_messages(export_rows.where(exports), config).checkpoint()
    stored = spark.read.schema(CLEAN_MESSAGES).parquet(stored_path).where(exports)
    emptied = stored.select("export_id").distinct().join(fresh, "export_id", "left_anti")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in fresh.schema if f.name != "export_id"]
    (
        fresh.unionByName(emptied.select("export_id", *nothing))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_id")
        .parquet(stored_path)
    )
    return read_stored_messages(spark, stored_path)
