"""Build the review set of a list of search terms, and sample what it leaves out."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.operators.scan import chunked_scan
from tracefold.operators.search import DEFAULT_TERMS, search_term_report, term_hits
from tracefold.plans.common import write_table
from tracefold.sources.storage import checkpoint_root

BLOCK = ["export_id", "conv_seq"]
REVIEW_TABLE, TERMS_TABLE = "review_set", "search_term_report"
#: Messages of one export are numbered in slices of this many records.
SLICE_RECORDS = 1 << 16
#: Messages drawn per matter, and the text that their lots depend on.
SAMPLE_SIZE, SAMPLE_SEED = 400, "1"


def with_matter(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """Add ``matter_code`` from the manifest; repeated manifest lines count once."""
    matters = exports.groupBy("export_id").agg(F.max("matter_code").alias("matter_code"))
    return messages.join(matters, "export_id", "left")


def mark_hits(messages: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """The messages with the terms that hit each of them as ``hit_terms``, stored for what is built on them."""
    checkpoint_root(messages.sparkSession)
    columns = [*BLOCK, "row_num", "conversation_uid", "sender_email", "message_text", "message_status"]
    return messages.select(*columns, term_hits(F.col("message_text"), terms).alias("hit_terms")).checkpoint()


def _hit_blocks(marked: DataFrame) -> DataFrame:
    """The blocks that hold a hit, stored so that Spark can split a large block in a join."""
    return marked.where(F.size("hit_terms") > 0).select(*BLOCK).distinct().checkpoint()


def review_set(marked: DataFrame, exports: DataFrame) -> DataFrame:
    """All messages of every conversation that a term hits, numbered from 1 within each matter.

    ``marked`` comes from ``mark_hits``.  Numbers follow ``export_id`` and ``row_num``
    without gaps.  They are counted in slices of records, so one matter with most of the
    messages spreads over many tasks.  A null matter is a matter of its own.
    """
    chosen = with_matter(marked.join(_hit_blocks(marked), BLOCK, "left_semi"), exports)
    sliced = chosen.withColumns({
        "_slice": F.expr(f"row_num div {SLICE_RECORDS}"),
        "_matter": F.coalesce(F.concat(F.lit("="), "matter_code"), F.lit("")),  # a scan's groups are never null
    })
    order = [F.col("export_id"), F.col("row_num")]
    numbered = chunked_scan(sliced, ["_matter"], ["export_id", "_slice"], order, position_col="review_number")
    return numbered.select(
        "matter_code", "review_number", "export_id", "row_num", "conv_seq", "conversation_uid",
        "sender_email", "message_text", "message_status", "hit_terms",
    )


def review_set_job(
    spark: SparkSession,
    messages: DataFrame,
    exports: DataFrame,
    out_dir: str,
    terms: Sequence[str] = DEFAULT_TERMS,
) -> DataFrame:
    """Write the review set and the report on its terms, replacing earlier output; return the set."""
    marked, path = mark_hits(messages, terms), os.path.join(out_dir, REVIEW_TABLE)
    write_table(review_set(marked, exports), path)
    write_table(search_term_report(marked, terms), os.path.join(out_dir, TERMS_TABLE))
    return spark.read.parquet(path)


def _lot(seed: str) -> Column:
    """What decides whether a message is drawn: a hash of the seed and the message's key."""
    return F.sha2(F.concat_ws(":", F.lit(seed), F.col("export_id").cast("string"), F.col("row_num").cast("string")), 256)


def elusion_sample(marked: DataFrame, exports: DataFrame, size: int = SAMPLE_SIZE, seed: str = SAMPLE_SEED) -> DataFrame:
    """``size`` messages per matter from the conversations that no term hits, all where there are fewer.

    ``marked`` comes from ``mark_hits``.  The messages with the smallest lots are drawn,
    so the sample is the same for any order of the rows, and a larger one contains it.
    Each slice of an export offers its smallest lots first, so no task ranks all messages
    of a matter.
    """
    left = with_matter(marked.join(_hit_blocks(marked), BLOCK, "left_anti"), exports).select("matter_code", "export_id", "row_num")
    totals = left.groupBy(F.col("matter_code").alias("_matter")).agg(F.count(F.lit(1)).alias("population"))
    drawn = left.withColumns({"_lot": _lot(seed), "_slice": F.expr(f"row_num div {SLICE_RECORDS}")})
    for group in (["matter_code", "export_id", "_slice"], ["matter_code"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("_lot")).cast("long")
        drawn = drawn.withColumn("draw_number", rank).where(F.col("draw_number") <= size)
    drawn = drawn.join(totals, F.col("matter_code").eqNullSafe(F.col("_matter")))
    texts = marked.select("export_id", "row_num", "conversation_uid", "sender_email", "message_text")
    return drawn.join(texts, ["export_id", "row_num"]).select(
        "matter_code", "draw_number", "population", "export_id", "row_num", "conversation_uid", "sender_email", "message_text"
    )
