"""The transform job: raw exports in, validated message table and summary out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.config import DEFAULT_CONFIG, TransformConfig
from tracefold.operators.audits import non_message_records
from tracefold.operators.messages import conversation_summary, messages_from_sequence
from tracefold.operators.quality import assert_valid, run_totals
from tracefold.operators.records import sequence_records
from tracefold.plans.common import JobResult, write_and_count
from tracefold.sources import tables
from tracefold.sources.export_lines import scan_export_lines
from tracefold.sources.storage import checkpoint_root

MESSAGES_TABLE = "clean_messages"
SUMMARY_TABLE = "conversation_summary"
AUDIT_TABLE = "non_message_records"


def transform_job(
    spark: SparkSession,
    export_rows: DataFrame | str,
    out_dir: str,
    config: TransformConfig = DEFAULT_CONFIG,
    fmt: str = "parquet",
    audit: bool = False,
) -> JobResult:
    """Build, validate and write ``clean_messages`` and ``conversation_summary``.

    ``export_rows`` is the raw record table, or the folder holding
    ``export_rows.parquet``; ``out_dir`` receives one folder per table.

    The message table is checkpointed once (reliably, under the cluster's
    checkpoint folder), so validation, the summary and both writes read the
    same materialised rows and survive the loss of an executor.  If
    validation fails nothing is written.  Rerunning replaces earlier output.
    Returns rows written per table and the run totals (conversations and
    messages).  With ``audit=True`` the records left out of the message table
    (markers, metadata, noise) are written beside it as ``non_message_records``.
    """
    if isinstance(export_rows, str):
        export_rows = tables.export_rows(spark, export_rows)
    checkpoint_root(spark)
    seq = sequence_records(export_rows, config)
    if audit:
        # Both tables come from the same numbered records, materialised once.
        seq = seq.checkpoint()
    messages = messages_from_sequence(seq, config).checkpoint()
    assert_valid(messages)
    summary = conversation_summary(messages)
    outputs = {MESSAGES_TABLE: messages, SUMMARY_TABLE: summary}
    if audit:
        outputs[AUDIT_TABLE] = non_message_records(seq, config)
    counts = write_and_count(spark, outputs, out_dir, fmt)
    overall = run_totals(summary).where(F.col("export_id").isNull()).first()
    totals = {
        "conversations": int(overall["conversations"]) if overall else 0,
        "messages": int(overall["messages"]) if overall else 0,
    }
    return JobResult(tables=counts, totals=totals)


def transform_csv_exports(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    config: TransformConfig = DEFAULT_CONFIG,
    fmt: str = "parquet",
    one_line_records: bool = False,
) -> JobResult:
    """The transform job on raw CSV files ``<folder>/export_id=<id>/<file>`` of either line ending."""
    return transform_job(spark, scan_export_lines(spark, folder, one_line_records), out_dir, config, fmt)
