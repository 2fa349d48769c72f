"""Read raw export CSV files into ordered records without altering any value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.config import DEFAULT_CONFIG, TransformConfig
from tracefold.functions.text import is_na_token
from tracefold.operators.records import number_rows
from tracefold.sources.export_lines import scan_export_splits


def read_export(
    spark: SparkSession,
    folder: str,
    config: TransformConfig = DEFAULT_CONFIG,
    na_tokens: bool = False,
    one_line_records: bool = False,
) -> DataFrame:
    """Ordered records ``export_id, row_num, col1, col2`` of headerless two-field files.

    The files lie at ``<folder>/export_id=<id>/<file>``, one for each export, with
    either line ending; a large file is split over many tasks.  Values are exactly as
    in the files except that a byte-order mark opening a file is not part of the first
    record's ``col1``.  A record of more than two fields fails the scan.  Only an empty
    field is missing; with ``na_tokens=True`` a field that is exactly one of the tokens
    common CSV readers treat as missing (``NA``, ``null``, ``#N/A``, ...) is read as
    null too.  ``one_line_records`` is faster where no field holds a line break.
    """
    scanned, split_counts = scan_export_splits(spark, folder, one_line_records)
    records = number_rows(scanned, config, split_counts)
    fields = [F.col("col1"), F.col("col2")]
    if na_tokens:
        fields = [F.when(~is_na_token(field), field) for field in fields]
    return records.select("export_id", "row_num", fields[0].alias("col1"), fields[1].alias("col2"))
