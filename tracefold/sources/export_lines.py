"""Scan raw export CSV files of any size and either line ending, split across tasks.

A file is read as lines, so Spark can cut it anywhere.  A line starts a record when
an even number of quotes stands before it in the file; the quotes of the splits
before its own are summed in a table of one row per split.  The lines of a record
are then put together where they were read; only records that a batch of lines or
a split cuts in two are shuffled for it.  A CR that ends a record stands outside
quotes and belongs to its terminator, so LF and CRLF files need no setting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.functions.text import BOM, strip_leading_bom
from tracefold.sources.storage import checkpoint_root


# A line that is no record where it stands outside quotes.
BLANK = r"[ \t]*\r?"


def _count(text: str, char: str) -> F.Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(char), F.lit("")))


def _matches(values: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(values, rf"\A{pattern}\z").to_numpy(zero_copy_only=False)


def _join_lines(batches: Iterator[pa.RecordBatch], one_line_records: bool) -> Iterator[pa.RecordBatch]:
    """Put the lines of each record together, as far as they lie in one batch and split.

    ``_whole`` is false for a piece that may belong to a record begun before it or
    going on after it.  ``_record`` is the ``ord`` of the record that a piece begins.
    ``_place`` counts the records begun in the split so far, blank lines left out.
    """
    total = opened = 0  # quotes before the next line: all so far, and those before its split
    counted = passed = 0  # records begun before the next line: all so far, and those before its split
    for batch in batches:
        if not batch.num_rows:
            continue
        ords, before, first = (batch[name].to_numpy(zero_copy_only=False) for name in ("ord", "_before", "_opens"))
        if one_line_records:
            starts = np.ones(batch.num_rows, bool)
        else:
            sums = total + np.concatenate([[0], np.cumsum(pc.count_substring(batch["value"], '"').to_numpy())])
            bases = np.maximum.accumulate(np.where(first, sums[:-1], opened))
            total, opened = sums[-1], bases[-1]
            starts = (before + sums[:-1] - bases) % 2 == 0
        blank = _matches(batch["value"], BLANK) | (ords == 0) & _matches(batch["value"], BOM + BLANK)
        begun = counted + np.concatenate([[0], np.cumsum(starts & ~blank)])
        earlier = np.maximum.accumulate(np.where(first, begun[:-1], passed))
        counted, passed = begun[-1], earlier[-1]
        cuts = starts | first
        cuts[0] = True
        places = np.flatnonzero(cuts)
        ends_here = np.append((starts & ~first)[places[1:]], False)
        lists = pa.ListArray.from_arrays(pa.array(np.append(places, len(cuts)), pa.int32()), batch["value"])
        yield pa.RecordBatch.from_pydict({
            "export_id": batch["export_id"].take(pa.array(places)),
            "ord": pa.array(ords[places]),
            "value": pc.binary_join(lists, "\n"),
            "_record": pa.array(ords[places], mask=~starts[places]),
            "_whole": pa.array(starts[places] & ends_here),
            "_split": batch["_split"].take(pa.array(places)),
            "_place": pa.array((begun[1:] - earlier)[places]),
        })


def _pieces_of(lines: DataFrame, one_line_records: bool = False) -> DataFrame:
    """The lines, in file order, put together where they lie."""
    return lines.select("export_id", "ord", "value", "_before", "_opens", "_split").mapInArrow(
        partial(_join_lines, one_line_records=one_line_records),
        "export_id long, ord long, value string, _record long, _whole boolean, _split long, _place long",
    )


def _records_of(pieces: DataFrame) -> DataFrame:
    """``export_id, ord, value, _split, _place``: records of one or more lines, each in the split it begins in."""
    upto = Window.partitionBy("export_id").orderBy("ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = F.array_sort(F.collect_list(F.struct("ord", "value")))
    cut = pieces.where("NOT _whole").withColumn("_record", F.max("_record").over(upto))
    mended = cut.groupBy("export_id", F.col("_record").alias("ord")).agg(
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value"),
        F.min("_split").alias("_split"),
        F.min_by("_place", "ord").alias("_place"),
    )
    return pieces.where("_whole").select(mended.columns).unionByName(mended)


def _lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the files, in file order, with the quotes that stand before their split."""
    checkpoint_root(spark)
    files = spark.read.option("lineSep", "\n").option("basePath", folder).text(folder)
    lines = files.select(
        F.col("export_id").cast("long").alias("export_id"),
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint()  # the ids hold for every later read
    # The file is a key, as a smallest or largest text would have Spark sort every line.
    splits = lines.groupBy("export_id", "_file", "_split").agg(
        F.min("_id").alias("_first"), F.sum(_count("value", '"')).alias("_quotes")
    ).checkpoint()  # one row per split, read several times
    several = splits.groupBy("export_id").agg(F.min("_file").alias("a"), F.max("_file").alias("b")).where("a != b")
    if (clash := several.first()) is not None:
        raise ValueError(f"export {clash['export_id']} has more than one file: {clash['a']}, {clash['b']}")
    before = Window.partitionBy("export_id").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("export_id", "_split", "_first", F.coalesce(F.sum("_quotes").over(before), F.lit(0)).alias("_before"))
    # A split has no more lines than bytes, so twice its offset leaves room for its lines.
    # With one row per split sent to every task, the lines stay in file order where they are.
    return lines.drop("_file").join(F.broadcast(splits), ["export_id", "_split"]).withColumns({
        "ord": 2 * F.col("_split") + F.col("_id") - F.col("_first"), "_opens": F.col("_id") == F.col("_first"),
    })


def _fields_of(records: DataFrame, *kept: str) -> DataFrame:
    """``export_id, ord``, the ``kept`` columns and ``col1, col2`` of the records that are not blank."""
    kept = ("export_id", "ord", *kept)
    opening = F.when(F.col("ord") == 0, strip_leading_bom(F.col("value"))).otherwise(F.col("value"))
    records = records.select(*kept, opening.alias("value"))
    ended = F.col("value").endswith("\r")
    records = records.withColumn("value", F.when(ended, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")))
    records = records.where(~F.col("value").rlike(r"^[ \t]*\z"))
    outside = F.regexp_replace("value", '"[^"]*"', "")
    overlong = F.raise_error(F.concat(F.lit("more than two fields in a record of export "), F.col("export_id").cast("string")))
    # As a filter, the check also runs where no field is asked for.
    records = records.where(F.when(outside.rlike("(?s),.*,"), overlong.cast("boolean")).otherwise(True))
    fields = F.from_csv("value", "col1 string, col2 string", {"escape": '"', "multiLine": "true", "lineSep": "\n"})
    return records.select(*kept, fields.alias("_fields")).select(*kept, "_fields.*")


def scan_export_lines(spark: SparkSession, folder: str, one_line_records: bool = False) -> DataFrame:
    """``export_id, ord, col1, col2`` of the files ``<folder>/export_id=<id>/<file>``, one for each export.

    ``ord`` rises in file order.  Lines outside quotes that are empty or hold only
    spaces and tabs are no records, and a byte-order mark opening a file is no part
    of its first field.  A record of more than two fields fails the scan.  Where no
    field holds a line break, ``one_line_records`` saves putting lines together.
    """
    lines = _lines_of(spark, folder)
    return _fields_of(lines if one_line_records else _records_of(_pieces_of(lines)))


def scan_export_splits(spark: SparkSession, folder: str, one_line_records: bool = False) -> tuple[DataFrame, DataFrame]:
    """The records of :func:`scan_export_lines`, counted where they were read, and the counts.

    The records also have ``_split``, the part of the file that they begin in, and
    ``_place``, their number in it from 1.  The second table, ``export_id, _split, _n``,
    has the number of records of each split.
    """
    pieces = _pieces_of(_lines_of(spark, folder), one_line_records)
    counts = pieces.groupBy("export_id", "_split").agg(F.max("_place").alias("_n"))
    return _fields_of(pieces if one_line_records else _records_of(pieces), "_split", "_place"), counts
