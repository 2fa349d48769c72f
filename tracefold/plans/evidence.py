"""Seal exports with a tree of hashes, and locate later changes.

A record's hash covers its number and both fields; a piece's hash covers the hashes
of ``PIECE_RECORDS`` consecutive records; an export's hash covers those of its pieces.
One changed record therefore changes its piece and its export and nothing else, and
two manifests are compared piece by piece without reading any record again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.config import DEFAULT_CONFIG, TransformConfig
from tracefold.operators.records import number_rows
from tracefold.plans.common import write_table
from tracefold.sources.storage import checkpoint_root

PIECE_RECORDS = 10_000
PIECES_TABLE, MANIFEST_TABLE, CHANGES_TABLE = "evidence_pieces", "evidence_manifest", "evidence_changes"


def _field(value: Column) -> Column:
    """A field with its length in bytes before it, so that no two records are written alike."""
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def record_hash() -> Column:
    """SHA-256 of a numbered record, as lower-case hexadecimal text."""
    return F.sha2(F.concat_ws("|", F.col("row_num").cast("string"), _field(F.col("col1")), _field(F.col("col2"))), 256)


def _joined_hash(place: str, digest: str) -> Column:
    """Aggregate: SHA-256 of the joined hashes, in the order of ``place``."""
    ordered = F.array_sort(F.collect_list(F.struct(place, digest)))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: x[digest]), ""), 256)


def piece_hashes(
    export_rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG, piece_records: int = PIECE_RECORDS
) -> DataFrame:
    """``export_id, piece, records, piece_hash`` with pieces numbered from 0.

    A piece has a bounded number of records, so however large an export is, its
    records are hashed and ordered in many small groups.
    """
    piece = F.expr(f"(row_num - 1) div {int(piece_records)}").alias("piece")
    hashed = number_rows(export_rows, config).select("export_id", piece, "row_num", record_hash().alias("_hash"))
    return hashed.groupBy("export_id", "piece").agg(
        F.count(F.lit(1)).alias("records"), _joined_hash("row_num", "_hash").alias("piece_hash")
    )


def manifest_of(pieces: DataFrame) -> DataFrame:
    """``export_id, records, pieces, manifest_hash`` from the hashes of all pieces."""
    return pieces.groupBy("export_id").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("pieces"),
        _joined_hash("piece", "piece_hash").alias("manifest_hash"),
    )


def changed_pieces(earlier: DataFrame, later: DataFrame, piece_records: int = PIECE_RECORDS) -> DataFrame:
    """``export_id, piece, change, first_row_num, last_row_num`` for pieces that differ.

    ``change`` is ``changed``, ``added`` (only in ``later``) or ``missing`` (only in
    ``earlier``); the row numbers say where to look.  An inserted or removed record
    moves all later ones of its export, so every piece from there on differs.
    """
    key = ["export_id", "piece"]
    old = earlier.select(*key, F.col("records").alias("_old"), F.col("piece_hash").alias("_old_hash"))
    both = later.select(*key, "records", "piece_hash").join(old, key, "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("records").isNull(), "missing").otherwise("changed")
    first = F.col("piece") * piece_records
    return both.where(~F.col("piece_hash").eqNullSafe(F.col("_old_hash"))).select(
        *key,
        change.alias("change"),
        (first + 1).alias("first_row_num"),
        (first + F.greatest("records", "_old")).alias("last_row_num"),
    )


def evidence_manifest_job(
    spark: SparkSession,
    export_rows: DataFrame,
    out_dir: str,
    earlier_dir: str | None = None,
    config: TransformConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the manifest and the hash of every piece under ``out_dir``; return the manifest.

    With ``earlier_dir``, the output folder of an earlier run, the pieces that were
    changed, added or lost since are written too, as ``evidence_changes``.  It must not
    be ``out_dir``, whose tables are replaced.
    """
    checkpoint_root(spark)
    if earlier_dir and os.path.normpath(earlier_dir) == os.path.normpath(out_dir):
        raise ValueError("write the new manifest beside the earlier one, not over it")
    pieces_path, manifest_path = os.path.join(out_dir, PIECES_TABLE), os.path.join(out_dir, MANIFEST_TABLE)
    write_table(piece_hashes(export_rows, config), pieces_path)
    pieces = spark.read.parquet(pieces_path)
    write_table(manifest_of(pieces), manifest_path)
    if earlier_dir:
        earlier = spark.read.parquet(os.path.join(earlier_dir, PIECES_TABLE))
        write_table(changed_pieces(earlier, pieces), os.path.join(out_dir, CHANGES_TABLE))
    return spark.read.parquet(manifest_path)
