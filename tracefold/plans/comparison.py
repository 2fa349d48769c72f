"""Compare two versions of exports and list what was removed, added or edited.

Both versions are ordered lists of records, and a later one may have lost or gained
records anywhere, so row numbers say nothing about what belongs together:

1. A record that occurs once in each version of an export is an anchor.  Anchors that
   changed places are left out, until the others stand in the same order in both.
2. Between two anchors only few records are left.  They are compared as short lists,
   by their longest common subsequence.

Only hashes and row numbers are shuffled for this; the fields of the few records that
differ are fetched at the end.  Exports are cut into slices, so one of any size
spreads over many tasks.
"""

from __future__ import annotations

import os
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracefold.operators.scan import chunked_scan
from tracefold.plans.common import write_table
from tracefold.sources.storage import checkpoint_root, fresh_folder

CHANGES_TABLE = "export_changes"
SLICE_RECORDS = 50_000
#: Records between two anchors are compared in lists of at most this many.
LIST_RECORDS = 1000


def longest_rise(values: np.ndarray) -> np.ndarray:
    """Positions of a longest rising subsequence of distinct ``values``."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    ends, end_places, before = [], [], np.full(len(values), -1)
    for place, value in enumerate(values.tolist()):
        length = bisect_left(ends, value)
        if length:
            before[place] = end_places[length - 1]
        ends[length:length + 1] = [value]
        end_places[length:length + 1] = [place]
    found, place = [], end_places[-1]
    while place >= 0:
        found.append(place)
        place = before[place]
    return np.array(found[::-1])


def unmatched(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values of each list are outside their longest common subsequence."""
    only_old, only_new = np.ones(len(old), bool), np.ones(len(new), bool)
    best = np.zeros((len(old) + 1, len(new) + 1), np.int32)
    for i, value in enumerate(old):
        longer = np.maximum(best[i, 1:], best[i, :-1] + (new == value))
        best[i + 1, 1:] = np.maximum.accumulate(longer)
    i, j = len(old), len(new)
    while i and j:
        if old[i - 1] == new[j - 1]:
            i, j = i - 1, j - 1
            only_old[i] = only_new[j] = False
        elif best[i - 1, j] >= best[i, j - 1]:
            i -= 1
        else:
            j -= 1
    return only_old, only_new


def _hashed(version: DataFrame, later: bool) -> DataFrame:
    fields = [F.isnull("col1"), "col1", F.isnull("col2"), "col2"]
    return version.select(
        "export_id", F.lit(later).alias("later"), F.col("row_num").cast("long").alias("row_num"),
        F.xxhash64(*fields).alias("print"), F.xxhash64(F.lit(1), *fields).alias("check"),
    ).where("export_id IS NOT NULL AND row_num IS NOT NULL")


def _ranked(anchors: DataFrame, place: str, slice_records: int) -> DataFrame:
    sliced = anchors.withColumn("_slice", F.expr(f"{place} div {int(slice_records)}"))
    return chunked_scan(sliced, ["export_id"], ["_slice"], [F.col(place)], position_col=f"{place}_rank").drop("_slice")


def _anchors(records: DataFrame, slice_records: int) -> DataFrame:
    """``export_id, old, new``: row numbers of anchors, which rise together in each export."""
    once = records.groupBy("export_id", "print", "check").agg(
        F.count_if("later").alias("_new"), F.count_if(~F.col("later")).alias("_old"),
        F.min(F.when(~F.col("later"), F.col("row_num"))).alias("old"),
        F.min(F.when(F.col("later"), F.col("row_num"))).alias("new"),
    ).where("_new = 1 AND _old = 1").select("export_id", "old", "new").checkpoint()  # ranked twice
    ranked = _ranked(_ranked(once, "old", slice_records), "new", slice_records)
    # Anchors whose ranks fall into one slice can't cross those of another slice.
    part = F.expr(f"(old_rank - 1) div {int(slice_records)}")
    ranked = ranked.withColumn("_part", part).where(f"_part = (new_rank - 1) div {int(slice_records)}")

    def in_order(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("old")
        return rows.iloc[longest_rise(rows["new"].to_numpy())][["export_id", "old", "new"]]

    return ranked.select("export_id", "_part", "old", "new").groupBy("export_id", "_part").applyInPandas(
        in_order, "export_id long, old long, new long"
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("removed", "added")]))
def _differences(old: pd.Series, old_prints: pd.Series, new: pd.Series, new_prints: pd.Series) -> pd.DataFrame:
    removed, added = [], []
    for old_rows, a, new_rows, b in zip(old, old_prints, new, new_prints, strict=True):
        only_old, only_new = unmatched(a, b)
        removed.append(old_rows[only_old])
        added.append(new_rows[only_new])
    return pd.DataFrame({"removed": removed, "added": added})


def export_changes(
    earlier: DataFrame, later: DataFrame, slice_records: int = SLICE_RECORDS, list_records: int = LIST_RECORDS
) -> DataFrame:
    """``export_id, change, earlier_row_num, later_row_num, col1, col2``, one row per difference.

    Both versions have ``export_id, row_num, col1, col2``, with records numbered from 1
    in each export.  ``change`` is ``removed`` or ``added``; an edited or moved record
    gives one of each.  Records are equal when both fields are, and a null field differs
    from an empty one.  Without its removed records the earlier version always equals the
    later one without its added records, in order.  The list is the shortest possible
    except where many records were moved together, or where more than ``list_records``
    records in a row all occur repeatedly.  Each version is read twice, so pass stored tables.
    """
    checkpoint_root(earlier.sparkSession)
    records = _hashed(earlier, False).unionByName(_hashed(later, True)).checkpoint()
    anchors = _anchors(records, slice_records).checkpoint()
    marks = anchors.select(
        "export_id", F.col("old").alias("anchor"),
        F.explode(F.array(
            F.struct(F.lit(False).alias("later"), F.col("old").alias("row_num")),
            F.struct(F.lit(True).alias("later"), F.col("new").alias("row_num")),
        )).alias("_mark"),
    ).select("export_id", "anchor", "_mark.*")
    # Records and marks meet in the slices that the scan below runs over, and are shuffled once for both.
    placed = records.drop("check").withColumn("_record", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    placed = placed.withColumn("_slice", F.expr(f"row_num div {int(slice_records)}")).repartition("export_id", "later", "_slice")
    same_row = Window.partitionBy("export_id", "later", "_slice", "row_num")
    placed = placed.withColumn("anchor", F.max("anchor").over(same_row)).where("_record").drop("_record")
    placed = chunked_scan(
        placed, ["export_id", "later"], ["_slice"], [F.col("row_num")],
        running_max=F.when(F.col("anchor").isNotNull(), F.struct("anchor", F.col("row_num").alias("start"))),
        running_max_col="last",
    ).where("anchor IS NULL")
    after = F.col("row_num") - F.coalesce("last.start", F.lit(0)) - 1
    lists = placed.groupBy(
        "export_id", F.coalesce("last.anchor", F.lit(0)).alias("gap"), F.floor(after / list_records).alias("list")
    ).agg(*[
        F.array_sort(F.collect_list(F.when(side, F.struct("row_num", "print")))).alias(name)
        for name, side in (("old", ~F.col("later")), ("new", F.col("later")))
    ]).where("old.print != new.print")
    found = lists.select(
        "export_id", _differences("old.row_num", "old.print", "new.row_num", "new.print").alias("_found")
    )
    sides = F.array(*[F.struct(F.lit(c).alias("change"), F.col(f"_found.{c}").alias("rows")) for c in ("removed", "added")])
    numbers = found.select("export_id", F.explode(sides).alias("_side")).select(
        "export_id", "_side.change", F.explode("_side.rows").alias("row_num")
    )
    # Read back from files, whose size is known: few numbers are sent to the versions, which then stay in place.
    path = fresh_folder(earlier.sparkSession, "differing-records")
    numbers.write.partitionBy("change").parquet(path)
    numbers = earlier.sparkSession.read.schema("export_id long, row_num long, change string").parquet(path)

    def rows_of(version: DataFrame, change: str, place: str, other: str) -> DataFrame:
        listed = numbers.where(F.col("change") == change).select("export_id", "row_num")
        return version.join(listed, ["export_id", "row_num"]).select(
            "export_id", F.lit(change).alias("change"), F.col("row_num").cast("long").alias(place),
            F.lit(None).cast("long").alias(other), "col1", "col2",
        )

    gone = rows_of(earlier, "removed", "earlier_row_num", "later_row_num")
    come = rows_of(later, "added", "later_row_num", "earlier_row_num")
    return gone.unionByName(come)


def export_comparison_job(spark: SparkSession, earlier: DataFrame, later: DataFrame, out_dir: str) -> DataFrame:
    """Write the differences between two versions of exports as ``export_changes``; return them."""
    path = os.path.join(out_dir, CHANGES_TABLE)
    write_table(export_changes(earlier, later), path)
    return spark.read.parquet(path)
