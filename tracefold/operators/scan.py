"""Ordered scans (position and previous value) without one task per group.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside a single
task, so one very large conversation or export would stall the whole stage.
``ordered_scan`` computes the same ``row_number`` and ``lag`` in two levels:

1. each group is cut into chunks whose key is monotone in the sort order;
   rows are hash-partitioned by ``(group, chunk)`` and scanned locally;
2. one row per chunk (its row count and last value) is scanned per group,
   giving each chunk the number of rows and the last value before it;
3. those carry-ins are joined back on ``(group, chunk)``, the key the rows are
   already partitioned on, so only the per-chunk table moves.

The chunk key is made of the time column - exact, or floored to a bucket width
when times are dense - and optionally the tie-break column divided by a chunk
size, which splits a run of rows that share one time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.dates import epoch_micros, seconds_between

# Width of the time slices that dense times are scanned in.
HOUR_MICROS = 3_600_000_000

# Larger than any real timestamp in microseconds; puts null times last.
NULL_TIME_KEY = (1 << 63) - 1


def chunked_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_cols: Sequence[str],
    order: Sequence[Column],
    *,
    carry: Column | None = None,
    running_max: Column | None = None,
    position_col: str = "position",
    previous_col: str = "previous",
    running_max_col: str = "running_max",
) -> DataFrame:
    """Position (1-based) and previous ``carry`` value of each row within its group.

    ``chunk_cols`` must be non-null columns whose ascending order agrees with
    ``order`` (every row of an earlier chunk sorts before every row of a later
    one), and ``order`` must be total within a group.  With ``running_max``,
    also the largest non-null value of that expression over the rows up to and
    including each row.
    """
    group, chunk = list(group_cols), [*group_cols, *chunk_cols]
    in_chunk = Window.partitionBy(*chunk).orderBy(*order)
    local_cols = {"_rn": F.row_number().over(in_chunk).cast("long")}
    agg_cols = [F.count(F.lit(1)).alias("_n")]
    if carry is not None:
        local_cols["_prev"] = F.lag(carry).over(in_chunk)
        agg_cols.append(F.max_by(carry, F.struct(*order)).alias("_last"))
    if running_max is not None:
        upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local_cols["_rmax"] = F.max(running_max).over(upto)
        agg_cols.append(F.max(running_max).alias("_cmax"))
    local = df.withColumns(local_cols)

    by_group = Window.partitionBy(*group).orderBy(*chunk_cols)
    carried_cols = [
        *chunk,
        F.coalesce(
            F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("long").alias("_off"),
    ]
    if carry is not None:
        carried_cols.append(F.lag("_last").over(by_group).alias("_carry"))
    if running_max is not None:
        earlier = by_group.rowsBetween(Window.unboundedPreceding, -1)
        carried_cols.append(F.max("_cmax").over(earlier).alias("_carry_max"))
    carried = df.groupBy(*chunk).agg(*agg_cols).select(*carried_cols)

    joined = local.join(carried, chunk, "inner")
    out = {position_col: F.col("_off") + F.col("_rn")}
    if carry is not None:
        out[previous_col] = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    if running_max is not None:
        out[running_max_col] = F.greatest(F.col("_rmax"), F.col("_carry_max"))
    dropped = [
        c for c in ("_rn", "_prev", "_off", "_carry", "_rmax", "_carry_max") if c in joined.columns
    ]
    return joined.withColumns(out).drop(*dropped)


def ordered_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    *,
    time_bucket_micros: int | None = None,
    tiebreak_chunk: int | None = None,
    position_col: str = "position",
    previous_col: str = "previous_time",
) -> DataFrame:
    """Add the 1-based position and the previous row's time within each group.

    Rows of a group are ordered by ``time_col`` ascending with nulls last, then
    ``tiebreak_col`` ascending (which must be unique within a group).  The
    previous time is null for the first row of a group, and null when the
    previous row's time is null.  Group columns must not be null.

    ``time_bucket_micros`` floors times into buckets for the chunk key; use it
    when times are mostly distinct.  ``tiebreak_chunk`` splits rows that share
    a time into chunks of that many tie-break values; use it when many rows
    share one time.  It requires exact times (no bucket).
    """
    if time_bucket_micros is not None and tiebreak_chunk is not None:
        raise ValueError("a tie-break chunk needs exact times; pass only one of the two")
    t = F.col(time_col)
    time_key = epoch_micros(t)
    if time_bucket_micros is not None:
        time_key = F.floor(time_key / F.lit(time_bucket_micros)).cast("long")
    keyed = df.withColumns({
        "_ck_t": F.coalesce(time_key, F.lit(NULL_TIME_KEY)).cast("long"),
        "_ck_b": (
            F.floor(F.col(tiebreak_col) / F.lit(tiebreak_chunk)).cast("long")
            if tiebreak_chunk is not None
            else F.lit(0).cast("long")
        ),
    })
    order = [t.isNull(), t, F.col(tiebreak_col)]
    scanned = chunked_scan(
        keyed,
        group_cols,
        ["_ck_t", "_ck_b"],
        order,
        carry=t,
        position_col=position_col,
        previous_col=previous_col,
    )
    return scanned.drop("_ck_t", "_ck_b")


def session_starts(
    df: DataFrame, group_cols: Sequence[str], time_col: str, tiebreak_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_start``, the first time of the session that each row belongs to.

    A row more than ``gap_seconds`` after the previous one of its group starts a
    session.  As times only grow along the order, a row's session start is the
    latest start at or before it, found with a running maximum.  Times and group
    columns must not be null, and ``tiebreak_col`` must be unique within a group.
    """
    t = F.col(time_col)
    scanned = ordered_scan(
        df, group_cols, time_col, tiebreak_col, time_bucket_micros=HOUR_MICROS, previous_col="_prev_time"
    )
    opens = F.col("_prev_time").isNull() | (seconds_between(F.col("_prev_time"), t) > F.lit(float(gap_seconds)))
    starts = scanned.withColumns({
        "_opens": F.when(opens, t),
        "_hour": F.floor(epoch_micros(t) / F.lit(HOUR_MICROS)).cast("long"),
    })
    return chunked_scan(
        starts, group_cols, ["_hour"], [t, F.col(tiebreak_col)],
        running_max=F.col("_opens"), running_max_col="session_start",
    ).select(*df.columns, "session_start")
