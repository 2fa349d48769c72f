"""Ordered numbering of raw export records, with block attributes, in one shuffle.

Row order inside an export is the only structure of the input: every record
needs its position (``row_num``), its running block number (``conv_seq``) and
the attributes of its block (marker, first usable metadata values, deletion
flag) exactly as a sequential reader would derive them.  A window over a whole
export, or over a whole block, would put the largest export or block into one
task.  Instead:

1. Records are hash-partitioned once by ``(export_id, chunk)``, where a chunk
   is a range of ``ord`` values.  Re-landed copies collapse there; each chunk
   is sorted by ``ord``, numbered locally, and cut into local blocks by the
   running count of markers.  Attributes of a block that lies wholly inside a
   chunk are window aggregates over that local block.
2. One row per chunk carries its record, marker and message counts and the
   partial attributes of the two blocks that may cross its edges: the block it
   continues from the previous chunk and the block still open at its end.
   Exclusive running sums over this small table give each chunk its offsets;
   the edge partials are combined per global block number.
3. The chunk table is joined back on ``(export_id, chunk)``, the key the
   records are already partitioned on, so the records never move again.

The raw records are thus shuffled exactly once; everything that crosses a
chunk boundary is at most a few rows per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.config import DEFAULT_CONFIG, TransformConfig
from tracefold.functions.dates import parse_export_datetime
from tracefold.functions.text import BOM, is_email, is_marker, is_uuid, strip_leading_bom

CHUNK = "_chunk"
KEY = ["export_id", CHUNK]

# Block attributes carried for every record, in output order.
BLOCK_ATTRIBUTES = [
    "extraction_group_id",
    "conversation_id",
    "platform_call_id",
    "datetime_raw",
    "conversation_datetime",
    "conversation_id_is_uuid",
    "block_has_deleted",
    "block_first_msg_cum",
]


def distinct_records(rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per ``(export_id, ord)``, partitioned by ``(export_id, chunk)``.

    Copies of a record are identical in every column, so any copy may stand for
    the record.  The deduplication key includes the chunk (a function of
    ``ord``), which lets it reuse the chunk partitioning instead of shuffling a
    second time.
    """
    # Records without an export or a position cannot be placed; the intake
    # tables never hold such rows.  Stating it here also gives every branch of
    # the plan the same scan filter, so Spark reuses one shuffle for all of them.
    placed = rows.select("export_id", "ord", "col1", "col2").where(
        F.col("export_id").isNotNull() & F.col("ord").isNotNull()
    )
    keyed = placed.withColumn(
        CHUNK, F.expr(f"ord div {int(config.chunk_size)}").cast("long")
    ).where(F.col(CHUNK).isNotNull())
    return keyed.repartition("export_id", CHUNK).dropDuplicates(["export_id", CHUNK, "ord"])


def _usable_meta(key: str) -> Column:
    return (F.col("col1") == F.lit(key)) & (F.col("col2") != F.lit(""))


def _first_by_ord(value: Column, where: Column) -> Column:
    """Aggregate: ``value`` of the earliest record (by ord) satisfying ``where``."""
    return F.min_by(value, F.when(where, F.col("ord")))


def _flagged(rows: DataFrame, config: TransformConfig) -> DataFrame:
    """Distinct records with per-record flags and their position inside the chunk."""
    recs = distinct_records(rows, config).withColumns({
        "_start": is_marker(F.col("col1"), config.marker_pattern),
        "_bom_start": F.coalesce(F.col("col1").startswith(BOM), F.lit(False))
        & is_marker(F.substring(F.col("col1"), 2, 1 << 30), config.marker_pattern),
        "is_message": is_email(F.col("col1"), config.email_pattern),
    }).withColumn(
        "_deleted",
        F.col("is_message")
        & (F.coalesce(F.col("col2"), F.lit("")) == F.lit(config.deleted_marker)),
    )
    in_chunk = Window.partitionBy(*KEY).orderBy("ord")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_chunk = Window.partitionBy(*KEY)
    return recs.withColumns({
        "_rn": F.row_number().over(in_chunk).cast("long"),
        "_ls": F.count_if(F.col("_start")).over(running),
        "_lm": F.count_if(F.col("is_message")).over(running),
        "_chunk_starts": F.count_if(F.col("_start")).over(whole_chunk),
    })


EDGE_FIELDS = ("marker", "cid", "pcid", "draw", "del", "fm")


def _edge_partials(config: TransformConfig, edge: str) -> list[Column]:
    """Aggregates over the records of one edge block of a chunk.

    ``edge`` is ``"e0"`` (local block 0, continued from the previous chunk) or
    ``"e1"`` (the block still open at the chunk's end).
    """
    on_edge = (F.col("_ls") == 0) if edge == "e0" else (F.col("_ls") == F.col("_chunk_starts"))
    p = f"_{edge}_"
    return [
        _first_by_ord(F.col("col1"), on_edge & F.col("_start")).alias(p + "marker"),
        _first_by_ord(F.col("col2"), on_edge & _usable_meta(config.conversation_id_key)).alias(p + "cid"),
        _first_by_ord(F.col("col2"), on_edge & _usable_meta(config.platform_call_id_key)).alias(p + "pcid"),
        _first_by_ord(F.col("col2"), on_edge & _usable_meta(config.datetime_key)).alias(p + "draw"),
        F.coalesce(F.bool_or(on_edge & F.col("_deleted")), F.lit(False)).alias(p + "del"),
        F.min(F.when(on_edge & F.col("is_message"), F.col("_lm"))).alias(p + "fm"),
    ]


def _chunk_table(flagged: DataFrame, config: TransformConfig) -> DataFrame:
    """Per chunk: offsets and the combined attributes of its two edge blocks."""
    per_chunk = flagged.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_start")).alias("_n_starts"),
        F.count_if(F.col("is_message")).alias("_n_msgs"),
        F.min_by(F.col("_bom_start"), F.col("ord")).alias("_opens_with_bom_marker"),
        F.min_by(F.col("col1"), F.col("ord")).alias("_opening_col1"),
        *_edge_partials(config, "e0"),
        *_edge_partials(config, "e1"),
    )
    by_export = Window.partitionBy("export_id").orderBy(CHUNK)
    before = by_export.rowsBetween(Window.unboundedPreceding, -1)
    # A byte-order mark is ignored only at the very start of an export, so only
    # the export's first chunk can open with a marker written that way; that
    # marker then starts the chunk's local block 0.
    bonus = ((F.row_number().over(by_export) == 1) & F.col("_opens_with_bom_marker")).cast("long")
    chunks = per_chunk.withColumn("_bonus", bonus).withColumns({
        "_row_off": F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"),
        "_seq_off": F.coalesce(F.sum(F.col("_n_starts") + F.col("_bonus")).over(before), F.lit(0))
        .cast("long"),
        "_msg_off": F.coalesce(F.sum("_n_msgs").over(before), F.lit(0)).cast("long"),
    }).withColumns({
        "_e0_seq": F.col("_seq_off") + F.col("_bonus"),
        "_e1_seq": F.col("_seq_off") + F.col("_bonus") + F.col("_n_starts"),
        "_e0_marker": F.when(F.col("_bonus") == 1, strip_leading_bom(F.col("_opening_col1"))),
    })

    # Each chunk emits its two edge blocks as rows keyed by global block number
    # (one linear plan, so the chunk table is computed once).
    def edge(e: str) -> Column:
        p = f"_{e}_"
        return F.struct(
            F.lit(e).alias("edge"),
            F.col(p + "seq").alias("conv_seq"),
            *[F.col(p + f).alias(f) for f in EDGE_FIELDS if f != "fm"],
            (F.col("_msg_off") + F.col(p + "fm")).alias("fm"),
        )

    offsets = [*KEY, "_bonus", "_row_off", "_seq_off", "_msg_off"]
    edges = chunks.select(*offsets, F.explode(F.array(edge("e0"), edge("e1"))).alias("_e")).select(
        *offsets, "_e.*"
    )
    # Partials of one block, combined in chunk order across every chunk it touches.
    same_block = Window.partitionBy("export_id", "conv_seq")

    def first_in_chunk_order(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(CHUNK))).over(same_block)

    combined = edges.withColumns({
        "marker": first_in_chunk_order("marker"),
        "cid": first_in_chunk_order("cid"),
        "pcid": first_in_chunk_order("pcid"),
        "draw": first_in_chunk_order("draw"),
        "del": F.bool_or("del").over(same_block),
        "fm": F.min("fm").over(same_block),
    }).withColumns({
        # Parsed once per edge row: at most two rows per chunk.
        "dt": parse_export_datetime(F.col("draw"), config.datetime_format),
        "uuid": is_uuid(F.col("cid"), config.uuid_pattern),
    })
    # Back to one row per chunk, with both edges' combined attributes.
    return combined.groupBy(*offsets).agg(
        *[
            F.max_by(F.col(f), F.when(F.col("edge") == F.lit(e), F.lit(1))).alias(f"_c{e}_{f}")
            for e in ("e0", "e1")
            for f in (*EDGE_FIELDS, "dt", "uuid")
        ]
    )


def sequence_records(rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """Number records, segment them into blocks and attach block attributes.

    Input: ``export_id, ord, col1, col2`` (copies allowed, any physical order).
    Output, one row per distinct record: ``export_id, ord, col1, col2, row_num,
    is_conv_start, conv_seq, is_message, msg_cum`` and the block attributes
    ``extraction_group_id, conversation_id, platform_call_id, datetime_raw,
    conversation_datetime, conversation_id_is_uuid, block_has_deleted,
    block_first_msg_cum``.  ``msg_cum`` counts the messages
    of the export up to and including the record.  The chunk column is kept as
    ``_chunk``.
    """
    flagged = _flagged(rows, config)
    local_block = Window.partitionBy(*KEY, "_ls")
    local = flagged.withColumns({
        "_b_marker": _first_by_ord(F.col("col1"), F.col("_start")).over(local_block),
        "_b_cid": _first_by_ord(F.col("col2"), _usable_meta(config.conversation_id_key)).over(local_block),
        "_b_pcid": _first_by_ord(F.col("col2"), _usable_meta(config.platform_call_id_key)).over(local_block),
        "_b_draw": _first_by_ord(F.col("col2"), _usable_meta(config.datetime_key)).over(local_block),
        # Dates and identifier shapes are evaluated on metadata records only,
        # never once per message.
        "_b_dt": _first_by_ord(
            F.when(_usable_meta(config.datetime_key), parse_export_datetime(F.col("col2"), config.datetime_format)),
            _usable_meta(config.datetime_key),
        ).over(local_block),
        "_b_uuid": _first_by_ord(
            F.when(
                _usable_meta(config.conversation_id_key),
                is_uuid(F.col("col2"), config.uuid_pattern),
            ),
            _usable_meta(config.conversation_id_key),
        ).over(local_block),
        "_b_del": F.coalesce(F.bool_or(F.col("_deleted")).over(local_block), F.lit(False)),
        "_b_fm": F.min(F.when(F.col("is_message"), F.col("_lm"))).over(local_block),
    })
    # A merge join on the chunk key: the records are already partitioned and
    # sorted on it, so only the per-chunk table is shuffled to meet them.
    joined = local.join(_chunk_table(flagged, config).hint("merge"), KEY, "inner")

    first_edge = F.col("_ls") == 0
    last_edge = F.col("_ls") == F.col("_chunk_starts")

    def pick(first: str, last: str, inner: Column) -> Column:
        return F.when(first_edge, F.col(first)).when(last_edge, F.col(last)).otherwise(inner)

    return joined.select(
        "export_id",
        CHUNK,
        "ord",
        "col1",
        "col2",
        (F.col("_row_off") + F.col("_rn")).alias("row_num"),
        (F.col("_start") | ((F.col("_bonus") == 1) & (F.col("_rn") == 1))).alias("is_conv_start"),
        (F.col("_seq_off") + F.col("_bonus") + F.col("_ls")).alias("conv_seq"),
        "is_message",
        (F.col("_msg_off") + F.col("_lm")).alias("msg_cum"),
        pick("_ce0_marker", "_ce1_marker", F.col("_b_marker")).alias("extraction_group_id"),
        pick("_ce0_cid", "_ce1_cid", F.col("_b_cid")).alias("conversation_id"),
        pick("_ce0_pcid", "_ce1_pcid", F.col("_b_pcid")).alias("platform_call_id"),
        pick("_ce0_draw", "_ce1_draw", F.col("_b_draw")).alias("datetime_raw"),
        pick("_ce0_dt", "_ce1_dt", F.col("_b_dt")).alias("conversation_datetime"),
        F.coalesce(pick("_ce0_uuid", "_ce1_uuid", F.col("_b_uuid")), F.lit(False)).alias(
            "conversation_id_is_uuid"
        ),
        pick("_ce0_del", "_ce1_del", F.col("_b_del")).alias("block_has_deleted"),
        pick("_ce0_fm", "_ce1_fm", F.col("_msg_off") + F.col("_b_fm")).alias("block_first_msg_cum"),
    )


def number_rows(
    rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG, split_counts: DataFrame | None = None
) -> DataFrame:
    """``export_id, ord, row_num, col1, col2``: records numbered 1..n per export by ``ord``.

    Records of a file are distinct and already counted in each split of it: they have a
    ``_split`` and their ``_place`` in it.  With the records of each split as
    ``split_counts`` (``export_id, _split, _n``) they are numbered where they lie.
    """
    if split_counts is None:
        return sequence_records(rows, config).select("export_id", "ord", "row_num", "col1", "col2")
    before = Window.partitionBy("export_id").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_off")
    offsets = split_counts.select("export_id", "_split", offset)
    row_num = (F.col("_row_off") + F.col("_place")).alias("row_num")
    return rows.join(F.broadcast(offsets), ["export_id", "_split"]).select("export_id", "ord", row_num, "col1", "col2")


def segment_blocks(rows: DataFrame, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """``export_id, row_num, is_conv_start, conv_seq`` for every record."""
    return sequence_records(rows, config).select(
        "export_id", "row_num", "is_conv_start", "conv_seq"
    )
