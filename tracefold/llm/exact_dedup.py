"""Exact duplicates by two passes over a Bloom filter.

The first pass counts how often each filter position is hit and keeps, as a
bitmap of fixed size, the positions hit at least twice.  The second pass tests
every row against that bitmap: a row with a position hit once is surely unique
and passes straight through; only the others are shuffled and compared by
digest.  A full filter costs extra shuffling, never a wrong result.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty.  Of equal texts the row with the largest id stays, null ids
being the smallest.  Rows that repeat both id and text count as separate rows
in ``group_size``; ``drop_repeats`` keeps one of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.sources.storage import checkpoint_root

#: Bits of the filter: 16 MB, sent to every executor.  About 10 per distinct text keep the
#: share of needless comparisons low.
FILTER_BITS = 1 << 27
_BLOCK = 32768  # bits in one bitmap of Spark's bitmap functions


def text_digest(text: str) -> Column:
    """SHA-256 (lowercase hex) of a text column after lower-casing A-Z."""
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(F.when(ascii_only, F.lower(text)).otherwise(folded), 256)


def repeat_filter(digests: DataFrame, digest: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``_block, _bitmap``: filter positions that more than one row hits; at most ``filter_bits``."""
    block, bits = _positions(digest, filter_bits)
    hits = digests.select(block.alias("_block"), F.explode(bits).alias("_bit"))
    repeated = hits.groupBy("_block", "_bit").count().where("count > 1")
    return repeated.groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))


def _positions(digest: str, filter_bits: int) -> tuple[Column, Column]:
    """A block of the filter and two different bits in it."""
    code = F.xxhash64(digest)
    first = F.pmod(F.shiftright(code, 32), F.lit(_BLOCK))
    second = F.pmod(first + 1 + F.pmod(F.shiftright(code, 47), F.lit(_BLOCK - 1)), F.lit(_BLOCK))
    return F.pmod(code, F.lit(max(1, filter_bits // _BLOCK))), F.array(first, second)


def with_maybe_repeated(
    rows: DataFrame, digest: str, repeated: DataFrame, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Add ``_maybe``: false for rows whose digest surely occurs once."""
    block, bits = _positions(digest, filter_bits)

    def is_set(bit: Column) -> Column:
        one_byte = F.substring("_bitmap", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
        value = F.ascii(F.decode(one_byte, "ISO-8859-1"))
        return F.getbit(value, F.pmod(bit, F.lit(8)).cast("int")) == 1

    # The filter has at most filter_bits bits, whatever the input, so it may be broadcast.
    tested = rows.withColumn("_at", block).join(F.broadcast(repeated), F.col("_at") == F.col("_block"), "left")
    maybe = F.coalesce(is_set(bits[0]) & is_set(bits[1]), F.lit(False))
    return tested.withColumn("_maybe", maybe).drop("_at", "_block", "_bitmap")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``."""
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256")).checkpoint()
    repeated = repeat_filter(prints, "text_sha256", filter_bits)
    tested = with_maybe_repeated(prints, "text_sha256", repeated, filter_bits).checkpoint()
    maybe = tested.where("_maybe").drop("_maybe")
    groups = maybe.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ).checkpoint()  # as a stored table, so that Spark can split a large group in the join below
    single = tested.where("NOT _maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    found = single.unionByName(maybe.join(groups, "text_sha256"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``docs`` with one row of each group of equal texts, every column unchanged.

    Only possibly repeated rows are shuffled with their text.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("_keep"), text_digest(text_col).alias("_same")).checkpoint()
    repeated = repeat_filter(prints, "_same", filter_bits).checkpoint()
    keepers = with_maybe_repeated(prints, "_same", repeated, filter_bits).where("_maybe")
    keepers = keepers.groupBy("_same").agg(F.max("_keep").alias("_keep"))
    # The row travels as one column, so its own names cannot clash with those used here.
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), text_digest(text_col).alias("_digest"))
    tested = with_maybe_repeated(rows, "_digest", repeated, filter_bits)
    stays = (F.col("_digest") == F.col("_same")) & F.col("_id").eqNullSafe(F.col("_keep"))
    best = tested.where("_maybe").join(keepers, stays, "left_semi").dropDuplicates(["_digest"])
    return tested.where("NOT _maybe").unionByName(best).select("_row.*")
