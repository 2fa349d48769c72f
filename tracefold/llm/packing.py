"""Pack documents into training sequences of several context sizes.

A document's full windows of the longest context stand alone.  What is left of
it goes to the smallest tier that holds it.  Each tier is packed from the
longest one down: a sequence starts with one of the tier's own documents, and
its gap is filled from the shorter tiers, best fit first, cutting a document
only when no whole one fits.  So every sequence is exactly as long as its tier,
but for the last ones of a packing block.

Blocks are runs of documents inside one input partition, of about
``BLOCK_TOKENS`` tokens.  Packing needs no shuffle, memory is bounded by a block
and a document, and a lost task packs its partition again with the same result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.tokenizer import library_encoding, rank_file

TIERS = (128, 256, 512, 1024)
#: Tokens that one optimiser step reads; a step holds sequences of one tier only.
STEP_TOKENS = 65_536
BLOCK_TOKENS = 2_000_000
PIECES = (
    "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "sequence_length long, step_id long, token_ids binary"
)


class _Tails:
    """Unpacked pieces ``(document, start, length)`` by length; a set bit marks a length in stock."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[tuple[int, int]]] = {}
        self.stock = 0

    def add(self, doc: int, start: int, length: int) -> None:
        if length:
            self.by_length.setdefault(length, []).append((doc, start))
            self.stock |= 1 << length

    def longest(self, most: int) -> int:
        """The longest length in stock up to ``most``, or 0."""
        return max(0, (self.stock & ((1 << (most + 1)) - 1)).bit_length() - 1)

    def take(self, length: int) -> tuple[int, int, int]:
        pieces = self.by_length[length]
        doc, start = pieces.pop()
        if not pieces:
            self.stock ^= 1 << length
        return doc, start, length


def _fill(tails: _Tails, gap: int, most: int) -> list[tuple[int, int, int]]:
    """Pieces for ``gap`` tokens from stock no longer than ``most``; the last may be cut to fit."""
    chosen = []
    while gap and tails.stock:
        fits = tails.longest(min(gap, most))
        if fits:
            chosen.append(tails.take(fits))
            gap -= fits
            continue
        above = tails.stock >> (gap + 1)
        shortest = gap + 1 + (above & -above).bit_length() - 1
        doc, start, length = tails.take(shortest)
        chosen.append((doc, start, gap))
        tails.add(doc, start + gap, length - gap)
        gap = 0
    return chosen


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` that cover every token once."""
    window, tails = tiers[-1], _Tails()
    for doc, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            yield [(doc, start, window)]
        tails.add(doc, length - length % window, length % window)
    for k in reversed(range(len(tiers))):
        shorter = tiers[k - 1] if k else 0
        while (own := tails.longest(tiers[k])) > shorter:
            sequence = [tails.take(own)]
            yield sequence + _fill(tails, tiers[k] - own, shorter or tiers[k])


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    end_id: int = 0,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit integers;
    ``start`` counts the document's ids before it, ``doc_tokens`` all of them with
    the closing ``end_id``.  Null texts count as empty: one piece with the closing
    id.  ``<|endoftext|>`` inside a text is one token.  Each row is a document of its own, also where ids repeat or are null.
    ``step_id`` groups sequences of one length into steps of ``step_tokens``.
    """
    content = rank_file(ranks_path)

    def pack_block(ids: list, tokens: list[np.ndarray], first: int) -> tuple[pd.DataFrame, int]:
        rows, steps, number = [], {}, first
        for sequence in pack([len(x) for x in tokens], tiers):
            total = sum(length for _, _, length in sequence)
            tier = tiers[bisect_left(tiers, total)]
            step, room = steps.get(tier, (0, 0))
            if room < tier:
                step, room = number, step_tokens
            steps[tier] = step, room - tier
            offset = 0
            for doc, start, length in sequence:
                piece = tokens[doc][start : start + length].tobytes()
                rows.append((ids[doc], start, length, len(tokens[doc]), number, offset, total, step, piece))
                offset += length
            number += 1
        return pd.DataFrame(rows, columns=names), number

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, closing = library_encoding(content, end_of_text=True), np.array([end_id], "<u4")
        number = TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                found = encoding.encode_to_numpy(text, allowed_special="all")
                tokens.append(np.concatenate([found.astype("<u4"), closing]))
                ids.append(None if pd.isna(doc_id) else doc_id)
                size += len(tokens[-1])
                if size >= block_tokens:
                    rows, number = pack_block(ids, tokens, number)
                    yield rows
                    ids, tokens, size = [], [], 0
        if ids:
            yield pack_block(ids, tokens, number)[0]

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    chosen = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    schema = PIECES.format(id=chosen.schema["doc_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]
    return chosen.mapInPandas(run, schema)
