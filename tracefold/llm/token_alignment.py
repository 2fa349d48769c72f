"""Align the tokens of two tokenizers on the same texts, and count which go together.

Both tokenizers cover the same bytes, so two tokens are linked where their byte
ranges overlap, and a place where tokens of both end is a cut between groups.
Merging the two lists of token ends finds all of them: the token that ends first
makes way for its successor, and where both end together both do.

All texts of a block are merged in lockstep.  One NumPy vector holds the current
token of the first tokenizer for every text, another that of the second; each step
emits one link per text, and its cuts, and moves both vectors on.  Finished texts
leave the vectors.  A very long text enters as several lanes that start at cuts, so
that no single text keeps a block going for long.

How many documents hold a pair of ids linked is counted over the whole collection.
A block keeps its distinct pairs once, and its documents refer to them by number, so
only one row per block and distinct pair is shuffled, never one per link.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracefold.llm.tokenizer import library_encoding, rank_file
from tracefold.sources.storage import fresh_folder

#: Texts are aligned in blocks of about this many characters, which bounds a worker's memory.
BLOCK_CHARS = 2_000_000
#: Tokens after which a text continues in a lane of its own.
LANE_TOKENS = 500
#: Documents of a block, and on the block's first row its distinct pairs and the documents that hold each.
ALIGNED = (
    "doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "block long, codes binary, times binary, pairs array<long>, holders array<long>"
)


class TokenizerPair:
    """Encodes texts with both tokenizers, and knows the bytes of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        self.first = library_encoding(ranks)
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [self.first.decode_single_token_bytes(n) for n in range(self.first.n_vocab)]
        ids = range(self.second.get_piece_size())
        self.bytes_b = [
            bytes([int(piece[3:-1], 16)]) if self.second.is_byte(n) else piece.replace("▁", " ").encode()
            for n, piece in zip(ids, map(self.second.id_to_piece, ids))
        ]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        # Ids written out with the sign that follows them: "," inside a side, then "|" or ";" at its end.
        self.names = [f"{n}{sign}" for sign in ",|" for n in range(len(self.bytes_a))]
        self.names += [f"{n}{sign}" for sign in ",;" for n in range(len(self.bytes_b))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text; none where a tokenizer does not keep every byte."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        a, b = self.first.encode_ordinary(f" {text}"), self.second.encode(text)
        wanted = f" {text}".encode()
        for ids, content in ((a, self.bytes_a), (b, self.bytes_b)):
            if b"".join(map(content.__getitem__, ids)) != wanted:
                return none, none
        return np.array(a), np.array(b)


@lru_cache(maxsize=2)
def _tokenizers(ranks: bytes, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(ranks, pieces)


def _lanes(ends_a: np.ndarray, ends_b: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token of each lane in both lists: every text's start, and a cut after each ``LANE_TOKENS``."""
    at = np.arange(LANE_TOKENS, len(ends_a), LANE_TOKENS) - 1
    while True:
        apart = ends_b[np.searchsorted(ends_b, ends_a[at])] != ends_a[at]
        if not apart.any():
            break
        at = at + apart  # the end of a text is always shared
    first = np.unique(np.concatenate([text_starts, at + 1]))
    first = first[first < len(ends_a)]
    before = np.where(first > 0, ends_a[first - 1], 0)
    return first, np.searchsorted(ends_b, before, "right")


def merge_in_lockstep(
    ends_a: np.ndarray, ends_b: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``a, b, cut`` for every link between two lists of token ends over the same bytes.

    ``a`` and ``b`` are the tokens linked, and ``cut`` is true where both end together.
    ``text_starts`` holds the first token in ``ends_a`` of each text.
    """
    a, b = _lanes(ends_a, ends_b, text_starts)
    stop = np.append(a[1:], len(ends_a))
    links = [(a[:0], b[:0], np.zeros(0, bool))]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links.append((a, b, end_a == end_b))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(part) for part in zip(*links))


def align_block(pair: TokenizerPair, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """One row per text, the distinct pairs of ids linked in the block, and the texts that hold each."""
    encoded = [pair.encode(text) for text in texts]
    counts = np.array([[len(a), len(b)] for a, b in encoded])
    last = counts.cumsum(axis=0)
    ids_a, ids_b = (np.concatenate(side).astype(np.int64) for side in zip(*encoded))
    starts = last - counts
    a, b, cut = merge_in_lockstep(
        np.cumsum(pair.sizes_a[ids_a]), np.cumsum(pair.sizes_b[ids_b]), starts[counts[:, 0] > 0, 0]
    )
    owner = np.searchsorted(last[:, 0], a, "right")

    # Groups follow one another in text order: the first tokenizer's ids, then the second's.
    ends_a, ends_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    ends_a[a[cut]] = ends_b[b[cut]] = 1
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    through_a, through_b = np.flatnonzero(ends_a) + 1, np.append(0, np.flatnonzero(ends_b) + 1)
    written = np.zeros(len(ids_a) + len(ids_b), np.int64)
    size_a, size_b = len(pair.bytes_a), len(pair.bytes_b)
    written[np.arange(len(ids_a)) + through_b[group_a]] = ids_a + ends_a * size_a
    written[np.arange(len(ids_b)) + through_a[group_b]] = ids_b + ends_b * size_b + 2 * size_a
    names, written = pair.names.__getitem__, written.tolist()
    borders = [0, *last.sum(axis=1).tolist()]

    code, pairs = pd.factorize(ids_a[a] << 32 | ids_b[b])
    held, times = np.unique(owner * max(1, len(pairs)) + code, return_counts=True)
    owners, codes = np.divmod(held, max(1, len(pairs)))
    edges = np.searchsorted(owners, np.arange(len(texts) + 1)).tolist()
    slices = list(zip(edges, edges[1:]))
    numbers, times = codes.astype("<u4"), times.astype("<u4")
    rows = pd.DataFrame({
        "n_a": counts[:, 0],
        "n_b": counts[:, 1],
        "n_groups": np.bincount(owner[cut], minlength=len(texts)),
        "n_links": np.bincount(owner, minlength=len(texts)),
        "groups": ["".join(map(names, written[x:y]))[:-1] for x, y in zip(borders, borders[1:])],
        "codes": [numbers[x:y].tobytes() for x, y in slices],
        "times": [times[x:y].tobytes() for x, y in slices],
    })
    return rows, pairs, np.bincount(codes, minlength=len(pairs))


def align_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    pieces_path: str | None = None,
) -> DataFrame:
    """Each text's groups of aligned tokens, with what ``add_link_counts`` needs.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``: the first tokenizer's tokens of a
    group, a bar, the second's.  ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens,
    groups and links.  Texts are encoded behind a space and without special tokens.  Null
    and empty texts, and those that a tokenizer does not give back byte for byte, have no
    tokens: counts of 0 and empty ``groups``.  Each row is a document of its own, also where
    ids repeat or are null.

    The tokenizers are a rank file (by default ``byte_bpe_50k.tiktoken``) and a
    SentencePiece model (``piece_bpe_32k.model``), both in ``$TOKENIZER_DIR``.
    """
    ranks = rank_file(ranks_path)
    pieces = rank_file(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers, block = _tokenizers(ranks, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            cuts = batch["text"].str.len().cumsum() // BLOCK_CHARS
            for _, part in batch.groupby(cuts):
                rows, pairs, holders = align_block(tokenizers, part["text"].tolist())
                rows["doc_id"], rows["block"] = part["doc_id"].to_numpy(), block
                empty = [None] * (len(rows) - 1)
                rows["pairs"] = pd.Series([pairs, *empty], dtype=object)
                rows["holders"] = pd.Series([holders, *empty], dtype=object)
                yield rows[names]
                block += 1

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    chosen = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    schema = ALIGNED.format(id=chosen.schema["doc_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]
    return chosen.mapInPandas(run, schema)


def add_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of ``align_documents``.

    The count of a pair of ids is how many documents hold it linked.  ``count_sum`` adds
    the counts of a document's links; ``n_best`` counts its links whose count is the highest
    that their first id has with any second id, ties included.  The rows are stored once, so
    drop columns that are not needed before.
    """
    spark, folder = aligned.sparkSession, fresh_folder(aligned.sparkSession, "aligned")
    aligned.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    held = stored.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "holders")))
    held = held.select("block", F.col("pos").alias("code"), F.col("col.pairs").alias("pair"), "col.holders")
    totals = held.groupBy("pair").agg(F.sum("holders").alias("count"))
    # An id has at most as many partners as the other vocabulary has tokens.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = totals.select("pair", "count", (F.col("count") == highest).alias("best"))
    counts_folder = fresh_folder(spark, "pair-counts")
    totals.write.parquet(counts_folder)  # stored, so that Spark can split a pair that every block holds
    counts = held.join(spark.read.parquet(counts_folder), "pair").select(F.col("block").alias("_of"), "code", "count", "best")

    kept = [c for c in aligned.columns if c not in ("block", "codes", "times", "pairs", "holders")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)

    def summed(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("code")
        count, best = known["count"].to_numpy(), known["best"].to_numpy()
        sums = []
        for codes, times in zip(rows["codes"], rows["times"], strict=True):
            at, times = np.frombuffer(codes, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int(times @ best[at]), int(times @ count[at])) if len(at) else (0, 0))
        return rows[kept].assign(n_best=[x for x, _ in sums], count_sum=[x for _, x in sums])

    documents = stored.drop("pairs", "holders").groupBy("block")
    return documents.cogroup(counts.groupBy("_of")).applyInPandas(summed, f"{schema}, n_best long, count_sum long")
