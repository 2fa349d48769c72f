"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A pre-token is a linked list of tokens, at first its bytes.  Each neighbouring
pair that can merge waits in the bucket of its merge rank, by its position.  A
two-level bitmap marks the buckets in use, so the lowest rank is two
find-first-set steps away however long the pre-token is.  An entry whose pair
has changed since it was queued is stale and skipped.  A pre-token of n bytes
takes about n log n steps, where a scan for the lowest rank would take n squared.

``merge_all`` keeps many pre-tokens in one list with borders between them and
empties a whole bucket at a time.  In a single pre-token a merge can open a pair
of lower rank than its own, which must then go first; such rare pre-tokens are
merged again by ``merge``, one pair at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.tokenizer import SPLIT_PATTERN, parse_ranks, rank_file

#: Encoded pre-tokens that a Python worker remembers, and the longest it remembers.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 64
#: Texts are encoded in runs of about this many characters, which bounds a worker's memory.
RUN_CHARS = 6_000_000
#: In the list of tokens: the end of a pre-token, and a token that has been merged away.
BORDER, GONE = 2**31 - 1, -1


class Encoder:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, content: bytes) -> None:
        self.ranks = parse_ranks(content)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = [self.ranks[bytes([b])] for b in range(256)]
        self.split = regex.compile(SPLIT_PATTERN).findall
        #: Merge rank of two neighbouring token ids, as ``left << 32 | right``.
        self.pairs = {
            self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]]: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        }
        keys = np.array([*self.pairs, np.iinfo(np.int64).max])
        order = np.argsort(keys)
        self.pair_keys, self.pair_values = keys[order], np.array([*self.pairs.values(), -1])[order]
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        pair_rank = self.pairs.get
        ids = [self.byte_ids[b] for b in piece]
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [-1] * size  # rank at which the pair starting here is queued
        buckets: dict[int, list[int]] = {}
        groups: dict[int, int] = {}  # bit k of groups[g]: bucket 256 g + k is in use
        top = 0  # bit g: groups[g] is not 0

        for at in range(size - 1):
            rank = pair_rank(ids[at] << 32 | ids[at + 1])
            if rank is not None:
                waiting[at] = rank
                if rank in buckets:
                    buckets[rank].append(at)  # rising positions, so the list is a heap
                else:
                    buckets[rank] = [at]
                    groups[rank >> 8] = groups.get(rank >> 8, 0) | 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
        while top:
            group = (top & -top).bit_length() - 1
            used = groups[group]
            rank = group << 8 | (used & -used).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                groups[group] = used = used & (used - 1)
                if not used:
                    top &= top - 1
            if waiting[at] != rank:
                continue
            # A token's id is its rank.  Its right half leaves the list.
            gone = after[at]
            ids[at], waiting[at], waiting[gone], ids[gone] = rank, -1, -1, -1
            right = after[at] = after[gone]
            if right < size:
                before[right] = at
            left = before[at]
            for start, end in ((left, at), (at, right)):
                if start < 0 or end >= size:
                    continue
                new = pair_rank(ids[start] << 32 | ids[end])
                if new is None:
                    waiting[start] = -1
                elif new != waiting[start]:
                    waiting[start] = new
                    if new in buckets:
                        heappush(buckets[new], start)
                    else:
                        buckets[new] = [start]
                        groups[new >> 8] = groups.get(new >> 8, 0) | 1 << (new & 255)
                        top |= 1 << (new >> 8)
        return [token for token in ids if token >= 0]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.searchsorted(self.pair_keys, wanted)
        return np.where(self.pair_keys[at] == wanted, self.pair_values[at], -1)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of many pre-tokens, each as little-endian unsigned 32-bit integers."""
        raw = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        borders = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
        ids = np.array(self.byte_ids)[raw]
        ids[borders] = BORDER
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        waiting = np.full(len(ids), -1)
        waiting[:-1] = self._pair_ranks(ids[:-1], ids[1:])
        # The first buckets are slices of one sorted array; later entries come in lists.
        order = np.argsort(waiting, kind="stable")
        ranks, starts = np.unique(waiting[order], return_index=True)
        slices = dict(zip(ranks.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))
        slices.pop(-1, None)
        later: dict[int, list[int]] = {}
        groups: dict[int, int] = {}
        top = 0
        for rank in slices:
            groups[rank >> 8] = groups.get(rank >> 8, 0) | 1 << (rank & 255)
            top |= 1 << (rank >> 8)
        again = []
        while top:
            group = (top & -top).bit_length() - 1
            used = groups[group]
            rank = group << 8 | (used & -used).bit_length() - 1
            groups[group] = used & (used - 1)
            if not groups[group]:
                top &= top - 1
            at = order[slice(*slices.pop(rank, (0, 0)))]
            if rank in later:
                at = np.unique(np.concatenate([at, later.pop(rank)]))
            at = at[waiting[at] == rank]
            if not len(at):
                continue
            gone = after[at]
            overlaps = np.concatenate([[False], at[1:] == gone[:-1]])
            if overlaps.any():  # in a run of overlapping pairs every second one merges
                place = np.arange(len(at))
                run = place - np.maximum.accumulate(np.where(overlaps, 0, place))
                at, gone = at[run % 2 == 0], gone[run % 2 == 0]
            right = after[gone]
            ids[at], ids[gone], waiting[gone] = rank, GONE, -1
            after[at], before[right] = right, at
            start = np.concatenate([before[at], at])
            new = self._pair_ranks(ids[start], ids[np.concatenate([at, right])])
            waiting[start] = new
            found = new >= 0
            new, start = new[found], start[found]
            again.append(start[new < rank])
            for lower, position in zip(new.tolist(), start.tolist()):
                if lower in later:
                    later[lower].append(position)
                else:
                    later[lower] = [position]
                    groups[lower >> 8] = groups.get(lower >> 8, 0) | 1 << (lower & 255)
                    top |= 1 << (lower >> 8)
        ids = ids[ids != GONE]
        ends = np.flatnonzero(ids == BORDER).tolist()
        merged = ids.astype("<u4").tobytes()
        result = [merged[4 * a + 4 : 4 * b] for a, b in zip([-1, *ends], ends)]
        if again:
            for k in np.unique(np.searchsorted(borders, np.concatenate(again))).tolist():
                result[k] = np.array(self.merge(pieces[k]), "<u4").tobytes()
        return result

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        words = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({word for text in words for word in text if word not in known})
        if new:
            known.update(zip(new, self.merge_all([word.encode() for word in new])))
        encoded = [b"".join(map(known.__getitem__, text)) for text in words]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        """Bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder(content)


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None
) -> DataFrame:
    """``doc_id, token_ids, decoded``: each whole text's ids, and the bytes they decode to.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  A null text counts
    as empty and has no ids.
    """
    content = rank_file(ranks_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(content)
        for batch in batches:
            runs = batch["text"].str.len().cumsum() // RUN_CHARS
            for _, run in batch.groupby(runs):
                ids = bpe.encode_all(run["text"].tolist())
                yield run[["doc_id"]].assign(token_ids=ids, decoded=[bpe.decode(x) for x in ids])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    chosen = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInPandas(run, f"doc_id {kind}, token_ids binary, decoded binary")
