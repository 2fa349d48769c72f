"""Remove passages that an earlier document already has.

A text is cut into units: its paragraphs, and long paragraphs into stretches of some nine
words.  Where a paragraph is cut depends only on the words around the place, so a passage
gets the same units wherever it stands and however its lines are wrapped, also when it
starts and ends inside sentences or has none.  Units are normalised to their lower-cased words and hashed.  Over the whole
collection the earliest occurrence of each unit stays, ranked by document id and place.

Every later one is compared word by word with the surroundings of the earliest.  What
is equal around it is removed if it has at least ``MIN_WORDS`` words, so common short
phrases stay.  The surroundings reach ``REACH`` words to both sides of a
unit; neighbouring units carry the comparison on through passages of any length.
One byte stands for each of these words, so about one end of a passage in 256 lies a
word too far.

Null texts count as empty, and documents without an id keep their text.  Rows that
share an id count as one document: each unit of theirs is kept at its first place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.shingles import RUN_LENGTH, mix, words_of
from tracefold.sources.storage import checkpoint_root

MIN_WORDS = 20
SHORT_WORDS = 3
#: Words compared on each side of a unit.
REACH = 16
#: A paragraph is cut before a word whose hash is the least among this many on each side.
CUT_WINDOW = 4
RESULT = "doc_id long, text string, removed_words long, kept array<struct<start:int,end:int>>"


class Units(NamedTuple):
    """Units of a run of texts; arrays have one entry per unit unless said otherwise."""

    first: int  # number of the first text of the run
    owner: np.ndarray  # text of the unit, counted from the first
    digest: np.ndarray
    begin: np.ndarray  # its first word
    end: np.ndarray  # the word after its last
    starts: np.ndarray  # per word: its first character in its text
    prints: np.ndarray  # per word: one byte of its hash, with REACH zeros around each text

    def around(self, chosen: np.ndarray) -> np.ndarray:
        """Prints of the REACH words before and after each chosen unit; 0 beyond the text."""
        windows = np.lib.stride_tricks.sliding_window_view(self.prints, REACH)
        shift = REACH * self.owner[chosen]
        return np.hstack([windows[self.begin[chosen] + shift], windows[self.end[chosen] + shift + REACH]])


def _cuts(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words before which a paragraph is cut."""
    follower = np.zeros_like(words)
    follower[:-1] = np.where(owner[1:] == owner[:-1], words[1:], np.uint64(0))
    rank, least = mix(words + follower * np.uint64(3)), np.ones(len(words), bool)
    for away in range(1, CUT_WINDOW + 1):
        other = owner[away:] != owner[:-away]
        least[away:] &= other | (rank[away:] < rank[:-away])
        least[:-away] &= other | (rank[:-away] <= rank[away:])
    return least


def units_of(texts: list[str]) -> Iterator[Units]:
    """Units of all texts, run after run."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and size < RUN_LENGTH:
            size += len(texts[last])
            last += 1
        chars, text_ends, starts, words = words_of(texts[first:last])
        owner = np.searchsorted(text_ends, starts)
        lines = np.cumsum(chars == ord("\n"))[starts]
        new = _cuts(words, owner)
        new[:1] = True
        new[1:] |= (lines[1:] > lines[:-1] + 1) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(words)) if len(begin) else begin
        place = np.arange(len(words)) - np.repeat(begin, end - begin)
        ordered = mix(words + place.astype(np.uint64))
        digest = mix(np.add.reduceat(ordered, begin)) if len(begin) else ordered
        prints = np.zeros(len(words) + REACH * (last - first + 1), np.uint8)
        prints[np.arange(len(words)) + REACH * (owner + 1)] = words % np.uint64(255) + np.uint64(1)
        text_starts = np.concatenate([[1], text_ends[:-1] + 1])
        yield Units(first, owner[begin], digest, begin, end, starts - text_starts[owner], prints)
        first = last


def without_repeats(
    text: str, places: np.ndarray, digests: np.ndarray, around: list[bytes], min_words: int
) -> tuple[str, int, list[dict]]:
    """Text without its repeated stretches, words removed, and the kept spans' offsets.

    ``places`` numbers the units that an earlier place has too, ``around`` holds the
    prints of the words around them there.
    """
    units = next(units_of([text]))
    theirs = np.frombuffer(b"".join(around), np.uint8).reshape(-1, 2 * REACH)
    own = places < len(units.digest)  # a row that shares its id may have other units
    own[own] = units.digest[places[own]].view(np.int64) == digests[own]
    places, theirs = places[own], theirs[own]
    ours = units.around(places)
    same = (ours == theirs) & (ours != 0)
    before = np.cumprod(same[:, REACH - 1 :: -1], axis=1).sum(axis=1)
    begin = units.begin[places] - before
    end = units.end[places] + np.cumprod(same[:, REACH:], axis=1).sum(axis=1)
    long = end - begin >= min_words
    change = np.zeros(len(units.starts) + 1, np.int64)
    np.add.at(change, begin[long], 1)
    np.add.at(change, end[long], -1)
    gone = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)))
    bounds = np.append(units.starts, len(text))[edges].tolist()
    kept = zip([0, *bounds[1::2]], [*bounds[::2], len(text)], strict=True)
    spans = [{"start": a, "end": b} for a, b in kept if b > a]
    return "".join(text[span["start"] : span["end"]] for span in spans), int(gone.sum()), spans


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``doc_id, text, removed_words, kept`` for every row of ``docs``.

    ``kept`` lists the parts that stay, by their first and end character in the original.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))

    def split(batches: Iterator[pd.DataFrame], surroundings: bool = False) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for units in units_of(batch["text"].tolist()):
                chosen = np.flatnonzero(units.end - units.begin >= SHORT_WORDS)
                owner = units.owner[chosen]
                found = {
                    "digest": units.digest[chosen].view(np.int64),
                    "doc_id": ids[units.first + owner],
                    "place": (chosen - np.searchsorted(units.owner, owner)).astype(np.int32),
                }
                if surroundings:
                    found["around"] = [row.tobytes() for row in units.around(chosen)]
                yield pd.DataFrame(found)

    def split_with_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return split(batches, surroundings=True)

    named, columns = texts.where("doc_id IS NOT NULL"), "digest long, doc_id long, place int"
    at = F.struct("doc_id", "place")
    units = named.mapInPandas(split_with_surroundings, f"{columns}, around binary")
    earliest = units.groupBy("digest").agg(
        F.min(F.struct("doc_id", "place", "around")).alias("_first"), F.count(F.lit(1)).alias("_times")
    )
    earliest = earliest.where("_times > 1").select(
        "digest", F.struct("_first.doc_id", "_first.place").alias("_at"), "_first.around"
    )
    earliest = earliest.checkpoint()  # stored, so that Spark can split a frequent unit
    repeats = named.mapInPandas(split, columns).join(earliest, "digest").where(at > F.col("_at"))
    found = repeats.groupBy("doc_id").agg(F.collect_set(F.struct("place", "digest", "around")).alias("_found"))
    found = found.select("doc_id", *[F.col(f"_found.{x}").alias(x) for x in ("place", "digest", "around")])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (text, 0, [{"start": 0, "end": len(text)}] if text else [])
                if places is None or not text
                else without_repeats(text, places, digests, around, min_words)
                for text, places, digests, around in zip(
                    batch["text"], batch["place"], batch["digest"], batch["around"], strict=True
                )
            ]
            cleaned = pd.DataFrame(rows, columns=["text", "removed_words", "kept"], index=batch.index)
            yield pd.concat([batch[["doc_id"]], cleaned], axis=1)

    return texts.join(found, "doc_id", "left").mapInPandas(cut, RESULT)
