"""Hashes of words and word shingles, computed for many texts at once."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

WORDS = 5  # words in a shingle
#: Texts are hashed in runs of about this many characters.
RUN_LENGTH = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(256, 0x100000001B3, np.uint64))
_WEIGHTS = np.cumprod(np.full(WORDS, 0xD6E8FEB86659FD93, np.uint64))
#: What a character is to words: outside them, part of one, or a word of its own.
OUTSIDE, PART, ALONE = 0, 1, 2
#: Scripts written without spaces, by their first and last character: each character counts as a word.
_UNSPACED = [
    (0x0E00, 0x0EFF),  # Thai, Lao
    (0x1000, 0x109F),  # Burmese
    (0x1780, 0x17FF),  # Khmer
    (0x3040, 0x30FF),  # Japanese syllables
    (0x3400, 0x9FFF),  # Chinese characters
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
]


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Lower case and kind of every character, by code point."""
    lower, kind = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, np.uint8)
    for code in range(_UNSPACED[-1][1] + 1):
        char = chr(code)
        if char.isalnum() or unicodedata.category(char)[0] == "M":
            kind[code] = PART
            if len(char.lower()) == 1:
                lower[code] = ord(char.lower())
    for first, last in _UNSPACED:
        kind[first : last + 1] *= ALONE
    return lower, kind


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX
    return hashes ^ (hashes >> np.uint64(32))


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``characters, text ends, word starts, word hashes`` of texts laid end to end.

    The lower-cased characters start with a zero and have one after each text; text ends
    and word starts are positions among them.
    """
    joined = "\0" + "\0".join(texts) + "\0"
    lower, kinds = _characters()
    if joined.isascii():
        chars = np.frombuffer(joined.lower().encode("ascii"), np.uint8)
    else:
        chars = lower[np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")]
    text_ends = np.cumsum([len(x) + 1 for x in texts])
    kind = kinds[chars]
    inside = kind != OUTSIDE
    joint = (kind[1:] == PART) & (kind[:-1] == PART)  # both characters belong to one word
    starts = np.flatnonzero(inside[1:] & ~joint) + 1
    if not len(starts):
        return chars, text_ends, starts, np.zeros(0, np.uint64)
    lengths = np.flatnonzero(inside[:-1] & ~joint) + 1 - starts
    values = chars[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(values)) - np.repeat(first, lengths)
    values = values * _POWERS[place & 255] + (place >> 8).astype(np.uint64)
    return chars, text_ends, starts, mix(np.add.reduceat(values, first))


def _shingles_of_run(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    _, text_ends, starts, words = words_of(texts)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    counts = np.bincount(np.searchsorted(text_ends, starts), minlength=len(texts))
    last = np.cumsum(counts)
    wanted = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    begin = np.repeat(last - counts, wanted) + np.arange(wanted.sum()) - np.repeat(np.cumsum(wanted) - wanted, wanted)
    stop = np.repeat(last, wanted)
    hashes = np.zeros(len(begin), np.uint64)
    for k in range(WORDS):  # a text of fewer words is one shingle of all its words
        at = begin + k
        hashes += np.where(at < stop, words[np.minimum(at, len(words) - 1)] * _WEIGHTS[k], np.uint64(0))
    return mix(hashes), wanted


def shingle_hashes(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first text, hashes, hashes per text`` for run after run of ``texts``.

    Words are runs of letters and digits of the lower-cased text; in scripts without
    spaces each character is one.  Shingles repeat as in the
    text; a text of one to four words has one shingle, a text without words none.
    """
    run, size, first = [], 0, 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= RUN_LENGTH:
            yield first, *_shingles_of_run(run)
            first += len(run)
            run, size = [], 0
    if run:
        yield first, *_shingles_of_run(run)
