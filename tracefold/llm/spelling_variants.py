"""Group spelling variants: each word with the commoner word one edit away.

Comparing all words with all others is avoided by hashing letters to a few symbols.
Words that differ by one edit have reduced forms that differ by one edit at most, so
every word lists the whole one-edit neighbourhood of its reduced form and meets the
words whose reduced form is in it.  With so few symbols a neighbourhood is small,
where one over the real alphabet would hold thousands of strings.  Whether two words
that meet are near is decided on the words themselves.

Most strings of a neighbourhood are the reduced form of no word.  A bitmap of fixed
size, with a bit for each reduced word, sorts them out before anything is shuffled.

A word's form is the commonest near word that is at least ``RATIO`` times as common.
Frequencies grow along forms, so following them ends at a root.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.shingles import mix
from tracefold.sources.storage import checkpoint_root

#: Runs of Latin letters.
WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT, RATIO = 5, 3, 2
SYMBOLS = 16
#: From the commonest letter to the rarest, so that common letters get different symbols.
_BY_FREQUENCY = "etaoinshrdlucmfgypwbvkjxqz"
#: Bits of the map of reduced words: 16 MB.  More words than that only cost extra shuffling.
MAP_BITS = 27
_BLOCK_BITS = 15  # bits in one bitmap of Spark's bitmap functions, as a power of two
_BASE = 0x9E3779B97F4A7C15


def word_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of Latin letters, with A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(WORD), F.lit(0))
    words = docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("_run"))
    return words.select("doc_id", F.translate("_run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def _reduced_by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``places, symbols`` for the words of each length; the symbols (from 1) have one row per word."""
    letters = np.arange(128) % SYMBOLS
    letters[list(map(ord, _BY_FREQUENCY))] = np.arange(26) % SYMBOLS
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        codes = np.frombuffer("".join(words.iloc[places]).encode("utf-32-le"), "<u4")
        symbols = np.where(codes < 128, letters[codes & 127], codes % SYMBOLS)
        yield places, symbols.reshape(len(places), length).astype(np.uint64) + np.uint64(1)


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, _BASE, np.uint64)))


def reduced_hashes(words: pd.Series) -> np.ndarray:
    """Hash of each word's reduced form: its symbols as the digits of a number."""
    hashes = np.zeros(len(words), np.uint64)
    for places, symbols in _reduced_by_length(words):
        hashes[places] = (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1)
    return hashes


def neighbourhoods(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``places, hashes``: one row per word with its reduced form and all strings one edit away."""
    one_less = np.uint64(pow(_BASE, -1, 1 << 64))
    for places, symbols in _reduced_by_length(words):
        length = symbols.shape[1]
        powers = _powers(length)
        digits = np.cumsum(symbols * powers[:-1], axis=1)
        before = np.concatenate([np.zeros((len(places), 1), np.uint64), digits], axis=1)
        rest = before[:, -1:] - before  # from each place to the end
        deleted = before[:, :-1] + rest[:, 1:] * one_less
        new = [np.uint64(symbol) * powers for symbol in range(1, SYMBOLS + 1)]
        replaced = [before[:, :-1] + x[:-1] + rest[:, 1:] for x in new]
        inserted = [before + x + rest * np.uint64(_BASE) for x in new]
        yield places, np.concatenate([before[:, -1:], deleted, *replaced, *inserted], axis=1)


def _map_of(words: DataFrame) -> np.ndarray:
    """Bytes of the map that has a bit for each reduced word; at most ``2 ** MAP_BITS`` bits."""
    place = F.shiftrightunsigned("_key", 64 - MAP_BITS)
    block, bit = F.shiftright(place, _BLOCK_BITS).alias("_block"), F.pmod(place, F.lit(1 << _BLOCK_BITS)).alias("_bit")
    blocks = words.select(block, bit).groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits")).collect()
    found = np.zeros((1 << (MAP_BITS - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    for row in blocks:
        found[row["_block"]] = np.frombuffer(row["_bits"], np.uint8)
    return found.ravel()


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every ordered pair of ``words(word, n)`` that is one edit apart."""
    checkpoint_root(words.sparkSession)

    @F.pandas_udf("long")
    def key(words: pd.Series) -> pd.Series:
        return pd.Series(mix(reduced_hashes(words)).view(np.int64))

    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), key("word").alias("_key")).checkpoint()
    taken = _map_of(known)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for places, hashes in neighbourhoods(batch["word"]):
                keys = mix(hashes)
                bit = keys >> np.uint64(64 - MAP_BITS)
                row, column = np.nonzero(taken[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                met = pd.DataFrame({"_place": places[row], "_key": keys[row, column].view(np.int64)}).drop_duplicates()
                yield batch.iloc[met["_place"]].assign(_key=met["_key"].to_numpy())

    wanted = words.mapInPandas(meet, "word string, n long, _key long")
    return wanted.join(known, "_key").where(F.levenshtein("word", "near", 1) == 1).drop("_key")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``forms(word, form)`` from each word ends."""
    checkpoint_root(forms.sparkSession)
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:  # each step doubles the way behind a word
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = ahead.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next")
        joined = joined.checkpoint()
        ahead = joined.drop("_next")
        if joined.where("_next IS NOT NULL").isEmpty():
            return ahead


def spelling_variants(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = RATIO
) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word common and long enough.

    ``occurrences`` has one row per occurrence in its column ``word``; nulls are left
    out.  Near words differ by exactly one inserted, deleted or replaced character.  Of
    equally common near words the smallest in code-point order is the form.  Without a
    form, ``form`` and ``form_n`` are null and the word is its own root.
    """
    checkpoint_root(occurrences.sparkSession)
    long = occurrences.where(F.length("word") >= min_length)
    words = long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    common = -F.col("_best.rank") >= ratio * F.col("n")
    near = near.select(
        "word", "n_near", F.when(common, F.col("_best.form")).alias("form"), F.when(common, -F.col("_best.rank")).alias("form_n")
    ).checkpoint()
    found = words.join(near, "word", "left").join(roots(near.where("form IS NOT NULL")), "word", "left")
    return found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n",
        F.coalesce("root", "word").alias("root"),
    )
