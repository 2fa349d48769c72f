"""Token counts of whole texts, where most words need no merging.

Made for vocabularies with word ends: a text is normalised, cut into pre-tokens,
and each pre-token is merged on its own.  Most pre-tokens are words that the
vocabulary holds whole.  Which of its strings really encode as one token is
proved before the job, by encoding each of them alone; the others are left out.
Pre-tokens among the proved ones count 1 by a lookup, and only the rest is
merged.  A Python worker remembers the counts of the runs of characters it has met.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

WORD_END = "</w>"
#: Byte-level vocabularies write visible Latin-1 characters as they are, and the other bytes as letters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = dict(zip((byte for byte in range(256) if byte not in _VISIBLE), range(256, 512)))
#: Up to here every code point is a character in all versions of Unicode.
LAST_LATIN = "\u024f"
#: Runs of characters that a Python worker remembers, and the longest it remembers.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 64
#: Texts are cut into slices of about this many characters, which end at white space.
SLICE_CHARS = 1_000_000


class _UnknownCharacter(Exception):
    """A character that Python's Unicode tables lack, so the library must read the text."""


def whole_words(content: str) -> list[str]:
    """Strings of the vocabulary that encode alone as exactly one token."""
    library = Tokenizer.from_str(content)
    text_of = decoders.ByteLevel().decode
    ends = [(text_of([token.removesuffix(WORD_END)]), n) for token, n in library.get_vocab().items() if token.endswith(WORD_END)]
    encoded = library.encode_batch([word for word, _ in ends], add_special_tokens=False)
    return [word for (word, n), found in zip(ends, encoded, strict=True) if found.ids == [n]]


class _Counts(dict):
    """Tokens of each run of characters between white space, worked out when first asked for."""

    def __init__(self, content: str, words: frozenset[str]) -> None:
        super().__init__()
        self.library, self.words = Tokenizer.from_str(content), words
        pattern = json.loads(content)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern).findall

    def merged(self, piece: str) -> int:
        """Tokens of one pre-token that no proved word covers."""
        if max(piece) > LAST_LATIN and "Cn" in map(unicodedata.category, piece):
            raise _UnknownCharacter
        return len(self.library.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LETTERS)))

    def __missing__(self, run: str) -> int:
        pieces = self.pieces(run)
        rest = [piece for piece in pieces if piece not in self.words]
        count = len(pieces) - len(rest) + sum(map(self.merged, rest))
        if len(run) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[run] = count
        return count


class TokenCounter:
    """Counts the tokens of texts as the vocabulary file ``content`` encodes them."""

    def __init__(self, content: str, words: frozenset[str]) -> None:
        self.counts = _Counts(content, words)
        special = "|".join(regex.escape(token["content"]) for token in json.loads(content)["added_tokens"])
        self.special = regex.compile(special or r"(?!)")
        self.slices = regex.compile(rf"(?s).{{1,{SLICE_CHARS}}}\S*").findall
        #: Characters that Python splits at, but the vocabulary does not.
        self.separators = regex.compile("[\x1c-\x1f]")

    def count(self, text: str) -> int:
        """Tokens of one text; special tokens inside it count as one each."""
        total = 0
        for part in self.slices(text) if len(text) > SLICE_CHARS else [text]:
            between = self.special.split(part)
            total += len(between) - 1
            for ordinary in between:
                # The vocabulary lower-cases letter by letter, so a final sigma has no form of its own.
                normal = unicodedata.normalize("NFC", ordinary).replace("Σ", "σ").lower()
                runs = [normal] if self.separators.search(normal) else normal.split()
                try:
                    total += sum(map(self.counts.__getitem__, runs))
                except _UnknownCharacter:
                    total += len(self.counts.library.encode(ordinary, add_special_tokens=False).ids)
        return total


@lru_cache(maxsize=2)
def _counter(content: str, words: frozenset[str]) -> TokenCounter:
    return TokenCounter(content, words)


def token_count(text: Column, vocabulary: str | None = None) -> Column:
    """Number of tokens of a text column, 0 for null and empty texts.

    ``vocabulary`` is the path of a vocabulary file with word ends that lower-cases
    its texts, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.  The driver reads
    it and hands it to the tasks.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    words = frozenset(whole_words(content))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(content, words)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return count(F.coalesce(text.cast("string"), F.lit("")))


def count_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048, vocabulary: str | None = None
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Null texts count as empty: no bytes and no tokens.  Each row is counted by itself,
    also where ids repeat or are null.  ``over_limit`` marks texts with more than
    ``limit`` tokens.
    """
    text = F.col(text_col)
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text.cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text, vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
