"""Rank files of byte-level BPE vocabularies."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: Splits a text into pre-tokens, as the vocabulary's authors published it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

END_OF_TEXT = "<|endoftext|>"


def rank_file(path: str | None = None) -> bytes:
    """Contents of a rank file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    The driver reads it (about a megabyte) and hands it to the tasks, so executors
    need no copy of their own.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank; a token's id is its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def library_encoding(content: bytes, end_of_text: bool = False) -> tiktoken.Encoding:
    """The vocabulary as an encoding, once per Python worker.

    With ``end_of_text``, the marker ``<|endoftext|>`` is a token of its own, with the
    id after the last rank.
    """
    ranks = parse_ranks(content)
    special = {END_OF_TEXT: max(ranks.values()) + 1} if end_of_text else {}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
