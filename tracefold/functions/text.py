"""Predicates and measures on text columns.

All patterns are anchored with ``^`` and ``\\z`` so that the whole field must
match; nothing is trimmed first.  A null input gives ``False`` for every
predicate, never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracefold.config import EMAIL_PATTERN, MARKER_PATTERN, NA_TOKENS, UUID_PATTERN

BOM = "﻿"


def _full_match(col: Column, pattern: str) -> Column:
    return F.coalesce(col.rlike(pattern), F.lit(False))


def is_marker(col: Column, pattern: str = MARKER_PATTERN) -> Column:
    """True when the field is a block-start marker such as ``APD17``."""
    return _full_match(col, pattern)


def is_email(col: Column, pattern: str = EMAIL_PATTERN) -> Column:
    """True when the field as a whole is an e-mail-like sender address."""
    return _full_match(col, pattern)


def is_uuid(col: Column, pattern: str = UUID_PATTERN) -> Column:
    """True when the identifier is UUID-shaped; it is never repaired."""
    return _full_match(col, pattern)


def strip_leading_bom(col: Column) -> Column:
    """Drop one byte-order mark (U+FEFF) that opens the field."""
    return F.when(col.startswith(BOM), F.substring(col, 2, 1 << 30)).otherwise(col)


def text_length(col: Column) -> Column:
    """Number of Unicode code points, untrimmed, as a long."""
    return F.char_length(col).cast("long")


def is_na_token(col: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """True when the whole text is a token that CSV readers treat as missing."""
    return F.coalesce(col.isin(list(tokens)), F.lit(False))
