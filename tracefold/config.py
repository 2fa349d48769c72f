"""Settings shared by the transform and the analyses."""

from __future__ import annotations

from dataclasses import dataclass

# Block-start marker: "APD" followed by decimal digits of any script, nothing else.
MARKER_PATTERN = r"^APD\p{Nd}+\z"

# A sender address: the whole first field must look like an e-mail address (ASCII only).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Conversation identifiers shaped as 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
)

# Metadata keys, matched exactly (case, colon and spaces matter).
CONVERSATION_ID_KEY = "Conversation Identifier:"
PLATFORM_CALL_ID_KEY = "Platform Call ID:"
DATETIME_KEY = "Date and time:"

# Text of a message that the exporting platform reports as deleted.
DELETED_MARKER = "[Deleted Message]"

# Whole-field tokens that common CSV readers turn into a missing value.
NA_TOKENS = (
    "NA", "N/A", "n/a", "None", "null", "NULL", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


@dataclass(frozen=True)
class TransformConfig:
    """Parameters of the export transform.

    ``chunk_size`` is the width, in ``ord`` units, of the slices that records
    are numbered in.  Each slice is sorted by one task, and one row per slice
    travels through the prefix sum, so the default keeps slices large enough
    for a short offset table and small enough to sort comfortably.
    ``datetime_format`` is a Spark datetime pattern for exports whose dates are not
    in the usual ``M/D/YY h:mm:ss AM`` form.
    """

    deleted_marker: str = DELETED_MARKER
    marker_pattern: str = MARKER_PATTERN
    email_pattern: str = EMAIL_PATTERN
    uuid_pattern: str = UUID_PATTERN
    conversation_id_key: str = CONVERSATION_ID_KEY
    platform_call_id_key: str = PLATFORM_CALL_ID_KEY
    datetime_key: str = DATETIME_KEY
    datetime_format: str | None = None
    chunk_size: int = 1 << 18

    @property
    def metadata_keys(self) -> tuple[str, str, str]:
        return (self.conversation_id_key, self.platform_call_id_key, self.datetime_key)


DEFAULT_CONFIG = TransformConfig()
