"""Event-id expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX32 = r"[0-9a-fA-F]{32}"
_HEX_GROUPED = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_HEX = f"(?:{_HEX32}|{_HEX_GROUPED})"
# Accepted UUID spellings: 32 hex digits, plain or grouped 8-4-4-4-12, bare,
# wrapped in braces, or after a urn:uuid: prefix (prefix in any case).
UUID_FORMS = rf"^(?:{_HEX}|\{{{_HEX}\}}|(?i:urn:uuid:){_HEX})\z"
# The hex digits of any accepted spelling, as group 1.
_UUID_DIGITS = rf"^(?:\{{|(?i:urn:uuid:))?({_HEX})\}}?\z"


def is_uuid(text: Column) -> Column:
    """True when the text is one of the accepted UUID spellings (no trimming)."""
    return F.coalesce(text.rlike(UUID_FORMS), F.lit(False))


def canonical_uuid(text: Column) -> Column:
    """Lower-case hyphenated 36-character form of a UUID spelling, or NULL."""
    hex32 = F.lower(F.regexp_replace(F.regexp_extract(text, _UUID_DIGITS, 1), "-", ""))
    return F.when(
        text.rlike(UUID_FORMS),
        F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4), F.substring(hex32, 13, 4),
                    F.substring(hex32, 17, 4), F.substring(hex32, 21, 12)),
    )
