"""Column expressions of the event feed (Column in, Column out)."""

from headwire.functions.ids import canonical_uuid, is_uuid
from headwire.functions.payload import (as_written, encode_event, event_from_members, is_object, json_type,
                                        lenient_members, member, member_types, repeats_member, typed_members,
                                        variant_text)
from headwire.functions.text import is_blank, leading_ticker, story_text, tokenize
from headwire.functions.times import (epoch_instant, iso_instant, parse_event_time, utc_date, utc_hour,
                                      utc_hour_start, utc_iso_text)

__all__ = [
    "canonical_uuid", "is_uuid", "encode_event", "event_from_members", "is_object", "json_type",
    "lenient_members", "member", "member_types", "as_written", "repeats_member", "typed_members", "variant_text", "is_blank", "leading_ticker", "story_text", "tokenize", "epoch_instant",
    "iso_instant", "parse_event_time", "utc_date", "utc_hour", "utc_hour_start", "utc_iso_text",
]
