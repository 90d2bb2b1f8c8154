"""Headline text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty, or only characters with the Unicode White_Space property plus the
# separators U+001C..U+001F (which Python's str.isspace also treats as space).
_WHITE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_BLANK = rf"\A{_WHITE}*\z"


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space; NULL for NULL."""
    return text.rlike(_BLANK)


def tokenize(text: Column) -> Column:
    """Lower-case with full Unicode case mapping, then split at every U+0020.

    Repeated, leading and trailing spaces give empty tokens, which are kept;
    punctuation and other white space stay inside tokens.  NULL gives NULL.
    """
    return F.split(F.lower(text), " ", -1)


def story_text(headline: Column) -> Column:
    """The headline in lower case, white space reduced to single spaces and trimmed, to match across outlets."""
    return F.trim(F.regexp_replace(F.lower(headline), f"{_WHITE}+", " "))


# A headline's leading ticker: optional leading U+0020 spaces, an optional
# wire prefix ("WATCH:", "BREAKING:", "Exclusive:" with following spaces, or
# "UPDATE 2-", in any case), then 1 to 6 capital ASCII letters ending at a
# space, colon or the end.
_TICKER = r"^ *(?:(?i:watch|breaking|exclusive): *|(?i:update) [0-9]+-)?([A-Z]{1,6})(?:[ :]|$)"


def leading_ticker(headline: Column) -> Column:
    """The ticker a headline opens with, or NULL when it opens with anything else."""
    t = F.regexp_extract(headline, _TICKER, 1)
    return F.when(t != "", t)
