"""Text rules of the word metrics and of staging.

Two text forms exist.  Staging keeps post text as a JSON string literal (quotes and
escapes included), lower-cased, with commas and full stops deleted: the raw-token
metrics split that form on single spaces.  The meaningful-word metrics decode the
text instead and take maximal runs of Unicode letters, marks and digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A hashtag: '#' followed by a word; group 1 is the tag without '#'.
HASHTAG_PATTERN = r"#([\p{L}\p{M}\p{N}]+)"


def strip_whitespace(text: Column) -> Column:
    """Remove surrounding white space of any kind (Unicode), not only spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def normalize_handle(handle: Column) -> Column:
    """A handle as compared between accounts: surrounding white space removed, lower-cased."""
    return F.lower(strip_whitespace(handle))


def strip_commas_and_stops(text: Column) -> Column:
    """Delete every ',' and '.' without leaving a space, so ``a,b`` becomes ``ab``."""
    return F.translate(text, ",.", "")


def normalize_staged_text(text: Column) -> Column:
    """Lower-case (Unicode default case mapping) and delete commas and full stops."""
    return strip_commas_and_stops(F.lower(text))


def words(text: Column) -> Column:
    """Array of the words of a decoded, lower-cased text."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def hashtags(text: Column) -> Column:
    """Array of the distinct lower-cased hashtags of a decoded text, without '#'."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(HASHTAG_PATTERN), F.lit(1)))


def space_tokens(text: Column) -> Column:
    """Split on every single space, keeping empty tokens between double spaces."""
    return F.split(text, " ")
