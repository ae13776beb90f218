"""Unicode-aware text expressions that process the full text without truncation."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vowel signs in Indic scripts are combining marks, so the pattern must match them as part of a word.
_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether `text` contains any keyword as a literal substring."""
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def has_letter(text: Column) -> Column:
    """Return whether `text` contains a Unicode letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def words(text: Column) -> Column:
    """Tokenize `text` into lowercase words. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def character_ngrams(text: Column, size: int) -> Column:
    """Extract all character n-grams of length `size`. A regex lookahead finds overlapping matches in one pass."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, unlike `trim`, which removes only spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")
