"""Text tokenization and title normalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName

# Regex character class bodies: Unicode White_Space, and White_Space plus the four ASCII separator
# control characters. Neither includes the zero-width space (U+200B).
WHITE_SPACE = r"\p{IsWhite_Space}"
WORD_SEPARATORS = WHITE_SPACE + r"\x1c-\x1f"

# Code point range of common Chinese characters.
_HAN = r"\x{3400}-\x{9fff}"


def words(text: ColumnOrName) -> Column:
    """Split text into words, preserving order, case, punctuation and Unicode form."""
    return F.regexp_extract_all(text, F.lit(f"[^{WORD_SEPARATORS}]+"), 0)


def has_words(text: ColumnOrName) -> Column:
    """Check whether ``words`` would be non-empty, without building the array."""
    return F.regexp_like(text, F.lit(f"[^{WORD_SEPARATORS}]"))


def terms(text: ColumnOrName) -> Column:
    """Tokenize text for models: lowercase words without punctuation, then Chinese bigrams.

    Chinese is often written without spaces, so each pair of adjacent characters forms a term.
    """
    word_tokens = F.regexp_extract_all(
        F.lower(text), F.lit(rf"[\p{{L}}\p{{M}}&&[^{_HAN}]]+"), 0
    )
    han_bigrams = F.regexp_extract_all(text, F.lit(f"(?=([{_HAN}]{{2}}))"), 1)
    return F.concat(word_tokens, han_bigrams)


def match_title(title: ColumnOrName) -> Column:
    """Normalize a title: lowercase A-Z and remove whitespace and ASCII punctuation and symbols."""
    stripped = F.regexp_replace(title, rf"[{WHITE_SPACE}\p{{Punct}}]", "")
    return F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
