"""Column expressions that turn review text into terms.

Everything here is a built-in Spark expression, so tokenizing runs inside
whole-stage code generation on the executors with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: Unicode space separators (Zs, Zl, Zp),
# the ASCII controls U+0009-U+000D, the information separators
# U+001C-U+001F and NEXT LINE U+0085.
WHITESPACE_CLASS = r"\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}"

# Unicode decimal digits. Java 17 knows Nd up to Unicode 13; the ranges
# after it are the digit blocks added in Unicode 14 and 15 (Kawi, Tangsa,
# Nag Mundari), so that every Nd code point of Unicode 15.1 splits.
DIGIT_CLASS = r"\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"

# The 30 punctuation marks that split words, as a regex character class body:
# ( ) [ ] { } . ! ? , ; : + = _ " ' ` ~ # @ & * % € $ § \ / -
PUNCTUATION_CLASS = r"()\[\]{}.!?,;:+=_" + "\"'`~#@&*%€$§" + r"\\/\-"

# A maximal run of delimiters; text is cut at every such run.
DELIMITER_PATTERN = "[" + WHITESPACE_CLASS + DIGIT_CLASS + PUNCTUATION_CLASS + "]+"

# Leading or trailing white space, for stripping words read from a file.
EDGE_WHITESPACE_PATTERN = "^[" + WHITESPACE_CLASS + "]+|[" + WHITESPACE_CLASS + "]+$"

# Tokens shorter than this many code points are not terms.
MIN_TERM_LENGTH = 2


def lowercase(text: Column) -> Column:
    """Full, context-sensitive Unicode lowercasing (İ gives i + U+0307, final Σ gives ς)."""
    return F.lower(text)


def split_pieces(text_lower: Column) -> Column:
    """Non-empty pieces of already lowercased text, in text order, as an array."""
    return F.filter(F.split(text_lower, DELIMITER_PATTERN, -1), lambda piece: piece != "")


def tokens(text: Column, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Lowercase, split and keep pieces of at least ``min_length`` code points, in order."""
    return F.filter(
        F.split(lowercase(text), DELIMITER_PATTERN, -1),
        lambda piece: F.length(piece) >= min_length,
    )


def candidate_terms(text: Column, stopwords: list[str] | None,
                    min_length: int = MIN_TERM_LENGTH) -> Column:
    """Distinct tokens of one text with the given stopwords removed, in first-seen order.

    ``stopwords`` is a literal word list (Catalyst turns the membership test into a
    hash-set lookup); pass ``None`` when stopwords are removed by a join instead.
    """
    if stopwords:
        kept = F.filter(
            F.split(lowercase(text), DELIMITER_PATTERN, -1),
            lambda piece: (F.length(piece) >= min_length) & ~piece.isin(stopwords),
        )
    else:
        kept = tokens(text, min_length)
    return F.array_distinct(kept)


def strip_whitespace(value: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(value, EDGE_WHITESPACE_PATTERN, "")
