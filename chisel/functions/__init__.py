"""Column expressions: strict JSON parsing, tokenizing and score formatting."""
from chisel.functions.text import (
    DELIMITER_PATTERN,
    MIN_TERM_LENGTH,
    candidate_terms,
    lowercase,
    split_pieces,
    strip_whitespace,
    tokens,
)

__all__ = [
    "DELIMITER_PATTERN",
    "MIN_TERM_LENGTH",
    "candidate_terms",
    "lowercase",
    "split_pieces",
    "strip_whitespace",
    "tokens",
]
