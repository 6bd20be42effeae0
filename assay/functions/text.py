"""Text expressions: tokenisers and character filters, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed before TF-IDF weighting.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "have", "he", "in", "is",
              "it", "not", "of", "on", "or", "she", "that", "the", "they", "this", "to", "was", "we", "with", "you"]

# Runs of two or more Unicode letters, digits or underscores.
WORD_RUN = r"[\p{L}\p{N}_]{2,}"
# Runs of Unicode letters only.
LETTER_RUN = r"\p{L}+"


def word_tokens(col: Column | str, stop_words: list[str] | None = STOP_WORDS) -> Column:
    """Lower-cased runs of two or more word characters, stop words removed."""
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(F.lower(c), F.lit(WORD_RUN), 0)
    if stop_words:
        stops = F.array(*[F.lit(w) for w in stop_words])
        tokens = F.filter(tokens, lambda t: ~F.array_contains(stops, t))
    return tokens


def letter_tokens(col: Column | str) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(LETTER_RUN), 0)


def replace_chars(col: Column | str, chars: str, by: str = " ") -> Column:
    """Replace every character of `chars` by `by` (one character)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, chars, by * len(chars))
