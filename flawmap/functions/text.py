"""Text normalization and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
    translate,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only; Unicode case folding would map characters such as the Kelvin sign to ASCII letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Tokenize into runs of Unicode letters and digits, so `Foo-Bar`, `foo_bar` and `foo bar` give the same tokens."""
    return regexp_extract_all(ascii_lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of `tokens`, joined by spaces. `tokens` should be a plain column reference."""
    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))
    return transform(
        start_tokens, lambda _, index: array_join(F.slice(tokens, index + 1, n), " ")
    )
