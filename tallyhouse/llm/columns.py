"""Column expressions shared by several operators. Null text is treated as empty."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    text = null_to_empty(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For ASCII-only text, the built-in lower() is equivalent and much faster.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52
