"""String validation and basic normalization for name matching."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim

# Matches local@domain.suffix, made of Unicode letters, numbers and underscores. Dots and
# hyphens are allowed before the suffix, and a single trailing newline is accepted.
EMAIL_PATTERN = r"\A[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?\z"


def is_email(value: Column) -> Column:
    """Return true where the value, cast to string, is a well-formed email; false for null."""
    return value.cast("string").rlike(EMAIL_PATTERN).eqNullSafe(True)


def folded(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
