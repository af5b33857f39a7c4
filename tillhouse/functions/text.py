"""Text expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, translate, trim


def fold(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Unlike ``lower``, non-ASCII letters are unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def digits(text: Column | str) -> Column:
    """Keep only the ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def label_missing(column: str, label: str) -> Column:
    """Cast a column to string and replace nulls with ``label``. Zeros and empty strings are kept."""
    return coalesce(col(column).cast("string"), lit(label)).alias(column)
