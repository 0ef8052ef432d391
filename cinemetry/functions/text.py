"""Tokenisation as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of Unicode letters and digits, lower-cased.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order (empty for NULL)."""
    return F.coalesce(F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower),
                      F.array().cast("array<string>"))
