"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_text(c: str | Column) -> Column:
    """Value with edge spaces (U+0020 only) removed and letters upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def normalize_name_text(name: str) -> str:
    """Header-name normalisation: trim spaces, spaces to ``_``, lower case."""
    return name.strip(" ").replace(" ", "_").lower()
