"""Text standardisation for names, cities, categories and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, newlines, no-break
# spaces, ideographic spaces and the like); Spark's trim removes only spaces.
EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"


def standardize_text(c) -> Column:
    """Strip surrounding white space of every kind, then upper-case fully.

    Inner white space is kept; ``ß`` becomes ``SS``; NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, EDGE_WHITESPACE, ""))
