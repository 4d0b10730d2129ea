"""Two-digit-year ``d-m-yy`` dates, read the way the source loader reads them.

Spark's ``dd-MM-yy`` pattern maps ``98`` to 2098, while the source loader uses
a pivot year: ``69``-``99`` are 1969-1999 and ``00``-``68`` are 2000-2068.
The text is matched exactly (no trimming), the century is inserted and the
calendar check is left to a cast to ``date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit day and month, then exactly two year digits, nothing else.
SHORT_DATE_PATTERN = r"^\d{1,2}-\d{1,2}-\d{2}\z"
# Days that every month has: such a text is valid without looking at the calendar.
SURE_DATE_PATTERN = r"^(?:0?[1-9]|1\d|2[0-8])-(?:0?[1-9]|1[0-2])-\d{2}\z"
# Two-digit years from this text on belong to the 1900s.
PIVOT_YEAR = "69"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_short_date(c) -> Column:
    """Parsed date of a ``d-m-yy`` text, or NULL when empty, NULL or invalid.

    The parts are put together again as ``yyyy-m-d``, each used once: Spark computes an
    expression inside a branch anew wherever it stands.
    """
    c = _col(c)
    year = F.right(c, F.lit(2))
    century = F.when(year >= PIVOT_YEAR, "19").otherwise("20")
    month = F.substring_index(F.substring_index(c, "-", 2), "-", -1)
    text = F.concat(century, year, F.lit("-"), month, F.lit("-"), F.substring_index(c, "-", 1))
    return F.when(c.rlike(SHORT_DATE_PATTERN), text.try_cast("date"))


def short_date_is_valid(c) -> Column:
    """True when the text parses or is empty, NULL for NULL input, else False.

    A non-empty value that does not name a real calendar date fails its file.
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        c.rlike(SURE_DATE_PATTERN) | (c == F.lit("")) | parse_short_date(c).isNotNull()
    )
