"""Prices and amounts from their text form to exact ``decimal(38,9)``.

The source writes numbers as text, sometimes with binary float noise
(``38.970000000000006``).  Converting through the text keeps the exact value;
rounding to nine places is half away from zero.  ``NaN`` (any case) is a valid
marker for a missing amount and becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,9)"
# Optional sign, digits with an optional fraction or a fraction alone, then an
# optional exponent; nothing else (no spaces, thousands separators or currency).
NUMBER_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
# Plain numbers that always fit the decimal type.
SURE_NUMBER_PATTERN = r"^\d{1,18}+(?:\.\d{1,18}+)?\z"
NAN_PATTERN = r"^(?i)nan\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c) -> Column:
    """Exact ``decimal(38,9)`` value of a numeric text; NULL for NaN or invalid."""
    c = _col(c).cast("string")
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(MONEY_TYPE))


def money_is_valid(c) -> Column:
    """True for a number that fits ``decimal(38,9)`` or NaN; NULL for NULL."""
    c = _col(c).cast("string")
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        c.rlike(SURE_NUMBER_PATTERN) | parse_money(c).isNotNull() | c.rlike(NAN_PATTERN)
    )
