"""Column expressions shared by the operators."""

from landfall.functions.dates import parse_short_date, short_date_is_valid
from landfall.functions.money import parse_money, money_is_valid
from landfall.functions.paths import base_name, entity_from_path
from landfall.functions.text import standardize_text
from landfall.functions.times import ts_literal, EPOCH_MARK, OPEN_END

__all__ = [
    "parse_short_date",
    "short_date_is_valid",
    "parse_money",
    "money_is_valid",
    "base_name",
    "entity_from_path",
    "ts_literal",
    "EPOCH_MARK",
    "OPEN_END",
]
