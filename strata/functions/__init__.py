"""Column -> Column functions used by the operators and pipelines."""

from strata.functions.numbers import count_value, parse_number, quarter_number, to_number
from strata.functions.text import (
    bank_name_key,
    blank_to,
    blank_to_null,
    contains_ci,
    fill_missing,
    group_name_key,
    is_broken,
    is_present,
    name_key,
    pad_key,
    prefer,
    replace_when,
    strip,
)

__all__ = [
    "bank_name_key",
    "blank_to",
    "blank_to_null",
    "contains_ci",
    "count_value",
    "fill_missing",
    "group_name_key",
    "is_broken",
    "is_present",
    "name_key",
    "pad_key",
    "parse_number",
    "prefer",
    "quarter_number",
    "replace_when",
    "strip",
    "to_number",
]
