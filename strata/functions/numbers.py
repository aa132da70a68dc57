"""Number parsing. Text is validated by a regular expression before the cast,
so junk such as ``n/d``, ``NaN`` or ``1d`` gives null (or fails the job when
asked), whatever the session's ANSI setting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import col_of, strip


def number_pattern(decimal: str | None, group: str | None) -> str:
    """Pattern of a number, negative or not, with this decimal mark (a whole
    number without one) and optional grouping in threes. It ends at the end of
    the text, not before a final line break."""
    fraction = rf"({re.escape(decimal)}[0-9]+)?\z" if decimal else r"\z"
    grouped = f"^-?[0-9]{{1,3}}({re.escape(group)}[0-9]{{3}})+{fraction}|" if group else ""
    return f"{grouped}^-?[0-9]+{fraction}"


# A number written with a decimal comma and optional dot grouping:
# "54,79", "1.234,56", "1.234", "1234".
LOCALE_NUMBER = number_pattern(",", ".")
# Plain digits, as in the complaint counts.
PLAIN_INTEGER = r"^[0-9]+\z"
# A number with a decimal point, as in ratings ("3.8", "77.0", "4").
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

INDEX_TYPE = T.DecimalType(18, 2)
WHOLE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _checked(text: Column, valid: Column, value: Column, dtype, on_error: str) -> Column:
    """``value`` where the text is valid; otherwise null, or a failed job
    with ``on_error="fail"`` (null and blank text are always null)."""
    if on_error == "null":
        return F.when(valid, value)
    if on_error == "fail":
        return (
            F.when(valid, value)
            .when(text.isNull() | (text == F.lit("")), F.lit(None).cast(dtype))
            .otherwise(F.raise_error(F.concat(F.lit("not a valid number: "), text)).cast(dtype))
        )
    raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")


def parse_number(c, dtype=INDEX_TYPE, on_error: str = "null", decimal: str = ",", group: str | None = ".") -> Column:
    """Parse text like ``1.234,56`` into ``dtype``; ``decimal`` and ``group``
    are the marks it is written with. Integer types accept no decimal mark.

    Surrounding white space is ignored; blank is null. Text that does not
    look like such a number is null, or fails the job with ``on_error="fail"``.
    """
    text = strip(c)
    pattern = number_pattern(None if isinstance(dtype, WHOLE_TYPES) else decimal, group)
    return _checked(text, text.rlike(pattern), plain_number(text, decimal, group).try_cast(dtype), dtype, on_error)


def plain_number(text: Column, decimal: str, group: str | None) -> Column:
    """Number text with its grouping marks dropped and a point as decimal mark."""
    digits = F.replace(text, F.lit(group), F.lit("")) if group else text
    return F.replace(digits, F.lit(decimal), F.lit("."))


def to_number(c, dtype=T.DoubleType(), on_error: str = "null", pattern: str | None = None) -> Column:
    """Convert plain text (``"12"``, ``"3.8"``) to a number of ``dtype``.

    Integer types accept digits only; fractional types a point decimal.
    Anything else, including ``NaN`` and ``1d``, is null or fails the job.
    """
    if isinstance(dtype, str):
        dtype = T._parse_datatype_string(dtype)
    if pattern is None:
        integral = isinstance(dtype, WHOLE_TYPES)
        pattern = r"^-?[0-9]+\z" if integral else PLAIN_DECIMAL
    text = strip(c)
    return _checked(text, text.rlike(pattern), text.try_cast(dtype), dtype, on_error)


def count_value(c) -> Column:
    """A complaint count: plain digits as a double, anything else null."""
    x = col_of(c)
    return F.when(x.rlike(PLAIN_INTEGER), x.try_cast(T.DoubleType()))


def quarter_number(c) -> Column:
    """The digit of a quarter label such as ``3º``; null when there is none."""
    return F.regexp_extract(col_of(c), r"^([1-4])", 1).try_cast(T.IntegerType())
