"""Text and key functions. Each takes and returns a ``Column``; all are
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata import schemas

# Unicode white space: the ASCII controls TAB to CR, NEL, and every
# separator character (space, no-break space, Ogham space mark, en quad to
# hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x85 \xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex class, read alike by Java's and RE2's engines.
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

REPLACEMENT_CHAR = "�"


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(f"`{c}`") if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (tab, NBSP, ...).

    Spark's one-argument ``trim`` removes only the ASCII space; trimming a
    given character set works on the UTF-8 bytes directly, with no regex.
    """
    return F.trim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def blank_to_null(c) -> Column:
    """Stripped text, with the empty result turned into null."""
    return F.nullif(strip(c), F.lit(""))


def pad_key(c, width: int = schemas.ID_WIDTH, overflow: str = "keep") -> Column:
    """Left-pad an id with zeros to ``width`` characters.

    A null or blank id becomes null, never a run of zeros. An id longer than
    ``width`` is kept whole (``overflow="keep"``), cut to its first
    (``"left"``) or last (``"right"``) ``width`` characters.
    """
    k = blank_to_null(c)
    if overflow == "keep":
        long_value = k
    elif overflow == "left":
        long_value = F.substring(k, 1, width)
    elif overflow == "right":
        long_value = F.substring(k, -width, width)
    else:
        raise ValueError(f"overflow must be keep, left or right, not {overflow!r}")
    return F.when(F.length(k) >= width, long_value).otherwise(F.lpad(k, width, "0"))


def is_broken(c) -> Column:
    """True when the text holds U+FFFD, the mark of a failed decode; null is false."""
    return F.coalesce(col_of(c).contains(REPLACEMENT_CHAR), F.lit(False))


def replace_when(c, flag, replacement) -> Column:
    """Use ``replacement`` only where ``flag`` holds and a replacement exists."""
    r = col_of(replacement)
    return F.when(col_of(flag) & r.isNotNull(), r).otherwise(col_of(c))


def fill_missing(c, sentinel: str = schemas.NOT_REPORTED) -> Column:
    """Replace null with a sentinel; empty strings stay."""
    return F.coalesce(col_of(c), F.lit(sentinel))


def blank_to(c, sentinel: str = schemas.NOT_APPLICABLE) -> Column:
    """Strip, then map blank or null to a sentinel."""
    return F.coalesce(blank_to_null(c), F.lit(sentinel))


def is_present(c) -> Column:
    """True when the stripped text is not blank; null is false."""
    return F.coalesce(strip(c) != F.lit(""), F.lit(False))


def remove_all(c, text: str) -> Column:
    """Remove every occurrence of a literal text."""
    return F.replace(col_of(c), F.lit(text), F.lit(""))


def name_key(c, remove: tuple[str, ...] = (), patterns: tuple[str, ...] = ()) -> Column:
    """Join key of a name: remove literal texts and regex matches, then strip.

    Case and accents are kept.
    """
    out = col_of(c)
    for text in remove:
        out = remove_all(out, text)
    for pattern in patterns:
        out = F.regexp_replace(out, pattern, "")
    return strip(out)


def bank_name_key(c) -> Column:
    """Registry name without any ' - PRUDENCIAL', stripped."""
    return name_key(c, remove=(schemas.PRUDENTIAL_SUFFIX,))


def without_group_tag(c) -> Column:
    """Remove every group tag (optional white space, then '(conglomerado)').

    The regex runs only on names holding the literal tag, which a plain
    substring test finds far more cheaply.
    """
    x = col_of(c)
    return F.when(x.contains(schemas.GROUP_TAG_TEXT), F.regexp_replace(x, schemas.GROUP_TAG_PATTERN, "")).otherwise(x)


def group_name_key(c) -> Column:
    """Complaint group name without its '(conglomerado)' tag, stripped.

    The tag is matched case-sensitively, so '(CONGLOMERADO)' stays.
    """
    return strip(without_group_tag(c))


def prefer(primary, fallback) -> Column:
    """The primary value, else the fallback (one column at a time)."""
    return F.coalesce(col_of(primary), col_of(fallback))


def contains_ci(c, term: str) -> Column:
    """Case-insensitive containment of a literal term; null is false."""
    return F.coalesce(F.lower(col_of(c)).contains(term.lower()), F.lit(False))
