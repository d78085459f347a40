"""Column expressions that parse the package's headerless text formats.

Every parser is a Spark built-in expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Saved traversal state writes "not reached" as this number; any saved value at
# or above it means "not reached".
UNREACHED = 99999999
# Marker that older traversal output used for an empty neighbour list.
NOT_MODIFIED = "NOTMODIFIED"
# The white space that text fields may carry around them: space, tab, CR, LF.
ASCII_SPACE = " \t\r\n"

# An optional sign and ASCII digits, anchored at the absolute end of the text
# (Java's "$" would also accept a trailing line break).
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: Column | str) -> Column:
    """Remove surrounding ASCII white space (space, tab, CR, LF) only."""
    return F.btrim(_col(c), F.lit(ASCII_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only ASCII white space."""
    return ascii_trim(c) == F.lit("")


def strict_long(c: Column | str) -> Column:
    """Signed 64-bit integer from text that is exactly sign and ASCII digits.

    NULL when the text has anything else (spaces, exponents, non-ASCII digits)
    or the value does not fit in 64 bits.
    """
    text = _col(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def trimmed_long(c: Column | str) -> Column:
    """`strict_long` after removing surrounding ASCII white space."""
    return strict_long(ascii_trim(c))


def split_all(c: Column | str, sep: str) -> Column:
    """Split at every separator, keeping empty fields (trailing ones too)."""
    return F.split(_col(c), sep, -1)


def unreached_to_null(distance: Column) -> Column:
    """Saved distances at or above the "not reached" number become NULL."""
    return F.when(distance < F.lit(UNREACHED), distance)


def neighbor_pieces(field: Column) -> Column:
    """Non-empty pieces of a colon-separated neighbour list; the marker is empty."""
    pieces = F.filter(split_all(field, ":"), lambda p: p != F.lit(""))
    return F.when(field == F.lit(NOT_MODIFIED), F.array().cast("array<string>")).otherwise(pieces)


def neighbor_list_ok(field: Column) -> Column:
    """True when every non-empty piece of the list is a strict integer."""
    return F.forall(neighbor_pieces(field), lambda p: strict_long(p).isNotNull())


def neighbor_longs(field: Column) -> Column:
    """The neighbour list as bigint values, in listed order."""
    return F.transform(neighbor_pieces(field), lambda p: p.cast("bigint"))
