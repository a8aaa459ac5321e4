"""Tolerant text-to-value conversions, all built from JVM-side expressions.

Raw files deliver every value as text.  Bad values become NULL instead of
failing the job, so the quality rules can count them.  Each parser first
checks the exact shape with a regular expression, then converts with a
``try_`` function; the shape check keeps Spark's lenient parsers from
accepting forms the data contract rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, digits, optionally a plain decimal fraction that
# is truncated toward zero ('2.0' -> 2, '5.9' -> 5, '-1' -> -1).
_INT_SHAPE = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# Decimal numbers with an optional exponent; no type suffixes, hexadecimal forms, NaN or Infinity.
_NUMBER_SHAPE = r"^[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*\z"

_INT_PART = r"^([+-]?[0-9]+)"

# Timestamp shapes accepted for event and signup times, all read as UTC:
# yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, and yyyy-MM-ddTHH:mm:ss with an optional Z.
_INSTANT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?\z"

# Order dates: strictly MM-dd-yyyy HH:mm:ss with two-digit fields and seconds.
_ORDER_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_col(c))


def lower_trimmed(c: Column | str) -> Column:
    return F.lower(trim_spaces(c))


def upper_trimmed(c: Column | str) -> Column:
    return F.upper(trim_spaces(c))


def title_trimmed(c: Column | str) -> Column:
    """Upper-case the first letter and each letter after a space, lower-case the rest."""
    return F.initcap(trim_spaces(c))


def to_int(c: Column | str) -> Column:
    """Integer value of the text, NULL for anything else or beyond 32 bits."""
    text = F.trim(_col(c), F.lit(" \t\n\r\f\u000b"))
    return F.when(text.rlike(_INT_SHAPE), F.regexp_extract(text, _INT_PART, 1).try_cast("int"))


def to_double(c: Column | str) -> Column:
    """Number the text denotes as a double; other text ('N/A', '1,299.00') is NULL."""
    text = _col(c)
    return F.when(text.rlike(_NUMBER_SHAPE), text.try_cast("double"))


def parse_instant(c: Column | str) -> Column:
    """Date or date-time text in one of the accepted ISO shapes, as UTC.

    The shape is checked once; the conversion is a plain cast, which is far
    cheaper per row than pattern-based parsing.  Impossible dates
    (2024-02-30) become NULL.
    """
    text = _col(c)
    return F.when(text.rlike(_INSTANT_SHAPE), text.try_cast("timestamp"))


def parse_order_instant(c: Column | str) -> Column:
    """Order time written strictly as MM-dd-yyyy HH:mm:ss, as UTC.

    After the shape check the fields are reordered into ISO form and cast.
    """
    text = _col(c)
    iso = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"),
                   F.substring(text, 4, 2), F.lit(" "), F.substring(text, 12, 8))
    return F.when(text.rlike(_ORDER_SHAPE), iso.try_cast("timestamp"))
