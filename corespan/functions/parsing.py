"""Field tests for delimited text.

The regular expressions state what counts as a number in the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional blanks, optional sign, decimal digits, optional blanks.
INTEGER_FIELD = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"

# A decimal number: optional sign, digits with an optional point (or a point and
# digits), optional exponent.  Applied after surrounding blanks are removed.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# The order time as written by the shop: yyyy-MM-dd H:mm with a one- or two-digit hour.
INVOICE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z"

# Blanks around a numeric field.
_EDGE_BLANKS = r"^[ \t]+|[ \t]+\z"


def strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def is_integer_field(c: Column) -> Column:
    return c.rlike(INTEGER_FIELD)


def integer_value(c: Column) -> Column:
    """Long value of an integer field; null when it is not one or overflows 64 bits."""
    return F.when(is_integer_field(c), strip_blanks(c).try_cast("long"))


def is_decimal_number(c: Column) -> Column:
    return strip_blanks(c).rlike(DECIMAL_NUMBER)


def decimal_value(c: Column) -> Column:
    """Double value of a field that passes :func:`is_decimal_number`, else null."""
    return F.when(is_decimal_number(c), strip_blanks(c).try_cast("double"))


def invoice_time(c: Column) -> Column:
    """``yyyy-MM-dd H:mm`` as timestamp_ntz; impossible or other layouts give null."""
    y, mo, d, h, mi = [F.regexp_extract(c, INVOICE_TIME, i).cast("int") for i in range(1, 6)]
    return F.when(
        c.rlike(INVOICE_TIME),
        F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0).cast("decimal(8,6)")),
    )
