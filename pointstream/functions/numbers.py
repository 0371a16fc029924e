"""Number grammars for text input, as Column expressions.

Uploaded coordinate files and the item stream arrive as text.  A field is
read the way a Python program reads it with ``float()`` or ``int()``: white
space around it is ignored, any Unicode decimal digit counts, and single
underscores may separate digits.  Everything runs inside the JVM: digits are
mapped to ASCII with ``translate``, the grammar is one regular expression and
the value a ``try_cast``.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that Python's str.strip() removes (str.isspace() is true).
WHITESPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0,
    0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007,
    0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

# Python float() grammar after digits are ASCII: sign, digit part with an
# optional point (digits on at least one side), optional exponent; single
# underscores only between digits.  The repeats are possessive: they never give
# digits back, so a very long number needs no deep stack.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
DECIMAL_PATTERN = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)
# Python int() grammar for base 10.
INTEGER_PATTERN = rf"^[+-]?{_DIGITS}$"


@lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """(from, to) strings mapping every Unicode decimal digit to ASCII.

    Built from the Unicode database by rule: every code point of category Nd
    maps to its decimal value.
    """
    src = []
    dst = []
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


WHITESPACE = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)


def strip_space(col: Column) -> Column:
    """Remove surrounding white space as Python's ``str.strip()`` does."""
    return F.trim(col, F.lit(WHITESPACE))


def ascii_digits(col: Column) -> Column:
    """Map every Unicode decimal digit to ASCII; pure-ASCII text (the usual
    case, recognised by its byte length) skips the mapping."""
    src, dst = unicode_digit_map()
    return F.when(F.octet_length(col) == F.length(col), col).otherwise(F.translate(col, src, dst))


def normalized_number_text(col: Column) -> Column:
    """Stripped text with every decimal digit in ASCII."""
    return ascii_digits(strip_space(col))


def parse_decimal(col: Column) -> Column:
    """The finite double a text field denotes, or null if it is not one.

    nan, inf, empty fields and values that overflow to infinity give null.
    The value is the nearest double (the JVM's correctly rounded parser).
    """
    txt = normalized_number_text(col)
    value = F.regexp_replace(txt, "_", "").try_cast("double")
    ok = txt.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def parse_integer(col: Column) -> Column:
    """The signed 64-bit integer a text line denotes, or null if it is not one."""
    return integer_of_normalized(normalized_number_text(col))


def integer_of_normalized(txt: Column) -> Column:
    """``parse_integer`` for text already stripped and in ASCII digits; put
    the normalized text in its own column first so it is computed once."""
    value = F.regexp_replace(txt, "_", "").try_cast("bigint")
    return F.when(txt.rlike(INTEGER_PATTERN), value)


def is_finite(col: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))
