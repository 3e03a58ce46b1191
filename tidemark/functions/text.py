"""Column functions for feed text: trimming, CSV field splitting, value checks and casts.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A comma and the field after it.  Only a field that starts with a quote is quoted; it runs to
# its closing quote, or to the end of the line without one.
_COMMA_FIELD = r'(?s),("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|$)|[^,]*+)'

# A quoted field: the text inside, and what follows the closing quote.
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?$'

# year-month-day with one- or two-digit month and day, optionally a time of day; there is no year 0.
_DATE_TEXT = r"^(?!0000)(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$"

# A whole number: optional sign, digits, optionally a point followed only by zeros.
_WHOLE_NUMBER = r"^[+-]?\d+(?:\.0*)?$"

# A decimal number: optional sign, digits with an optional point, optional exponent.
_DECIMAL_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; case and inner text are kept.

    Trimming looks every character up in the set, so a text that starts and ends with a
    visible ASCII character, as most fields do, is taken as it is.
    """
    tight = (c >= "!") & (c < "\u007f") & F.right(c, F.lit(1)).between("!", "~")
    return F.when(tight, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def drop_carriage_return(c: Column) -> Column:
    """Remove one trailing carriage return, as left by Windows line endings."""
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def drop_byte_order_mark(c: Column) -> Column:
    """Remove a leading U+FEFF."""
    return F.regexp_replace(c, "^﻿", "")


def split_csv_fields(line: Column) -> Column:
    """Split one CSV line into its raw fields, quotes still in place.

    Most lines hold no quote and are split on plain commas; only lines with a
    quote pay for the quote-aware pattern.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_FIELD), F.lit(1))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote_field(field: Column) -> Column:
    """Raw CSV field → value: quotes removed and doubled quotes undone.

    An empty unquoted field is NULL; a quoted empty field is the empty string.
    """
    inner = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return (
        F.when(field.isNull() | (field == ""), F.lit(None).cast("string"))
        .when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED, 2)))
        .otherwise(field)
    )


def is_calendar_date_text(c: Column) -> Column:
    """True when ``c`` is a real calendar date written year-month-day, with an optional time."""
    return c.rlike(_DATE_TEXT) & c.try_cast("date").isNotNull()


def date_part(c: Column) -> Column:
    """The DATE of the date part of a valid date text; a time of day is dropped."""
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def is_whole_number_text(c: Column) -> Column:
    return c.rlike(_WHOLE_NUMBER)


def is_decimal_text(c: Column) -> Column:
    return c.rlike(_DECIMAL_NUMBER)


def whole_number(c: Column) -> Column:
    """BIGINT of a whole-number text such as ``123`` or ``123.0``."""
    return F.when(c.contains("."), F.regexp_replace(c, r"\.0*$", "")).otherwise(c).try_cast("bigint")


def decimal_number(c: Column, to_type: str = "double") -> Column:
    """DOUBLE (or another numeric type) of a decimal text such as ``1.2e+10``."""
    return c.try_cast(to_type)


def blank_to_null(c: Column) -> Column:
    """Empty text means no value."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
