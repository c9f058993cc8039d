"""Column expressions that validate and split raw text, all JVM-side.

These are the building blocks of the upload and message parsers.  They use
only built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits, and optionally a decimal point with more digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# One CSV field followed by its comma: quoted runs and plain characters.
# Applied to ``line || ','`` after the quotes are known to balance.  The
# possessive repeats never step back, so a field may be of any length.
CSV_FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++)*+),'


def strip_chars(col: Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends of ``col``."""
    return F.btrim(col, F.lit(chars))


def as_long(col: Column) -> Column:
    """The integer value of ``col`` if it is a sign plus ASCII digits within
    64-bit range, else null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def as_decimal(col: Column) -> Column:
    """The double value of a plain decimal number, else null."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def quote_count(col: Column) -> Column:
    return F.length(col) - F.length(F.replace(col, F.lit('"'), F.lit("")))


def quotes_balanced(col: Column) -> Column:
    """True when every opened double quote is closed again."""
    return quote_count(col) % 2 == 0


def csv_fields(line: Column) -> Column:
    """Split a CSV line with balanced quotes into its raw field texts.

    Commas inside double quotes are literal.  Fields keep their quotes; see
    ``unquote``.
    """
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Text of a CSV field: a field wrapped in double quotes loses them and
    each doubled quote inside stands for one quote; other fields are kept."""
    wrapped = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
