"""Column expressions that parse feed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Lenient variants return NULL for a value that does not
parse; the loaders decide whether that rejects the line or fails the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

# Decimal text accepted for numbers: optional sign, digits, optional fraction.
# \z is the very end; $ would also match before a last newline.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Accepted date layouts: yyyy-MM-dd and MM/dd/yyyy.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def null_token(c: Column, token: str = "null") -> Column:
    """NULL for a NULL field or the exact NULL token; any other text as is."""
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def whole_from_text(c: Column) -> Column:
    """Decimal text rounded half away from zero to a long; NULL if invalid."""
    rounded = F.when(c.rlike(DECIMAL_TEXT), c.try_cast(DecimalType(38, 0)))
    return rounded.try_cast(LongType())


def amount_from_text(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal text rounded half away from zero to ``scale``; NULL if invalid
    or too large for ``decimal(precision, scale)``."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(DecimalType(precision, scale)))


def date_from_text(c: Column) -> Column:
    """Date from one of the accepted layouts; NULL for anything else.

    Both layouts are cast as yyyy-MM-dd, which takes a fraction of the time
    of a date format."""
    reordered = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2))
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date")).when(c.rlike(US_DATE_TEXT), reordered.try_cast("date"))


def whole_from_number_or_null(c: Column) -> Column:
    """A double or decimal rounded half away from zero to a long; NULL where
    the value cannot be stored."""
    return c.try_cast(DecimalType(38, 0)).try_cast(LongType())


def whole_amount_or_null(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """A number rounded half away from zero to whole units, held as a
    fixed-point amount (10.50 gives 11.00); NULL where it cannot be stored."""
    return c.try_cast(DecimalType(38, 0)).try_cast(DecimalType(precision, scale))


def fails(raw: Column, parsed: Column) -> Column:
    """True where a present raw value did not convert."""
    return raw.isNotNull() & parsed.isNull()


def strict(raw: Column, parsed: Column, what: str) -> Column:
    """The parsed value, or a runtime error naming ``what`` when a present
    raw value did not convert (the whole job then fails)."""
    return F.when(fails(raw, parsed),
                  F.raise_error(F.concat(F.lit(f"bad {what}: "), raw.cast("string")))
                  ).otherwise(parsed)
