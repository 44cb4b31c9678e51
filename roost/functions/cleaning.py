"""Parsing and cleaning expressions for raw extract cells.

Every function returns a Column built from ``pyspark.sql.functions`` so cleaning
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roost.schemas import DATE_FORMATS, DATE_SHAPES, MONEY, NULL_TOKENS, TRUE_FLAGS

# Wide exact decimal used to test whether an integer cell has a fractional part.
_WIDE_DECIMAL = T.DecimalType(38, 18)


def null_if_token(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the cell is null or exactly one of the missing-value tokens."""
    return F.when(~c.isin(*tokens), c)


def parse_date(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """First format that reads the text as a valid calendar date; else null.

    Each format is gated by its exact shape (ISO needs two-digit month and day;
    day-first allows one or two digits), so impossible days such as 31/2 and
    any other text give null.
    """
    parsed = []
    for fmt in formats:
        shape = DATE_SHAPES.get(fmt)
        value = F.try_to_date(c, fmt)
        parsed.append(F.when(c.rlike(shape), value) if shape else value)
    return F.coalesce(*parsed)


def parse_flag(c: Column, true_values: Sequence[str] = TRUE_FLAGS) -> Column:
    """True only for the exact true texts; anything else, null included, is false."""
    return F.coalesce(c.isin(*true_values), F.lit(False))


def parse_money(c: Column) -> Column:
    """Decimal(18,2) of the space-trimmed text, rounded half up; null if unreadable."""
    return F.trim(c).try_cast(MONEY)


# Integer texts with at most nine digits and an optional all-zero fraction; they
# take a fast path that gives the same value as the exact decimal path.
_PLAIN_INT = r"^[0-9]{1,9}$"
_ZERO_FRACTION_INT = r"^[0-9]{1,9}\.0+$"


def parse_int(c: Column) -> Column:
    """Integer of the space-trimmed text; a zero fraction is accepted (2.0 is 2).

    Null when the text is not a number, has a non-zero fraction or overflows.
    """
    t = F.trim(c)
    wide = t.try_cast(_WIDE_DECIMAL)
    return (
        F.when(t.rlike(_PLAIN_INT), t.try_cast(T.IntegerType()))
        .when(t.rlike(_ZERO_FRACTION_INT), F.substring_index(t, ".", 1).try_cast(T.IntegerType()))
        .when(wide == F.floor(wide), wide.try_cast(T.IntegerType()))
    )


def parse_id(c: Column) -> Column:
    """Bigint of the space-trimmed text; a zero fraction is accepted (7.0 is 7).

    Null when the text is not a whole number or overflows.
    """
    t = F.trim(c)
    wide = t.try_cast(_WIDE_DECIMAL)
    return F.when(t.rlike(r"^[0-9]{1,18}$"), t.try_cast("bigint")).when(wide == F.floor(wide), wide.try_cast("bigint"))


def int_violation(c: Column) -> Column:
    """Reason an integer cell cannot land, or null when it can (or is null)."""
    t = F.trim(c)
    wide = t.try_cast(_WIDE_DECIMAL)
    return (
        F.when(c.isNull() | t.rlike(_PLAIN_INT) | t.rlike(_ZERO_FRACTION_INT), None)
        .when(wide.isNull(), F.lit("not_a_number"))
        .when((wide != F.floor(wide)) | wide.try_cast(T.IntegerType()).isNull(), F.lit("not_an_integer"))
    )


def money_violation(c: Column) -> Column:
    """Reason a decimal cell cannot land, or null when it can (or is null)."""
    return F.when(c.isNotNull() & parse_money(c).isNull(), F.lit("not_a_number"))


def date_violation(c: Column) -> Column:
    """'bad_date' for a present cell that no accepted format reads."""
    return F.when(c.isNotNull() & parse_date(c).isNull(), F.lit("bad_date"))


def flag_violation(c: Column) -> Column:
    """'bad_flag' for a present flag cell other than t, f, True or False."""
    return F.when(c.isNotNull() & ~c.isin("t", "f", "True", "False"), F.lit("bad_flag"))


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing spaces only (other white space is kept)."""
    return F.trim(c)


def name_key(c: Column) -> Column:
    """Matching key for names: spaces trimmed, lower-cased."""
    return F.lower(F.trim(c))


def normalize_text(c: Column, default: str = "unknown") -> Column:
    """Trimmed, lower-cased text; null or blank becomes the default label."""
    return F.coalesce(F.nullif(F.lower(F.trim(c)), F.lit("")), F.lit(default))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, null when empty after trimming."""
    return F.nullif(F.trim(c), F.lit(""))


# SQL-text forms of the same rules, for wide tables: a projection over a hundred
# columns is sent to the JVM as one ``selectExpr`` call instead of thousands of
# Column calls.

_TOKENS_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def null_if_token_sql(name: str) -> str:
    return f"CASE WHEN `{name}` IN ({_TOKENS_SQL}) THEN NULL ELSE `{name}` END"


def parse_money_sql(name: str) -> str:
    return f"TRY_CAST(TRIM({null_if_token_sql(name)}) AS DECIMAL(18,2))"


def money_ok_sql(name: str) -> str:
    """True when the cell is missing or reads as a decimal(18,2)."""
    return f"({null_if_token_sql(name)} IS NULL OR {parse_money_sql(name)} IS NOT NULL)"
