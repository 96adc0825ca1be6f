"""Number handling: decimal rounding as the warehouse does it, and numeric text checks."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and digits, surrounding white space allowed.
INT_TEXT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Floating-point text: decimal or exponent notation, or the special values NaN and Infinity.
DOUBLE_TEXT_PATTERN = (
    r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"
)
# Largest value of each integer type that text may be typed to.
INT_MAX = {"int": 2**31 - 1, "bigint": 2**63 - 1}


def round_half_away(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals as a double-to-numeric cast then ROUND would.

    The double is first reduced to 15 significant digits, then rounded with halves
    away from zero, so 28.749999999999996 becomes 28.75 and then 28.8.  From 1e20 on
    fifteen digits leave no decimals to round.  NULL, NaN and infinities stay.
    """
    fifteen = F.format_string("%.15g", x)
    rounded = F.round(fifteen.try_cast("decimal(38,18)"), places).cast("double")
    special = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(special, x).when(F.abs(x) >= 1e20, fifteen.cast("double")).otherwise(rounded)


def is_int_text(text: Column, kind: str = "int") -> Column:
    """True when the text is a valid integer of the type ``kind`` (NULL for NULL text)."""
    wide = F.trim(text).try_cast("decimal(38,0)")
    largest = F.lit(INT_MAX[kind]).cast("decimal(38,0)")
    return text.rlike(INT_TEXT_PATTERN) & wide.between(-largest - 1, largest)


def is_double_text(text: Column) -> Column:
    """True when the text is a valid double (NULL for NULL text)."""
    return text.rlike(DOUBLE_TEXT_PATTERN)


def int_or_fail(text: Column, name: str, kind: str = "int") -> Column:
    """Cast integer text, failing the job on text that is not a valid value of ``kind``."""
    return F.when(text.isNull(), F.lit(None).cast(kind)).when(
        is_int_text(text, kind), F.trim(text).cast(kind)
    ).otherwise(F.raise_error(F.concat(F.lit(f"invalid integer in {name}: "), text)))


def double_or_fail(text: Column, name: str) -> Column:
    """Cast floating-point text, failing the job on text that is not a valid double."""
    return F.when(text.isNull(), F.lit(None).cast("double")).when(
        is_double_text(text), F.trim(text).cast("double")
    ).otherwise(F.raise_error(F.concat(F.lit(f"invalid number in {name}: "), text)))


# Money is summed exactly so that totals do not depend on summation order: a double
# sum changes in its last bits with partitioning, which flips ties in rankings and
# values that sit on a rounding boundary.  The result is converted to double once.
MONEY = "decimal(38,12)"


def exact_money(amount: Column) -> Column:
    """A double as a decimal; NULL where it is NaN, infinite, or too large or too small to be held as one."""
    exact = amount.try_cast(MONEY)
    return F.when(F.abs(exact.cast("double") - amount) <= F.abs(amount) * 1e-9, exact)


# Amounts from here on, and smaller ones that twelve decimals don't hold, make a sum inexact.
TOO_LARGE, TOO_SMALL = 1e15, 1e-4


def money_sum(c) -> Column:
    """A group's sum, the same in every order; the plain double sum where an amount is NaN,
    infinite, or too large or too small for the parts below.

    Adding decimals is slow, so an amount is cut into whole units, ten-thousandths and, where
    something is left, units of 1e-12.  Each part is a whole number and adds up exactly; the
    three totals are put together as decimals once per group.
    """
    c = F.col(c) if isinstance(c, str) else c
    amount = c.cast("double")
    whole = F.floor(amount)
    fraction = F.rint((amount - whole) * 1e4)
    left = amount - (whole + fraction / 1e4)
    size = F.abs(amount)
    fits = (size < TOO_LARGE) & ((size >= TOO_SMALL) | (left == 0))

    def part(value: Column, places: int) -> Column:
        unit = F.lit(Decimal(10) ** -places)
        return (F.try_sum(F.when(fits, value.cast("bigint"))).cast("decimal(19,0)") * unit).cast(MONEY)

    total = (part(whole, 0) + part(fraction, 4) + part(F.rint(left * 1e12), 12)).cast("double")
    return F.when(F.count_if(~fits) == 0, F.coalesce(total, F.sum(amount))).otherwise(F.sum(amount))


def money_avg(c) -> Column:
    """The sum as of :func:`money_sum` divided by the count of non-NULL values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(money_sum(c), F.count(c).cast("double"))
