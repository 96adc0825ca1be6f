"""Order dates arrive as text; these expressions validate and type them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day, alone or followed by a space or T and a time with optional fraction.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_text(text) -> Column:
    """The calendar day at the start of the text, or NULL when it is not a valid date."""
    text = _as_column(text)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    return F.when(text.rlike(DATE_TEXT_PATTERN), day)


def is_valid_date_text(text) -> Column:
    """True for a non-NULL text that is a real calendar day in the accepted layouts."""
    return day_of_text(text).isNotNull()


def order_day_strict(text) -> Column:
    """The calendar day of an order; fails the job on a non-NULL text that is not a date.

    Used where a bad date must stop the build instead of silently turning into NULL.
    The check runs only on the rows that reach this expression.
    """
    text = _as_column(text)
    fail = F.raise_error(F.concat(F.lit("order_date is not a valid date: "), text))
    return F.when(text.isNotNull(), F.coalesce(day_of_text(text), fail.cast("date")))


def month_of(day) -> Column:
    """First day of the month of a DATE column (a DATE, whatever the session time zone)."""
    return F.trunc(_as_column(day), "month")
