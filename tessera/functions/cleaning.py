"""Column expressions that clean the retail layers' raw text.

Every function here returns a native Spark ``Column``: the work stays in the
JVM, inside whole-stage code generation, with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import as_col

# Shapes a purchase or registration date may take: year/month/day,
# year-month-day, and year-abbreviated English month-day, with one- or
# two-digit month and day.
YMD_SLASH = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
YMD_DASH = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
YMON_DASH = r"^[0-9]{4}-[A-Za-z]{3}-[0-9]{1,2}$"

# White-space characters removed from both ends of raw text: space, tab,
# newline, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_outer(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def clean_long(c) -> Column:
    """Digits-only text (outer white space ignored, leading zeros allowed) as a
    64-bit integer; anything else, or a value that does not fit, gives null."""
    s = strip_outer(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("long"))


def clean_date(c) -> Column:
    """Parse one of the accepted date spellings; other text or an impossible
    calendar date (2022-02-30) gives null and the row is kept."""
    s = strip_outer(c)
    return (
        F.when(s.rlike(YMD_SLASH), F.try_to_date(s, "yyyy/M/d"))
        .when(s.rlike(YMD_DASH), F.try_to_date(s, "yyyy-M-d"))
        .when(s.rlike(YMON_DASH), F.try_to_date(s, "yyyy-MMM-d"))
    )


def iso_date(c) -> Column:
    """Strict year-month-day (one- or two-digit month and day) with no
    surrounding text; null when the text is not a real date."""
    s = as_col(c)
    return F.when(s.rlike(YMD_DASH), F.try_to_date(s, "yyyy-M-d"))


def clean_price(c, strict: bool = False) -> Column:
    """Delete every character but digits and spaces, strip outer spaces, and read
    what is left as a 64-bit integer.  Signs and decimal points are dropped
    with the rest (``12.50`` gives 1250, ``-7`` gives 7); text that is empty,
    has an inner space (``1 200``) or overflows gives null, or fails the job
    when ``strict``."""
    s = F.btrim(F.regexp_replace(as_col(c), r"[^0-9 ]", ""), F.lit(" "))
    price = F.when(s.rlike(r"^[0-9]+$"), s.try_cast("long"))
    if strict:
        return F.when(price.isNull() & as_col(c).isNotNull(),
                      F.raise_error(F.concat(F.lit("price is not a number: "), as_col(c)))).otherwise(price)
    return price


def is_blank(c) -> Column:
    """True when a value is null or only white space."""
    c = as_col(c)
    return c.isNull() | (strip_outer(c) == F.lit(""))


def fill_missing(value, fallback) -> Column:
    """Keep a present value unchanged, else use the fallback."""
    value = as_col(value)
    return F.when(is_blank(value), as_col(fallback)).otherwise(value)


def name_token(full_name, index: int) -> Column:
    """Zero-based token of a name split on single spaces; null when absent."""
    return F.get(F.split(as_col(full_name), " "), F.lit(index))


def age_in_years(birth_date, on_date) -> Column:
    """Completed years between two dates.  A birthday counts on its day; a
    29 February birthday is reached on 1 March in other years."""
    b, d = as_col(birth_date), as_col(on_date)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def in_days_of_month(c, month: int, first_day: int, last_day: int) -> Column:
    """True for dates of the given month, any year, within a day range."""
    c = as_col(c)
    return (F.month(c) == month) & F.dayofmonth(c).between(first_day, last_day)


def age_band(age, width: int = 10) -> Column:
    """Age rounded down to a multiple of ``width`` (27 gives 20)."""
    return (F.floor(as_col(age) / width) * width).cast("int")


def path_segment_after(path, folder: str) -> Column:
    """The path segment right after ``<folder>/`` (the delivery or dump label)."""
    return F.regexp_extract(as_col(path), rf"(?:^|/){folder}/([^/]+)/", 1)


def require(c, message: str) -> Column:
    """Pass a value through, failing the job when it is null."""
    c = as_col(c)
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)


def utc_day(ts) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / 86_400_000_000).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts) -> Column:
    """Timestamp truncated to the start of its clock hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(as_col(ts)) / 3_600_000_000) * 3_600_000_000)
