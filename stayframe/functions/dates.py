"""Date expressions: parsing the date texts found in extracts and ledgers, calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; used to read 'March 2024' style ledger dates.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Days per month, January to December, with February fixed at 28 as the monthly
# occupancy report counts it.
DAYS_IN_MONTH_NO_LEAP = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

ISO_DAY = "^(\\d{4}-\\d{2}-\\d{2})( \\d{1,2}:\\d{2}(:\\d{2}(\\.\\d+)?)?)?$"
DAY_FIRST = "^(\\d{1,2})([-/])(\\d{1,2})\\2(\\d{4})$"
SLASH_DAY = "^\\d{1,2}/\\d{1,2}/\\d{4}$"
YEAR_MONTH = "^\\d{4}-\\d{1,2}$"
YEAR_ONLY = "^\\d{4}$"
MONTH_YEAR = "^([A-Za-z]+) (\\d{4})$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing blanks, tabs and line breaks."""
    return F.trim(c, F.lit(" \t\r\n"))


def parse_day_text(c: Column) -> Column:
    """Date of an extract's day text, or null (see :func:`parse_stripped_day`)."""
    return parse_stripped_day(strip_ws(c))


def parse_stripped_day(t: Column) -> Column:
    """Date of a day text without surrounding blanks, or null.

    Accepts 'yyyy-MM-dd' with an optional time, and day-first 'd-M-yyyy' or
    'd/M/yyyy' with one- or two-digit day and month. Impossible dates are null.
    The text is put into year-month-day order and cast, which costs a fraction of
    parsing with a format.
    """
    year_first = F.regexp_replace(t, DAY_FIRST, "$4-$3-$1")
    return F.when(t.rlike(ISO_DAY), F.substring(t, 1, 10).try_cast("date")).when(
        t.rlike(DAY_FIRST), year_first.try_cast("date")
    )


def parse_ledger_date(c: Column) -> Column:
    """Date of a ledger cell, or null.

    Full dates ('yyyy-MM-dd' with optional time, 'dd/MM/yyyy') give that day;
    month forms ('yyyy-MM', 'March 2024') and a bare year give the first day.
    """
    t = strip_ws(c)
    month_no = F.array_position(
        F.array(*[F.lit(m.lower()) for m in MONTH_NAMES]),
        F.lower(F.regexp_extract(t, MONTH_YEAR, 1)),
    )
    return (
        F.when(t.rlike(ISO_DAY), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(t.rlike(SLASH_DAY), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(YEAR_MONTH), F.try_to_date(F.concat(t, F.lit("-1")), "yyyy-M-d"))
        .when(
            t.rlike(MONTH_YEAR) & (month_no > 0),
            F.try_to_date(
                F.concat_ws("-", F.regexp_extract(t, MONTH_YEAR, 2), month_no.cast("string"), F.lit("1")),
                "yyyy-M-d",
            ),
        )
        .when(t.rlike(YEAR_ONLY), F.try_to_date(F.concat(t, F.lit("-1-1")), "yyyy-M-d"))
    )


def month_name(c: Column) -> Column:
    """English month name of a date."""
    return F.date_format(c, "MMMM")


def month_name_of(month_no: Column) -> Column:
    """English month name of a month number 1-12, null otherwise."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_no.cast("int"))


def weekday_name(c: Column) -> Column:
    """English weekday name of a date."""
    return F.date_format(c, "EEEE")


def weekday_no(c: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(c) + 1).cast("int")


def year_month(c: Column) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(c, "yyyy-MM")


def with_calendar(df, day_col: str = "day"):
    """Add year, month, month_name, year_month and day_of_week; null when the day is null."""
    d = F.col(day_col)
    return df.withColumns(
        {
            "year": F.year(d).cast("int"),
            "month": F.month(d).cast("int"),
            "month_name": month_name(d),
            "year_month": year_month(d),
            "day_of_week": weekday_name(d),
        }
    )


def days_in_month_fixed_feb(month_no: Column) -> Column:
    """Days in a month when February always counts 28."""
    return F.try_element_at(F.array(*[F.lit(n) for n in DAYS_IN_MONTH_NO_LEAP]), month_no.cast("int"))


def days_in_month(year_no: Column, month_no: Column) -> Column:
    """True number of days in a calendar month, leap years counted."""
    return F.dayofmonth(F.last_day(F.make_date(year_no, month_no, F.lit(1))))
