"""Numeric expressions: reading loosely formatted numbers, rounding and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayframe.functions.dates import strip_ws

# Plain decimal number after separators are resolved.
_PLAIN_NUMBER = "^[-+]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Blanks used as thousands separators: space, no-break space, narrow no-break space.
_GROUP_SPACE = "[ \\u00a0\\u202f]"


def parse_number(c: Column) -> Column:
    """Number of a ledger cell, or null.

    Text holding a space uses spaces for thousands and a comma as decimal mark
    ('123 456,78'); otherwise commas separate thousands ('123,456.78').
    """
    t = strip_ws(c)
    spaced = t.rlike(_GROUP_SPACE)
    plain = F.when(
        spaced, F.regexp_replace(F.regexp_replace(t, _GROUP_SPACE, ""), ",", ".")
    ).otherwise(F.regexp_replace(t, ",", ""))
    return F.when(plain.rlike(_PLAIN_NUMBER), plain.try_cast("double"))


def round_half_even(c: Column, digits: int) -> Column:
    """Round as NumPy does: scale, round half to even, unscale."""
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_change(new: Column, old: Column) -> Column:
    """(new - old) / old * 100, null when old is 0 or null."""
    return ratio(new.cast("double") - old.cast("double"), old) * F.lit(100.0)


def sum0(c: Column) -> Column:
    """Sum that skips nulls and gives 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0).cast("long"))


def money_sum0(c: Column) -> Column:
    """Sum of DECIMAL(18,2) money, 0 when every value is null, typed DECIMAL(28,2)."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
