"""Presentation formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euro(c: Column) -> Column:
    """'€' then the amount with comma thousands and two decimals: '€1,234.50', '€-3.00'.

    Rounds the exact stored double to the nearest cent, exact ties to even.
    """
    return F.when(c.isNotNull(), F.concat(F.lit("€"), F.format_number(c.cast("double"), 2)))
