"""Acceptance rules for delivered extract workbooks and the dates their names carry.

Extract names take three forms: ``YYYY_PU`` (a year-end extract of year YYYY),
``YYYY_MM_DD_PU`` and ``YYYY_YYYY_MM_DD_PU`` (an extract taken that day). Anything
may follow ``_PU`` (``_v2``, `` - copie (2)``), but the name must end in ``.xlsx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DOUBLE_DATED = "^(\\d{4})_(\\d{4})_(\\d{2})_(\\d{2})_PU"
_DATED = "^(\\d{4})_(\\d{2})_(\\d{2})_PU"
_YEAR_END = "^(\\d{4})_PU"
SUFFIX = ".xlsx"

REASON_OK = "ok"
REASON_MISSING = "missing"
REASON_SUFFIX = "bad_suffix"
REASON_PREFIX = "bad_prefix"
REASON_DATE = "bad_date"


def _ymd(name: Column, pattern: str, y: int, m: int, d: int) -> Column:
    text = F.concat_ws(
        "-",
        F.regexp_extract(name, pattern, y),
        F.regexp_extract(name, pattern, m),
        F.regexp_extract(name, pattern, d),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def extract_year(name: Column) -> Column:
    """Leading four digits of an accepted name."""
    return F.when(name.rlike(_YEAR_END) | name.rlike(_DATED) | name.rlike(_DOUBLE_DATED),
                  F.substring(name, 1, 4).cast("int"))


def snapshot_date(name: Column) -> Column:
    """Date the extract was taken: its dated part, else December 31 of its year."""
    return (
        F.when(name.rlike(_DOUBLE_DATED), _ymd(name, _DOUBLE_DATED, 2, 3, 4))
        .when(name.rlike(_DATED), _ymd(name, _DATED, 1, 2, 3))
        .when(name.rlike(_YEAR_END), F.make_date(F.substring(name, 1, 4).cast("int"), F.lit(12), F.lit(31)))
    )


def extract_reason(name: Column) -> Column:
    """Why a delivery name is rejected for loading, or 'ok'. The first failing check wins."""
    well_formed = name.rlike(_DOUBLE_DATED) | name.rlike(_DATED) | name.rlike(_YEAR_END)
    return (
        F.when(name.isNull(), F.lit(REASON_MISSING))
        .when(~name.endswith(SUFFIX), F.lit(REASON_SUFFIX))
        .when(~well_formed, F.lit(REASON_PREFIX))
        .when(snapshot_date(name).isNull(), F.lit(REASON_DATE))
        .otherwise(F.lit(REASON_OK))
    )


def classify_deliveries(files: DataFrame) -> DataFrame:
    """Add reason, accepted, extract_year and snapshot_date to an extract_files table."""
    name = F.col("file_name")
    return files.withColumns(
        {
            "reason": extract_reason(name),
            "extract_year": extract_year(name),
            "snapshot_date": snapshot_date(name),
        }
    ).withColumn("accepted", F.col("reason") == F.lit(REASON_OK))


def landing_validate(files: DataFrame, prefix: str = "2025_PU", suffix: str = SUFFIX) -> DataFrame:
    """Upload gate for the current-year extract: missing, then suffix, then prefix.

    Both tests are case-sensitive; the prefix is a parameter because the default
    only admits the current year's year-end file and its variants.
    """
    name = F.col("file_name")
    reason = (
        F.when(name.isNull(), F.lit(REASON_MISSING))
        .when(~name.endswith(suffix), F.lit(REASON_SUFFIX))
        .when(~name.startswith(prefix), F.lit(REASON_PREFIX))
        .otherwise(F.lit(REASON_OK))
    )
    return files.select(
        "file_id", "file_name", (reason == F.lit(REASON_OK)).alias("valid"), reason.alias("reason")
    )
