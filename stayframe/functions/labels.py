"""Cleaning of segment labels that arrive with varying case, padding and Unicode form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayframe.functions.dates import strip_ws


def nfc(c: Column) -> Column:
    """Unicode NFC form of a string, computed in the JVM.

    Spark has no normalisation function of its own, but it ships ICU4J for
    its collations; ``reflect`` calls ICU's composing normaliser per value,
    so labels never leave the executor JVM. Text without characters from U+0300
    on, where combining marks begin, is in this form already and passed through.
    """
    return F.when((F.octet_length(c) == F.length(c)) | c.rlike("^[\\x{0}-\\x{2FF}]*$"), c).when(
        c.isNotNull(),
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)),
    )


def clean_label(c: Column) -> Column:
    """Trimmed, NFC-normalised, upper-cased label; empty text becomes null.

    'Séminaire ' (decomposed accent) and 'SÉMINAIRE' give the same label.
    """
    return clean_stripped_label(strip_ws(c))


def clean_stripped_label(t: Column) -> Column:
    """As :func:`clean_label`, for a label without surrounding blanks."""
    return F.when(t != "", F.upper(nfc(t)))
