"""What budget work starts from: all extracts stacked, and one named extract kept apart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stayframe.sources.deliveries import classify_deliveries
from stayframe.sources.extracts import stay_conform

#: Columns that a budget can't be made without.
REQUIRED = ("month", "month_name", "year")


def require_columns(table: DataFrame, names: tuple[str, ...] = REQUIRED) -> DataFrame:
    """``table`` as it is, or an error that names the columns it lacks."""
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}; the table has {', '.join(table.columns)}")
    return table


@dataclass
class BudgetInput:
    """``lines`` holds all lines; ``part`` tells those of the named extract (``separate``) from the others (``main``)."""

    lines: DataFrame
    observed: Observation

    @property
    def main(self) -> DataFrame:
        return self.lines.where("part = 'main'").drop("part")

    @property
    def separate(self) -> DataFrame:
        """The named extract as a table of its own: without lines, but with all columns, if nobody delivered it."""
        return self.lines.where("part = 'separate'").drop("part")

    def size(self) -> tuple[int, int]:
        """Rows and columns of the stacked table. Rows are counted while ``lines`` are first computed; this waits for it."""
        return self.observed.get["n_rows"], len(self.lines.columns)


def load_budget_input(files: DataFrame, rows: DataFrame, separate_name: str) -> BudgetInput:
    """Stack the lines of all accepted deliveries; those named ``separate_name`` exactly form a part of their own.

    Lines whose day does not parse are kept, without calendar fields.
    """
    accepted = classify_deliveries(files).where("accepted")
    part = F.when(F.col("file_name") == separate_name, "separate").otherwise("main")
    lines = require_columns(stay_conform(rows)).join(accepted.select("file_id", part.alias("part")), "file_id")
    observed = Observation("budget input")
    return BudgetInput(lines.observe(observed, F.count(F.lit(1)).alias("n_rows")), observed)
