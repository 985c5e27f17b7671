"""Uploaded revenue/cost sheets: discovering column roles and typing the rows.

A sheet arrives as its header list (``ledger_uploads.headers``) and its cells
(``ledger_cells``: upload, row, column, text). Headers vary freely, so each
column's role is discovered from its header text:

* a header spelled exactly like a role (case-sensitive) takes that role alone
  and never fills another one;
* otherwise keywords are matched in the lower-cased header: date takes the
  first column naming a date, period, month or year; revenue every column
  naming revenue, sales or income; cost every column naming a cost, expense or
  expenditure; ebitda the first naming ebitda, profit or margin;
  revenue_category the first naming a category, type or segment;
* profit_margin and cost_category are only found by their exact name.

Rows are then rebuilt by joining cells to the (small) role table and
aggregating per sheet row, so a sheet's cells never need to sit together in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.dates import parse_ledger_date, strip_ws
from stayframe.functions.numbers import parse_number, ratio
from stayframe.sources.tables import clustered_for_write

ROLES = ["date", "revenue", "cost", "ebitda", "profit_margin", "revenue_category", "cost_category"]
# Keywords searched in the lower-cased header, per role.
ROLE_KEYWORDS = {
    "date": ["date", "period", "month", "year"],
    "revenue": ["revenue", "sales", "income"],
    "cost": ["cost", "expense", "expenditure"],
    "ebitda": ["ebitda", "profit", "margin"],
    "revenue_category": ["category", "type", "segment"],
}
# Roles that take every matching column (summed); the others take the first.
MULTI_COLUMN_ROLES = {"revenue", "cost"}
REQUIRED_ROLES = ["date", "revenue", "cost"]


def header_mapping(uploads: DataFrame) -> DataFrame:
    """One row per upload, role and column filling it: upload_id, role, col_no, header."""
    cols = uploads.select("upload_id", F.posexplode("headers").alias("pos", "header")).select(
        "upload_id", (F.col("pos") + 1).cast("int").alias("col_no"), "header"
    )
    h = F.col("header")
    low = F.lower(h)
    exact = h.isin(*ROLES)
    keyword_roles = F.array_compact(
        F.array(
            *[
                F.when(F.exists(F.array(*[F.lit(k) for k in kws]), lambda k: F.contains(low, k)), F.lit(role))
                for role, kws in ROLE_KEYWORDS.items()
            ]
        )
    )
    candidates = cols.select(
        "upload_id",
        "col_no",
        "header",
        exact.alias("is_exact"),
        F.explode(F.when(exact, F.array(h)).otherwise(keyword_roles)).alias("role"),
    )
    w_role = Window.partitionBy("upload_id", "role")
    w_first = Window.partitionBy("upload_id", "role", "is_exact").orderBy("col_no")
    ranked = candidates.withColumns(
        {"has_exact": F.max("is_exact").over(w_role), "rank": F.row_number().over(w_first)}
    )
    multi = F.col("role").isin(*MULTI_COLUMN_ROLES)
    keep = F.when(F.col("has_exact"), F.col("is_exact") & (F.col("rank") == 1)).otherwise(
        multi | (F.col("rank") == 1)
    )
    return ranked.where(keep).select("upload_id", "role", "col_no", "header")


@dataclass
class LedgerResult:
    """Typed ledger rows and the uploads set aside with their reason."""

    rows: DataFrame
    rejected: DataFrame


def _role_summary(mapping: DataFrame) -> DataFrame:
    """Per upload: how many columns fill each role."""
    return mapping.groupBy("upload_id").agg(
        *[F.count(F.when(F.col("role") == r, True)).alias(f"n_{r}") for r in ROLES]
    )


def ingest_ledgers(uploads: DataFrame, cells: DataFrame, required: Sequence[str] = REQUIRED_ROLES) -> LedgerResult:
    """Type every accepted sheet into canonical ledger rows.

    Output: upload_id, hotel_id, row_no, date, revenue, cost, ebitda,
    profit_margin, revenue_category, cost_category. A sheet lacking a ``required``
    column is rejected with the missing roles named; other roles that it lacks are null.
    """
    mapping = header_mapping(uploads)
    roles = uploads.select("upload_id", "hotel_id").join(_role_summary(mapping), "upload_id", "left").na.fill(
        0, [f"n_{r}" for r in ROLES]
    )
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"n_{r}") == 0, F.lit(r)) for r in required])
    )
    roles = roles.withColumn("missing", missing)
    accepted = roles.where(F.size("missing") == 0)
    rejected = roles.where(F.size("missing") > 0).select(
        "upload_id", "hotel_id", F.concat(F.lit("missing_"), F.array_join("missing", "_")).alias("reason")
    )

    # Cells repeated under the same key are copies of one another; keep one.
    unique_cells = cells.dropDuplicates(["upload_id", "row_no", "col_no"])
    text = F.when(F.length(strip_ws(F.col("cell"))) > 0, strip_ws(F.col("cell")))
    typed = (
        unique_cells.join(accepted.select("upload_id"), "upload_id", "left_semi")
        .join(mapping.select("upload_id", "col_no", "role"), ["upload_id", "col_no"], "left")
        .select("upload_id", "row_no", "role", text.alias("text"))
        .withColumn("num", parse_number(F.col("text")))
    )

    def role_is(r):
        return F.col("role") == F.lit(r)

    per_row = typed.groupBy("upload_id", "row_no").agg(
        F.max(F.when(role_is("date"), parse_ledger_date(F.col("text")))).alias("date"),
        F.max(F.when(role_is("revenue"), F.col("num"))).alias("_rev_one"),
        F.sum(F.when(role_is("revenue"), F.coalesce(F.col("num"), F.lit(0.0)))).alias("_rev_sum"),
        F.max(F.when(role_is("cost"), F.col("num"))).alias("_cost_one"),
        F.sum(F.when(role_is("cost"), F.coalesce(F.col("num"), F.lit(0.0)))).alias("_cost_sum"),
        F.max(F.when(role_is("ebitda"), F.col("num"))).alias("_ebitda"),
        F.max(F.when(role_is("profit_margin"), F.col("num"))).alias("_margin"),
        F.max(F.when(role_is("revenue_category"), F.col("text"))).alias("revenue_category"),
        F.max(F.when(role_is("cost_category"), F.col("text"))).alias("cost_category"),
    )
    j = per_row.join(accepted, "upload_id")
    revenue = F.when(F.col("n_revenue") <= 1, F.col("_rev_one")).otherwise(F.coalesce(F.col("_rev_sum"), F.lit(0.0)))
    cost = F.when(F.col("n_cost") <= 1, F.col("_cost_one")).otherwise(F.coalesce(F.col("_cost_sum"), F.lit(0.0)))
    rows = (
        j.withColumns({"revenue": revenue, "cost": cost})
        .withColumn(
            "ebitda", F.when(F.col("n_ebitda") > 0, F.col("_ebitda")).otherwise(F.col("revenue") - F.col("cost"))
        )
        .withColumn(
            "profit_margin",
            F.when(F.col("n_profit_margin") > 0, F.col("_margin")).otherwise(ratio(F.col("ebitda"), F.col("revenue"))),
        )
        .select(
            "upload_id",
            "hotel_id",
            F.col("row_no").cast("int").alias("row_no"),
            "date",
            "revenue",
            "cost",
            "ebitda",
            "profit_margin",
            "revenue_category",
            "cost_category",
        )
    )
    return LedgerResult(rows=rows, rejected=rejected)


def write_ledger(result: LedgerResult, ledger_path: str, quarantine_path: str) -> None:
    """Write typed rows partitioned by hotel, replacing the partitions they cover, and the rejections."""
    (
        clustered_for_write(result.rows, ["hotel_id"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hotel_id")
        .parquet(ledger_path)
    )
    result.rejected.write.mode("overwrite").parquet(quarantine_path)
