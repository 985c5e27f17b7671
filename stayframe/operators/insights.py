"""Rule-based findings and recommendations per uploaded ledger.

The rules are fixed and deterministic; thresholds are strict and compared
before any rounding. Findings and advice are emitted as stable codes in rule
order, with three standing recommendations at the end:

1. trend (2+ rows): positive when the mean month-over-month revenue change is above 0;
2. margin (2+ rows): above the 30% benchmark or not;
3. seasonality (12+ rows): peak in June-August advises dynamic pricing, low in
   November-February advises winter packages;
4. top cost category (when a cost category column exists): Energy above 15%
   advises efficiency, Staff above 40% a staffing review;
5. top revenue category (when a revenue category column exists): Rooms above 70%
   advises diversifying, Food & Beverage above 30% expanding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.dates import month_name_of
from stayframe.functions.numbers import ratio, round_half_even
from stayframe.operators import ledger_analysis as la

UPLOAD = "upload_id"
SUMMARY = "Analysis of your hotel's financial performance"
STANDING_RECOMMENDATIONS = ["crm", "booking_channels", "sustainability"]
MARGIN_BENCHMARK_PCT = 30.0
PEAK_MONTHS = [6, 7, 8]
LOW_MONTHS = [1, 2, 11, 12]


def _facts(ledger: DataFrame) -> DataFrame:
    """All that findings rest on, one row per upload.

    Means by month and totals by category are windows within the upload, so the ledger is
    typed and shuffled once for all of them. The rules are those of the ledger analyses.
    """
    within = lambda *columns: Window.partitionBy(UPLOAD, *columns)
    changes = la.revenue_steps(ledger).withColumn("month", F.month("date"))
    totals = {"mean": F.avg("revenue").over(within("month"))}
    for measure in ("cost", "revenue"):
        category = f"{measure}_category"
        totals[f"{measure}_total"] = F.coalesce(F.sum(measure).over(within(category)), F.lit(0.0))
        totals[f"{measure}_all"] = F.sum(F.when(F.col(category).isNotNull(), F.col(measure))).over(within())
    rows = changes.withColumns(totals)

    def top(measure: str) -> Column:
        category, total = F.col(f"{measure}_category"), F.col(f"{measure}_total")
        share = ratio(total, F.col(f"{measure}_all")) * 100.0
        return F.min_by(F.struct(category.alias("category"), share.alias("share_pct")), F.when(category.isNotNull(), F.struct(-total, category)))

    dated = F.col("month").isNotNull() & F.col("mean").isNotNull()
    return rows.groupBy(UPLOAD).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("profit_margin").alias("mean_margin"), (F.avg("_change") * 100.0).alias("trend_pct"),
        F.min_by("month", F.when(dated, F.struct(-F.col("mean"), "month"))).alias("peak_month"),
        F.min_by("month", F.when(dated, F.struct("mean", "month"))).alias("low_month"),
        top("cost").alias("cost"), top("revenue").alias("revenue"),
    )


def _findings(ledger: DataFrame, mapping: DataFrame) -> DataFrame:
    """The facts of every upload with its findings and recommendations."""
    roles = mapping.groupBy(UPLOAD).agg(
        F.max((F.col("role") == "cost_category").cast("int")).alias("has_cost_cat"),
        F.max((F.col("role") == "revenue_category").cast("int")).alias("has_rev_cat"),
    )
    j = _facts(ledger).join(roles, UPLOAD, "left")
    two = F.col("n_rows") >= 2
    twelve = F.col("n_rows") >= 12
    has_cost = F.coalesce(F.col("has_cost_cat"), F.lit(0)) == 1
    has_rev = F.coalesce(F.col("has_rev_cat"), F.lit(0)) == 1

    def above(share, threshold):
        return F.coalesce(F.col(share) > threshold, F.lit(False))

    insights = F.array_compact(
        F.array(
            F.when(two, F.when(F.coalesce(F.col("trend_pct") > 0, F.lit(False)), "trend_positive").otherwise("trend_negative")),
            F.when(
                two,
                F.when(F.coalesce(F.col("mean_margin") * 100.0 > MARGIN_BENCHMARK_PCT, F.lit(False)), "margin_above")
                .otherwise("margin_below"),
            ),
            F.when(twelve, F.lit("seasonality")),
            F.when(has_cost, F.lit("top_cost")),
            F.when(has_rev, F.lit("top_revenue")),
        )
    )
    recommendations = F.concat(
        F.array_compact(
            F.array(
                F.when(twelve & F.col("peak_month").isin(*PEAK_MONTHS), F.lit("dynamic_pricing")),
                F.when(twelve & F.col("low_month").isin(*LOW_MONTHS), F.lit("winter_packages")),
                F.when(has_cost & (F.col("cost.category") == "Energy") & above("cost.share_pct", 15.0), F.lit("energy_efficiency"))
                .when(has_cost & (F.col("cost.category") == "Staff") & above("cost.share_pct", 40.0), F.lit("staffing_review")),
                F.when(has_rev & (F.col("revenue.category") == "Rooms") & above("revenue.share_pct", 70.0), F.lit("diversify_revenue"))
                .when(has_rev & (F.col("revenue.category") == "Food & Beverage") & above("revenue.share_pct", 30.0), F.lit("expand_fnb")),
            )
        ),
        F.array(*[F.lit(r) for r in STANDING_RECOMMENDATIONS]),
    )
    return j.withColumns({"insights": insights, "recommendations": recommendations})


def insight_report(ledger: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per upload with rows: summary, insights and recommendations (arrays of codes)."""
    return _findings(ledger, mapping).select(UPLOAD, F.lit(SUMMARY).alias("summary"), "insights", "recommendations")


def insight_figures(ledger: DataFrame, mapping: DataFrame) -> DataFrame:
    """The figure behind each finding of the report: one row per upload and finding, in the report's order.

    ``subject`` names what a finding is about, a category or the peak and low month;
    ``value`` is its percentage, rounded to one decimal. Whatever can't be computed is null.
    """
    months = F.concat(month_name_of(F.col("peak_month")), F.lit("/"), month_name_of(F.col("low_month")))
    joined = _findings(ledger, mapping).select("*", months.alias("months"), F.posexplode("insights").alias("pos", "code"))
    code = F.col("code")
    subject = (
        F.when(code == "seasonality", F.col("months"))
        .when(code == "top_cost", F.col("cost.category"))
        .when(code == "top_revenue", F.col("revenue.category"))
    )
    value = (
        F.when(code.startswith("trend"), F.abs("trend_pct"))
        .when(code.startswith("margin"), F.col("mean_margin") * 100.0)
        .when(code == "top_cost", F.col("cost.share_pct"))
        .when(code == "top_revenue", F.col("revenue.share_pct"))
    )
    return joined.select(
        UPLOAD, (F.col("pos") + 1).cast("int").alias("seq"), "code", subject.alias("subject"), round_half_even(value, 1).cast("double").alias("value")
    )


def write_insights(report: DataFrame, path: str) -> None:
    """One JSON document per upload (a folder per upload_id)."""
    report.write.mode("overwrite").partitionBy(UPLOAD).json(path)
