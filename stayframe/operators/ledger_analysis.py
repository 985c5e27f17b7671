"""Analyses of typed ledger rows: KPIs, growth, trend, category breakdowns, seasonality, plans.

Row order inside a sheet is its ``row_no``. Order-dependent steps (growth,
trend, the plan's last rows) use it explicitly rather than file order.
Per-upload windows run over ledger rows, which are monthly lines: a sheet
holds a few hundred rows at most, however many sheets arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.dates import month_name_of
from stayframe.functions.numbers import ratio, round_half_even
from stayframe.sources.versioned import VersionedTable

UPLOAD = "upload_id"
MEASURES = ["revenue", "cost", "ebitda", "profit_margin"]

# Seasonal factor per calendar month, January to December.
SEASON_FACTORS = [0.8, 0.85, 0.9, 1.0, 1.05, 1.15, 1.25, 1.25, 1.1, 1.0, 0.9, 0.85]


def ledger_kpis(ledger: DataFrame) -> DataFrame:
    """Plain means per upload; the margin is a mean of ratios, not a ratio of sums."""
    return ledger.groupBy(UPLOAD).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(m).alias(f"avg_{m}") for m in MEASURES],
    )


def ledger_growth(ledger: DataFrame) -> DataFrame:
    """First-to-last growth in sheet order, per upload with two or more rows."""
    ends = ledger.groupBy(UPLOAD).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.min_by(m, "row_no").alias(f"_first_{m}") for m in ("revenue", "cost", "ebitda")],
        *[F.max_by(m, "row_no").alias(f"_last_{m}") for m in ("revenue", "cost", "ebitda")],
    )
    return ends.where(F.col("_n") >= 2).select(
        UPLOAD,
        *[
            ((ratio(F.col(f"_last_{m}"), F.col(f"_first_{m}")) - 1.0) * 100.0).alias(f"{m}_growth_pct")
            for m in ("revenue", "cost", "ebitda")
        ],
    )


def revenue_steps(ledger: DataFrame) -> DataFrame:
    """Add ``_change``, each row's relative revenue change from the row before in sheet order.

    A missing revenue takes the last earlier value; a step from a missing or
    zero value is null.
    """
    w = Window.partitionBy(UPLOAD).orderBy("row_no")
    filled = ledger.withColumn(
        "_r", F.last("revenue", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return filled.withColumn("_prev", F.lag("_r").over(w)).withColumn(
        "_change", ratio(F.col("_r") - F.col("_prev"), F.col("_prev"))
    )


def ledger_trend(ledger: DataFrame) -> DataFrame:
    """Mean row-to-row revenue change in sheet order, in percent; see :func:`revenue_steps`."""
    return revenue_steps(ledger).groupBy(UPLOAD).agg(
        F.when(F.count(F.lit(1)) >= 2, F.avg("_change") * 100.0).alias("trend_pct")
    )


def ledger_series(ledger: DataFrame) -> DataFrame:
    """One point per dated ledger row and measure; repeated dates stay apart by row_no."""
    return ledger.where(F.col("date").isNotNull()).select(
        UPLOAD,
        "row_no",
        "date",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])),
    )


def _by_category(ledger: DataFrame, category: str, measure: str, total_name: str) -> DataFrame:
    per_cat = ledger.where(F.col(category).isNotNull()).groupBy(UPLOAD, F.col(category).alias("category")).agg(
        F.coalesce(F.sum(measure), F.lit(0.0)).alias(total_name)
    )
    w = Window.partitionBy(UPLOAD)
    return per_cat.withColumn("share_pct", ratio(F.col(total_name), F.sum(total_name).over(w)) * 100.0)


def revenue_by_category(ledger: DataFrame) -> DataFrame:
    return _by_category(ledger, "revenue_category", "revenue", "revenue_total")


def cost_by_category(ledger: DataFrame) -> DataFrame:
    return _by_category(ledger, "cost_category", "cost", "cost_total")


# Category shares that trigger advice, as (category, threshold in percent), compared strictly.
COST_FLAGS = [("Energy", 15.0), ("Staff", 40.0)]
REVENUE_FLAGS = [("Rooms", 70.0), ("Food & Beverage", 30.0)]


def _top_category(breakdown: DataFrame, total_name: str, flags) -> DataFrame:
    top = breakdown.groupBy(UPLOAD).agg(
        F.min_by(F.struct("category", "share_pct"), F.struct(-F.col(total_name), F.col("category"))).alias("_top")
    )
    cat, share = F.col("_top.category"), F.col("_top.share_pct")
    flagged = F.lit(False)
    for label, threshold in flags:
        flagged = flagged | ((cat == F.lit(label)) & F.coalesce(share > threshold, F.lit(False)))
    return top.select(UPLOAD, cat.alias("category"), share.alias("share_pct"), flagged.alias("flagged"))


def top_cost_category(ledger: DataFrame) -> DataFrame:
    return _top_category(cost_by_category(ledger), "cost_total", COST_FLAGS)


def top_revenue_category(ledger: DataFrame) -> DataFrame:
    return _top_category(revenue_by_category(ledger), "revenue_total", REVENUE_FLAGS)


def seasonal_profile(ledger: DataFrame) -> DataFrame:
    """Mean row revenue per calendar month, years pooled."""
    return ledger.where(F.col("date").isNotNull()).groupBy(UPLOAD, F.month("date").cast("int").alias("month")).agg(
        F.avg("revenue").alias("avg_revenue")
    )


def peak_low_month(ledger: DataFrame) -> DataFrame:
    """Months with the highest and lowest mean revenue; ties go to the smaller month."""
    prof = seasonal_profile(ledger).where(F.col("avg_revenue").isNotNull())
    agg = prof.groupBy(UPLOAD).agg(
        F.min_by("month", F.struct(-F.col("avg_revenue"), F.col("month"))).alias("peak_month"),
        F.min_by("month", F.struct(F.col("avg_revenue"), F.col("month"))).alias("low_month"),
    )
    return agg.select(
        UPLOAD,
        "peak_month",
        month_name_of(F.col("peak_month")).alias("peak_name"),
        "low_month",
        month_name_of(F.col("low_month")).alias("low_name"),
    )


def plan_baseline(ledger: DataFrame, n_rows: int = 3) -> DataFrame:
    """Latest date and mean revenue and cost of the last ``n_rows`` dated rows (ties: larger row_no)."""
    dated = ledger.where(F.col("date").isNotNull())
    w = Window.partitionBy(UPLOAD).orderBy(F.col("date").desc(), F.col("row_no").desc())
    last = dated.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_rows)
    return last.groupBy(UPLOAD).agg(
        F.max("date").alias("latest_date"),
        F.count(F.lit(1)).cast("int").alias("n_base_rows"),
        F.avg("revenue").alias("base_revenue"),
        F.avg("cost").alias("base_cost"),
    )


def budget_plan(ledger: DataFrame, months: int = 12, growth: float = 0.05) -> DataFrame:
    """Seasonal growth plan for the months after each upload's latest date.

    Month i (0-based) is dated the month-end i + 1 months after the latest
    date's month. Revenue grows by (1 + g)^(i/12) times the month's season
    factor; cost by (1 + 0.8 g)^(i/12) and half the factor's swing. EBITDA and
    margin come from unrounded values; money then rounds to cents, the margin
    to four places.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    base = plan_baseline(ledger)
    hotel = ledger.groupBy(UPLOAD).agg(F.first("hotel_id").alias("hotel_id"))
    steps = base.join(hotel, UPLOAD).select(
        UPLOAD, "hotel_id", "latest_date", "base_revenue", "base_cost",
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("i"),
    )
    date = F.last_day(F.add_months(F.trunc("latest_date", "month"), F.col("i") + 1))
    factors = F.array(*[F.lit(f) for f in SEASON_FACTORS])
    s = F.element_at(factors, F.month(date))
    t = F.col("i").cast("double") / 12.0
    revenue = F.col("base_revenue") * F.pow(F.lit(1.0 + growth), t) * s
    cost = F.col("base_cost") * F.pow(F.lit(1.0 + 0.8 * growth), t) * (F.lit(1.0) + (s - 1.0) * 0.5)
    raw = steps.select(UPLOAD, "hotel_id", date.alias("date"), revenue.alias("_rev"), cost.alias("_cost"))
    ebitda = F.col("_rev") - F.col("_cost")
    return raw.select(
        UPLOAD,
        "hotel_id",
        "date",
        round_half_even(F.col("_rev"), 2).alias("revenue"),
        round_half_even(F.col("_cost"), 2).alias("cost"),
        round_half_even(ebitda, 2).alias("ebitda"),
        round_half_even(ratio(ebitda, F.col("_rev")), 4).alias("profit_margin"),
    )


def fill_dates(ledger: DataFrame, start_year: int = 2023, start_month: int = 1) -> DataFrame:
    """Placeholder month-ends by row position, for uploads with any unusable date.

    Opt-in: the k-th row (by row_no) of such an upload is dated the month-end
    k - 1 months after the start month.
    """
    w_up = Window.partitionBy(UPLOAD)
    flagged = ledger.withColumn("_nulls", F.max(F.col("date").isNull().cast("int")).over(w_up)).where(
        F.col("_nulls") == 1
    )
    w = Window.partitionBy(UPLOAD).orderBy("row_no")
    k = F.row_number().over(w)
    start = F.make_date(F.lit(start_year), F.lit(start_month), F.lit(1))
    return flagged.select(UPLOAD, "row_no", F.last_day(F.add_months(start, k - 1)).alias("date"))


# Category labels that placeholder rows draw from.
PLACEHOLDER_REVENUE_CATEGORIES = ["Rooms", "Food & Beverage", "Events", "Spa & Wellness", "Other"]
PLACEHOLDER_COST_CATEGORIES = ["Staff", "Food & Beverage", "Maintenance", "Energy", "Marketing", "Administration"]


def _uniform(key, salt: str):
    """Repeatable uniform draw in [0, 1) from a row key."""
    h = F.xxhash64(F.lit(salt), *key)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def fill_values(
    ledger: DataFrame,
    seed: int = 42,
    revenue_mean: float = 100000.0,
    revenue_sd: float = 10000.0,
    cost_low: float = 0.6,
    cost_high: float = 0.8,
) -> DataFrame:
    """Placeholder revenue, cost and categories for rows lacking them, repeatable and flagged.

    Opt-in. EBITDA and margin are worked out where they are missing; supplied values
    stay as they are. Revenue ~ Normal(mean, sd) by Box-Muller, cost = revenue x
    Uniform(low, high), categories drawn uniformly from fixed lists. Draws
    come from hashes of (seed, upload, row), so reruns and partitionings agree.
    """
    key = [F.lit(seed), F.col(UPLOAD), F.col("row_no")]
    u1 = F.greatest(_uniform(key, "u1"), F.lit(1e-12))
    u2 = _uniform(key, "u2")
    normal = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)
    draw_rev = F.lit(revenue_mean) + F.lit(revenue_sd) * normal
    revenue = F.coalesce(F.col("revenue"), draw_rev)
    cost_frac = F.lit(cost_low) + (cost_high - cost_low) * _uniform(key, "u3")
    rev_cats = F.array(*[F.lit(c) for c in PLACEHOLDER_REVENUE_CATEGORIES])
    cost_cats = F.array(*[F.lit(c) for c in PLACEHOLDER_COST_CATEGORIES])
    pick_rev = F.element_at(rev_cats, (F.floor(_uniform(key, "u4") * len(PLACEHOLDER_REVENUE_CATEGORIES)) + 1).cast("int"))
    pick_cost = F.element_at(cost_cats, (F.floor(_uniform(key, "u5") * len(PLACEHOLDER_COST_CATEGORIES)) + 1).cast("int"))
    out = ledger.withColumns(
        {
            "revenue_filled": F.col("revenue").isNull(),
            "cost_filled": F.col("cost").isNull(),
            "revenue_category_filled": F.col("revenue_category").isNull(),
            "cost_category_filled": F.col("cost_category").isNull(),
        }
    )
    return out.withColumns(
        {
            "revenue": revenue,
            "cost": F.coalesce(F.col("cost"), revenue * cost_frac),
            "revenue_category": F.coalesce(F.col("revenue_category"), pick_rev),
            "cost_category": F.coalesce(F.col("cost_category"), pick_cost),
        }
    ).withColumn("ebitda", F.coalesce(F.col("ebitda"), F.col("revenue") - F.col("cost"))).withColumn(
        "profit_margin", F.coalesce(F.col("profit_margin"), ratio(F.col("ebitda"), F.col("revenue")))
    )


def current_months(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """One current monthly ledger per hotel: per month, the newest upload covering it wins.

    Rows are summed per upload and month first; the choice between uploads
    then runs on that small table.
    """
    dated = ledger.where(F.col("date").isNotNull()).withColumn("month_start", F.trunc("date", "month"))
    per_upload = dated.groupBy("hotel_id", "month_start", UPLOAD).agg(
        *[F.sum(m).alias(m) for m in ("revenue", "cost", "ebitda")]
    )
    timed = per_upload.join(uploads.select(UPLOAD, "uploaded_at"), UPLOAD)
    w = Window.partitionBy("hotel_id", "month_start")
    newest = F.max(F.struct("uploaded_at", UPLOAD)).over(w).getField(UPLOAD)
    return timed.withColumn("_newest", newest).where(F.col(UPLOAD) == F.col("_newest")).select(
        "hotel_id", "month_start", UPLOAD, "revenue", "cost", "ebitda"
    )


def months_table(path: str) -> VersionedTable:
    """The stored current monthly ledger."""
    return VersionedTable(path, "month_start DATE, upload_id BIGINT, revenue DOUBLE, cost DOUBLE, ebitda DOUBLE")


def write_current_months(months: DataFrame, path: str) -> None:
    """Upsert the current monthly ledger: the given months replace those stored, all other months stay.

    Only hotels among ``months`` are rewritten, and all of them are switched to their new
    months in one step. Read the result with ``months_table(path).read(spark)``.
    """
    stored, hotels = months_table(path), months.select("hotel_id").distinct()
    others = stored.read(months.sparkSession).join(hotels, "hotel_id", "left_semi").join(months, ["hotel_id", "month_start"], "left_anti")
    stored.replace(months.unionByName(others), hotels)


def portfolio_summary(months: DataFrame) -> DataFrame:
    """Per hotel and year of the current monthly ledger: totals and margin."""
    return (
        months.groupBy("hotel_id", F.year("month_start").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            *[F.sum(m).alias(m) for m in ("revenue", "cost", "ebitda")],
        )
        .withColumn("profit_margin", ratio(F.col("ebitda"), F.col("revenue")))
    )


def cost_benchmark(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """Share of each cost category in a hotel's costs of a year, beside the mean share that other hotels have.

    Each month's costs come from the newest upload covering it. Labels off the fixed list
    count as ``Other``. Shares, unlike amounts, compare across currencies. Hotels whose
    costs of the year don't sum to more than 0 have no shares and are no benchmark.
    """
    keys = ["hotel_id", "month_start", UPLOAD]
    dated = ledger.where(F.col("date").isNotNull()).withColumn("month_start", F.trunc("date", "month"))
    label = F.lower("cost_category")
    names = {**{name.lower(): name for name in PLACEHOLDER_COST_CATEGORIES}, "f&b": "Food & Beverage"}
    category = F.when(label.isNotNull(), F.coalesce(*[F.when(label == text, name) for text, name in names.items()], F.lit("Other")))
    costs = dated.groupBy(*keys, category.alias("category")).agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))
    newest = F.max(F.struct("uploaded_at", UPLOAD)).over(Window.partitionBy(*keys[:2])).getField(UPLOAD)
    current = costs.join(uploads.select(UPLOAD, "uploaded_at"), UPLOAD).withColumn("_newest", newest).where(F.col(UPLOAD) == F.col("_newest"))

    categories = [*PLACEHOLDER_COST_CATEGORIES, "Other"]
    by_year = current.where(F.col("category").isNotNull()).groupBy("hotel_id", F.year("month_start").cast("int").alias("year")).agg(
        F.sum("cost").alias("total"), *[F.sum(F.when(F.col("category") == name, F.col("cost"))).alias(name) for name in categories]
    )
    has_shares = F.col("total") > 0
    share = lambda name: F.when(has_shares, F.col(name) / F.col("total") * 100.0)
    # One row a year, however many hotels there are.
    sums = by_year.where(has_shares).groupBy("year").agg(F.count("*").alias("n"), *[F.sum(share(name)).alias(f"all {name}") for name in categories])
    others = F.coalesce("n", F.lit(0)) - has_shares.cast("long")
    lines = [
        F.struct(
            F.lit(name).alias("category"), F.col(name).alias("cost"), share(name).alias("share_pct"), others.alias("n_others"),
            # What is left after taking the hotel's own share away may miss 0 by a rounding error.
            F.when(others > 0, F.greatest(F.lit(0.0), (F.coalesce(f"all {name}", F.lit(0.0)) - F.coalesce(share(name), F.lit(0.0))) / others)).alias("others_share_pct"),
        )
        for name in categories
    ]
    return by_year.join(F.broadcast(sums), "year", "left").select("hotel_id", "year", F.inline(F.array(*lines))).where(F.col("cost").isNotNull())


def upload_duplicates(uploads: DataFrame, cells: DataFrame) -> DataFrame:
    """Sheets uploaded more than once, each pointed at its original upload.

    Copies share hotel, header list and cell set. Each upload's cell set is
    reduced to a 128-bit order-free fingerprint and count in one aggregation;
    uploads are then grouped on (hotel, headers, fingerprint).
    """
    unique_cells = cells.dropDuplicates(["upload_id", "row_no", "col_no"])
    fp_parts = [F.count(F.lit(1)).alias("fp_n")]
    for salt in ("a", "b"):
        h = F.xxhash64(F.lit(salt), F.col("cell").isNull(), "row_no", "col_no", "cell")
        fp_parts.append(F.sum(F.shiftrightunsigned(h, 32)).alias(f"fp_{salt}_hi"))
        fp_parts.append(F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"fp_{salt}_lo"))
    fp = unique_cells.groupBy(UPLOAD).agg(*fp_parts)
    fp_cols = ["fp_n", "fp_a_hi", "fp_a_lo", "fp_b_hi", "fp_b_lo"]
    cand = uploads.select(UPLOAD, "hotel_id", "headers", "uploaded_at").join(fp, UPLOAD, "left").na.fill(0, fp_cols)
    w = Window.partitionBy("hotel_id", "headers", *fp_cols)
    return (
        cand.withColumn("n_copies", F.count(F.lit(1)).over(w))
        .withColumn("original_upload_id", F.min(F.struct("uploaded_at", UPLOAD)).over(w).getField(UPLOAD))
        .where(F.col("n_copies") >= 2)
        .select(UPLOAD, "original_upload_id", F.col("n_copies").cast("bigint").alias("n_copies"))
    )
