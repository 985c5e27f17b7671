"""Headline stay metrics, revenue trends and profiles per hotel.

All functions read current stays (one row per extract line, with calendar
fields) and return one small table; every grouping is keyed by hotel first so
a whole portfolio runs in one job. Sums skip nulls and give 0 when every value
is null; ratios are null when their divisor is 0 or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.dates import weekday_name, weekday_no
from stayframe.functions.numbers import money_sum0, pct_change, ratio, sum0

HOTEL = "hotel_id"


def stay_totals(stays: DataFrame) -> DataFrame:
    """Rooms sold, guests and room revenue per hotel."""
    return stays.groupBy(HOTEL).agg(
        sum0(F.col("n_rooms")).alias("total_rooms"),
        sum0(F.col("n_customers")).alias("total_customers"),
        money_sum0(F.col("ca_room")).alias("total_revenue"),
    )


def daily_totals(stays: DataFrame, keys=(HOTEL,)) -> DataFrame:
    """Rooms, guests and revenue per key and stay day."""
    return stays.groupBy(*keys, "day").agg(
        sum0(F.col("n_rooms")).alias("rooms"),
        sum0(F.col("n_customers")).alias("customers"),
        money_sum0(F.col("ca_room")).alias("revenue"),
    )


def stay_daily_averages(stays: DataFrame) -> DataFrame:
    """Mean daily rooms and revenue per hotel, over the days that have rows."""
    return daily_totals(stays).groupBy(HOTEL).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.col("rooms").cast("double")).alias("avg_daily_rooms"),
        F.avg(F.col("revenue").cast("double")).alias("avg_daily_revenue"),
    )


def stay_avg_price(stays: DataFrame) -> DataFrame:
    """Unweighted mean of the exported average price; not revenue per room sold."""
    return stays.groupBy(HOTEL).agg(F.avg("pm").alias("avg_room_price"))


def stay_occupancy(stays: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rooms sold over room count times the number of days that have stays, in percent."""
    per_hotel = stays.groupBy(HOTEL).agg(
        sum0(F.col("n_rooms")).alias("rooms_sold"),
        F.countDistinct("day").alias("n_days"),
    )
    return (
        per_hotel.join(hotels.select(HOTEL, "room_count"), HOTEL, "left")
        .withColumn("rooms_available", (F.col("room_count").cast("bigint") * F.col("n_days")).cast("bigint"))
        .select(
            HOTEL,
            "rooms_sold",
            "rooms_available",
            (ratio(F.col("rooms_sold"), F.col("rooms_available")) * 100.0).alias("occupancy_rate"),
        )
    )


COMPARED_METRICS = [
    "total_rooms", "total_customers", "total_revenue", "avg_daily_rooms",
    "avg_daily_revenue", "avg_room_price", "occupancy_rate",
]
_TOTALS = {"total_rooms", "total_customers", "total_revenue"}


def compare_years(stays: DataFrame, hotels: DataFrame, first: int = 2024, second: int = 2025) -> DataFrame:
    """Each headline metric in two years, with absolute and percentage change.

    One pass: lines are summed per hotel, year and day, then per hotel and year,
    and the two years are set side by side. A year without rows gives 0 for
    totals and null for averages and rates.
    """
    # Every year is summed and the two compared years are picked from the small
    # per-year table: a filter on the stay day would be copied by the optimizer
    # onto every extract line ahead of the day lookup.
    daily = stays.groupBy(HOTEL, "year", "day").agg(
        sum0(F.col("n_rooms")).alias("rooms"),
        sum0(F.col("n_customers")).alias("customers"),
        money_sum0(F.col("ca_room")).alias("revenue"),
        F.sum("pm").alias("pm_sum"),
        F.count("pm").alias("pm_n"),
    )
    yearly = (
        daily.groupBy(HOTEL, "year")
        .agg(
            F.sum("rooms").alias("total_rooms"),
            F.sum("customers").alias("total_customers"),
            F.sum("revenue").alias("total_revenue"),
            F.avg(F.col("rooms").cast("double")).alias("avg_daily_rooms"),
            F.avg(F.col("revenue").cast("double")).alias("avg_daily_revenue"),
            ratio(F.sum("pm_sum"), F.sum("pm_n")).alias("avg_room_price"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .join(hotels.select(HOTEL, "room_count"), HOTEL, "left")
        .withColumn(
            "occupancy_rate",
            ratio(F.col("total_rooms"), F.col("room_count").cast("bigint") * F.col("n_days")) * 100.0,
        )
    )
    wide = yearly.groupBy(HOTEL).agg(
        F.count(F.when(F.col("year").isin(first, second), True)).alias("_n_years"),
        *[
            F.max(F.when(F.col("year") == y, F.col(m).cast("double"))).alias(f"{m}__{y}")
            for m in COMPARED_METRICS
            for y in (first, second)
        ]
    )
    v1, v2 = f"value_{first}", f"value_{second}"
    entries = []
    for m in COMPARED_METRICS:
        a, b = F.col(f"{m}__{first}"), F.col(f"{m}__{second}")
        if m in _TOTALS:
            a, b = F.coalesce(a, F.lit(0.0)), F.coalesce(b, F.lit(0.0))
        entries.append(F.struct(F.lit(m).alias("metric"), a.alias(v1), b.alias(v2)))
    long = wide.where(F.col("_n_years") > 0).select(HOTEL, F.inline(F.array(*entries)))
    change = F.col(v2) - F.col(v1)
    return long.select(
        HOTEL,
        "metric",
        v1,
        v2,
        change.alias("change"),
        pct_change(F.col(v2), F.col(v1)).alias("percent_change"),
    )


def revenue_daily(stays: DataFrame) -> DataFrame:
    return stays.groupBy(HOTEL, "day").agg(money_sum0(F.col("ca_room")).alias("revenue"))


def revenue_monthly(stays: DataFrame) -> DataFrame:
    return stays.groupBy(HOTEL, "year_month").agg(money_sum0(F.col("ca_room")).alias("revenue"))


def week_key(day) -> F.Column:
    """Calendar year, a hyphen and the unpadded ISO week: 2024-12-30 is '2024-1'."""
    return F.concat_ws("-", F.year(day).cast("string"), F.weekofyear(day).cast("string"))


def revenue_weekly(stays: DataFrame) -> DataFrame:
    return stays.groupBy(HOTEL, week_key(F.col("day")).alias("week")).agg(
        money_sum0(F.col("ca_room")).alias("revenue")
    )


def weekday_profile(stays: DataFrame) -> DataFrame:
    """Rooms and guests summed per weekday (Monday = 1), and guests per room."""
    d = F.col("day")
    return (
        stays.groupBy(HOTEL, weekday_no(d).alias("weekday_no"), weekday_name(d).alias("day_of_week"))
        .agg(sum0(F.col("n_rooms")).alias("n_rooms"), sum0(F.col("n_customers")).alias("n_customers"))
        .withColumn("avg_customers_per_room", ratio(F.col("n_customers"), F.col("n_rooms")))
    )


def revenue_by_type(stays: DataFrame) -> DataFrame:
    """Revenue and share per market segment, ranked largest first."""
    per_type = stays.where(F.col("type").isNotNull()).groupBy(HOTEL, "type").agg(
        money_sum0(F.col("ca_room")).alias("revenue")
    )
    hotel_w = Window.partitionBy(HOTEL)
    rank_w = Window.partitionBy(HOTEL).orderBy(F.col("revenue").desc(), F.col("type").asc())
    return per_type.select(
        HOTEL,
        "type",
        "revenue",
        (ratio(F.col("revenue"), F.sum("revenue").over(hotel_w)) * 100.0).alias("share_pct"),
        F.row_number().over(rank_w).cast("int").alias("position"),
    )


def trailing_daily_mean(stays: DataFrame, n_days: int = 30) -> DataFrame:
    """Mean daily revenue over each hotel's latest ``n_days`` stay days that have rows.

    Lines are first summed per hotel and day, so the per-hotel window sees at
    most one row per calendar day however many lines a property sends.
    """
    daily = revenue_daily(stays)
    w = Window.partitionBy(HOTEL).orderBy(F.col("day").desc())
    recent = daily.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_days)
    return recent.groupBy(HOTEL).agg(
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
    )


def forecast_daily(stays: DataFrame, horizon_days: int = 30, n_days: int = 30) -> DataFrame:
    """Daily revenue history, then a flat forecast at the trailing daily mean."""
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    history = revenue_daily(stays).select(
        HOTEL, "day", F.lit("historical").alias("kind"), F.col("revenue").cast("double").alias("revenue")
    )
    trailing = trailing_daily_mean(stays, n_days)
    future = trailing.select(
        HOTEL,
        F.explode(
            F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))
        ).alias("day"),
        F.lit("forecast").alias("kind"),
        F.col("mean_revenue").alias("revenue"),
    )
    return history.unionByName(future)


def segment_mix_monthly(stays: DataFrame) -> DataFrame:
    """Rooms and revenue per sub-segment and month, with shares of the month."""
    per_seg = stays.where(F.col("sous_type").isNotNull()).groupBy(HOTEL, "year_month", "sous_type").agg(
        sum0(F.col("n_rooms")).alias("rooms"), money_sum0(F.col("ca_room")).alias("revenue")
    )
    w = Window.partitionBy(HOTEL, "year_month")
    return per_seg.select(
        HOTEL,
        "year_month",
        "sous_type",
        "rooms",
        "revenue",
        (ratio(F.col("rooms"), F.sum("rooms").over(w)) * 100.0).alias("room_share_pct"),
        (ratio(F.col("revenue"), F.sum("revenue").over(w)) * 100.0).alias("revenue_share_pct"),
    )


def adr_percentiles(stays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line price per sub-segment and month.

    ``percentile_approx`` merges fixed-size sketches, so a month holding a third
    of all lines costs no more memory than any other. Rank error is below
    ``1 / accuracy`` of the group size.
    """
    priced = stays.where(
        (F.col("n_rooms") > 0) & F.col("ca_room").isNotNull() & F.col("sous_type").isNotNull()
    ).withColumn("price", F.col("ca_room").cast("double") / F.col("n_rooms").cast("double"))
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        priced.groupBy("year_month", "sous_type")
        .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
        .select(
            "year_month", "sous_type", "n_lines",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        )
    )
