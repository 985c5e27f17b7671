"""What was known of each stay day, and when: versions of its figures, and how forecasts made from them would have done."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.numbers import money_sum0, ratio, sum0
from stayframe.operators.current import DELIVERY_ORDER, newest_lines
from stayframe.sources.versioned import VersionedTable

HOTEL = "hotel_id"
FIGURES = ("rooms", "customers", "revenue")
HORIZONS = (1, 2, 3)


def version_history(stays: DataFrame) -> DataFrame:
    """Every version of each stay day's segments, with the dates between which it was the known one.

    A snapshot replaces all that was known of the days it holds, so a segment that it lacks
    ends there. Of several deliveries of one snapshot only the last received counts. A
    version is known from ``valid_from`` until the day before ``valid_to``; the current ones
    have no ``valid_to``. ``stays`` holds the lines of all deliveries.
    """
    day, segment = [HOTEL, "day"], ["type", "sous_type"]
    sums = stays.groupBy(*day, "snapshot_date", "received_at", "file_id", *segment).agg(
        sum0(F.col("n_rooms")).alias("rooms"), sum0(F.col("n_customers")).alias("customers"), money_sum0(F.col("ca_room")).alias("revenue")
    )
    counted = newest_lines(sums, keys=(*day, "snapshot_date"))
    # Both windows, and the grouping after them, use the one shuffle by hotel and day.
    taken = F.unix_date("snapshot_date")
    later = Window.partitionBy(*day).orderBy(taken.desc()).rangeBetween(Window.unboundedPreceding, -1)
    timed = counted.withColumn("next", F.min("snapshot_date").over(later))
    series = Window.partitionBy(*day, *segment).orderBy("snapshot_date")
    before = lambda name: F.lag(name).over(series)
    goes_on = before("next") == F.col("snapshot_date")
    for name in FIGURES:
        goes_on &= before(name) == F.col(name)
    runs = timed.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(series))
    versions = runs.groupBy(*day, *segment, "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next", "snapshot_date").alias("valid_to"),
        *[F.first(name).alias(name) for name in FIGURES],
    )
    return versions.select(*day, *segment, "valid_from", "valid_to", *FIGURES)


def known_on(history: DataFrame, date: dt.date | str) -> DataFrame:
    """The versions that were the known ones on a date."""
    date = F.lit(date).cast("date")
    return history.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))


def history_table(path: str) -> VersionedTable:
    """The stored version history."""
    return VersionedTable(
        path, "day DATE, type STRING, sous_type STRING, valid_from DATE, valid_to DATE, rooms BIGINT, customers BIGINT, revenue DECIMAL(28,2)"
    )


def write_history(stays: DataFrame, path: str) -> None:
    """Store the version history of all hotels among ``stays``; other stored hotels stay as they are.

    ``stays`` must hold all deliveries of its hotels. Read the result with ``history_table(path).read(spark)``.
    """
    history_table(path).replace(version_history(stays), stays.select(HOTEL).distinct())


def forecast_backtest(stays: DataFrame, base_growth: float = 0.05, trailing_days: int = 30) -> DataFrame:
    """How far off two revenue forecasts would have been, had they been made at the end of every past month.

    Each forecast knows only what snapshots up to that day say about the days up to then, and
    is compared with the current figures of the next three months, as far as these have
    ended. ``monthly`` is the same month a year earlier, else the month's mean over years,
    plus ``base_growth``; ``daily`` is the mean of the last ``trailing_days`` days with stays.

    Deliveries count only by what they changed between two month ends, so a hotel's rows
    are bounded by its days and months. Month ends share the months' sums; single days go
    only to those at which they may be among the last ``trailing_days``.
    """
    month = F.trunc("day", "month")
    delivered = stays.groupBy(HOTEL, "day", *DELIVERY_ORDER).agg(money_sum0(F.col("ca_room")).alias("revenue"))
    # ``since``: the first month at whose end the day was past and the figure known.
    # Shuffled between the two groupings, so that no task holds the memory of both.
    figures = delivered.repartition(HOTEL, "day").groupBy(HOTEL, "day", F.greatest(month, F.trunc("snapshot_date", "month")).alias("since")).agg(
        F.max_by("revenue", F.struct(*DELIVERY_ORDER)).alias("revenue"), F.max("snapshot_date").alias("seen")
    )
    def beside(figure: Column, at: Column, name: str) -> Column:
        """A field of the figure at a place, if it is of the same day."""
        return F.when(F.get("figures", at)["day"] == figure["day"], F.get("figures", at)[name])

    # One row per hotel and month, with all figures that its days ever had at a month's end.
    of_months = figures.repartition(HOTEL).groupBy(HOTEL, month.alias("month")).agg(
        F.sort_array(F.collect_list(F.struct("day", "since", "revenue"))).alias("figures"), F.max("seen").alias("seen")
    ).withColumn("figures", F.transform("figures", lambda f, at: F.struct(
        f["day"].alias("day"), f["since"].alias("since"), f["revenue"].alias("revenue"),
        beside(f, at + 1, "since").alias("until"), beside(f, at - 1, "revenue").alias("before"),
    )))
    first = F.filter("figures", lambda f: f["before"].isNull())
    in_order = Window.partitionBy(HOTEL).orderBy("month")
    # Once ``trailing_days`` days of the next months are known, a month's own are not among the last any more.
    next_months = [in_order.rowsBetween(1, 2**i) for i in range(trailing_days.bit_length() + 1)]
    passed = [F.when(F.sum("n_days").over(w) >= trailing_days, F.max("complete").over(w)) for w in next_months]
    each = of_months.withColumns({"n_days": F.size(first), "complete": F.array_max(first["since"])}).select(
        HOTEL, "month", "figures", F.array_min(F.array(*passed)).alias("passed"),
        F.trunc(F.date_add(F.max("seen").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), 1), "month").alias("closed"),
    ).select(HOTEL, "month", "closed", "passed", F.inline("figures"))

    last = F.add_months(F.least("until", "passed", F.add_months("closed", -1)), -1)
    made_in = F.explode(F.when(F.col("since") <= last, F.sequence("since", last, F.expr("INTERVAL 1 MONTH"))))
    latest_first = Window.partitionBy(HOTEL, "made_in").orderBy(F.col("day").desc())
    recent = each.select(HOTEL, "day", "revenue", made_in.alias("made_in")).withColumn("nth", F.row_number().over(latest_first))
    means = recent.where(F.col("nth") <= trailing_days).groupBy(HOTEL, "made_in").agg(ratio(F.sum("revenue"), F.count("*")).alias("mean"))

    change = F.col("revenue") - F.coalesce("before", F.lit(0))
    changes = each.where("month < closed").groupBy(HOTEL, "closed", "month", "since").agg(F.sum(change).alias("change"))
    of_month = Window.partitionBy(HOTEL, "month").orderBy("since")
    months = changes.select(
        HOTEL, "month", "closed", "since", F.lead("since").over(of_month).alias("until"), F.sum("change").over(of_month).alias("revenue"),
        F.sum("change").over(of_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("current"),
    )
    # A month is compared with forecasts of itself, and a base of those of the same month in later years.
    target = F.explode(F.sequence("month", F.add_months("closed", -1), F.expr("INTERVAL 12 MONTH"))).alias("target")
    pairs = months.select("*", target).select("*", F.explode(F.array(*map(F.lit, HORIZONS))).alias("horizon"))
    pairs = pairs.withColumn("made_in", F.add_months("target", -F.col("horizon")))
    known = F.when((F.col("since") <= F.col("made_in")) & (F.col("until").isNull() | (F.col("until") > F.col("made_in"))), F.col("revenue"))
    made = pairs.groupBy(HOTEL, "made_in", "horizon", "target").agg(
        F.max(F.when(F.col("month") == F.col("target"), F.col("current"))).alias("actual"),
        F.coalesce(
            F.max(F.when(F.col("month") == F.add_months("target", -12), known)).cast("double"), F.avg(known.cast("double")), F.lit(0.0)
        ).alias("base"),
    ).where("actual IS NOT NULL").join(means, [HOTEL, "made_in"])
    forecasts = {"monthly": F.col("base") * (1.0 + base_growth), "daily": F.col("mean") * F.dayofmonth(F.last_day("target"))}
    methods = F.array(*[F.struct(F.lit(method).alias("method"), forecast.alias("forecast")) for method, forecast in forecasts.items()])
    compared = made.select(HOTEL, "horizon", "actual", F.inline(methods))
    totals = compared.groupBy(HOTEL, "method", "horizon").agg(
        F.count("*").alias("n_months"), F.sum("forecast").alias("forecast_revenue"), F.sum("actual").cast("decimal(28,2)").alias("actual_revenue"),
        F.sum(F.abs(F.col("forecast") - F.col("actual").cast("double"))).alias("error"),
    )
    return totals.select(
        HOTEL, "method", "horizon", "n_months", "forecast_revenue", "actual_revenue",
        (ratio(F.col("error"), F.col("actual_revenue")) * 100.0).alias("error_pct"),
        (ratio(F.col("forecast_revenue") - F.col("actual_revenue").cast("double"), F.col("actual_revenue")) * 100.0).alias("bias_pct"),
    )
