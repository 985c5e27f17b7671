"""The rest of a budget year from what is known now: nights sold, bookings on the books, and pick-up still to come.

Pick-up is learned from earlier extracts. Of every month that has ended since, the rooms
and revenue on the books so many months ahead are set against the final figures, both in
proportion to what the hotel usually makes in that time of year. One straight line for each
lead time, common to all hotels, tells how much the bookings of a month to come will grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.numbers import money_sum0, ratio, sum0
from stayframe.operators.snapshots import ORDER

HOTEL = "hotel_id"
#: Months ahead that extracts are compared with final figures.
LEADS = 12
_TYPES = {"rooms": "bigint", "revenue": "decimal(28,2)"}


def _by_day(stays: DataFrame) -> DataFrame:
    """Rooms and revenue that each delivery gives each stay day."""
    return stays.groupBy(HOTEL, *ORDER, "day").agg(sum0(F.col("n_rooms")).alias("rooms"), money_sum0(F.col("ca_room")).alias("revenue"))


def _months(by_day: DataFrame) -> DataFrame:
    """Per hotel and month the days of the current view, at most 31, and ``latest``, the hotel's last snapshot date."""
    newest = F.max_by(F.struct("day", "rooms", "revenue"), F.struct(*ORDER)).alias("newest")
    current = by_day.groupBy(HOTEL, "day").agg(newest, F.max("snapshot_date").alias("latest"))
    months = current.groupBy(HOTEL, F.trunc("day", "month").alias("month_start")).agg(F.collect_list("newest").alias("days"), F.max("latest").alias("latest"))
    return months.withColumn("latest", F.max("latest").over(Window.partitionBy(HOTEL)))


def _total(name: str, after: Column | None = None, until: Column | None = None) -> Column:
    """A month's rooms or revenue on the days after or up to a date, 0 without any."""
    inside = lambda d: d["day"] > after if after is not None else d["day"] <= until if until is not None else F.lit(True)
    add = lambda total, d: (total + d[name]).cast(_TYPES[name])
    return F.coalesce(F.aggregate(F.filter("days", inside), F.lit(0).cast(_TYPES[name]), add), F.lit(0).cast(_TYPES[name]))


def _usual(final: DataFrame) -> DataFrame:
    """Per hotel what a day usually brings: by calendar month, and over all months for those that it has not seen."""
    per_month = final.groupBy(HOTEL, F.month("month_start").alias("month")).agg(
        *[F.sum(_total(name)).cast("double").alias(name) for name in _TYPES], F.sum(F.dayofmonth(F.last_day("month_start"))).alias("n_days")
    )
    daily = F.struct(*[(F.col(name) / F.col("n_days")).alias(name) for name in _TYPES])
    return per_month.groupBy(HOTEL).agg(
        F.map_from_entries(F.collect_list(F.struct("month", daily))).alias("by_month"),
        *[(F.sum(name) / F.sum("n_days")).alias(f"usual_{name}") for name in _TYPES],
    )


def _with_expected(rows: DataFrame, usual: DataFrame, since: str) -> DataFrame:
    """Add what the month's days after ``since`` usually bring, and how many months ahead of that date the month is."""
    left = F.least(F.datediff(F.last_day("month_start"), F.col(since)), F.dayofmonth(F.last_day("month_start")))
    daily = lambda name: F.coalesce(F.try_element_at("by_month", F.month("month_start"))[name], F.col(f"usual_{name}"))
    return rows.join(usual, HOTEL, "left").select(
        *rows.columns, *[(daily(name) * left).alias(f"expected_{name}") for name in _TYPES],
        F.months_between("month_start", F.trunc(since, "month")).cast("int").alias("lead"),
    )


def _examples(by_day: DataFrame, final: DataFrame) -> DataFrame:
    """Per delivery that looks ahead and final month: what was on the books for the days to come, and what these brought."""
    ahead = by_day.where("day > snapshot_date")
    on_books = ahead.groupBy(HOTEL, "file_id", F.trunc("day", "month").alias("month_start")).agg(*[F.sum(name).cast("double").alias(f"otb_{name}") for name in _TYPES])
    months = F.transform(F.sequence(F.lit(0), F.lit(LEADS - 1)), lambda i: F.add_months(F.trunc("snapshot_date", "month"), i))
    pairs = ahead.select(HOTEL, "file_id", "snapshot_date").distinct().withColumn("month_start", F.explode(months))
    met = pairs.where(F.last_day("month_start") > F.col("snapshot_date")).join(final, [HOTEL, "month_start"])
    brought = met.select(HOTEL, "file_id", "snapshot_date", "month_start", *[_total(name, after=F.col("snapshot_date")).cast("double").alias(f"final_{name}") for name in _TYPES])
    return brought.join(on_books, [HOTEL, "file_id", "month_start"], "left").na.fill(0.0, [f"otb_{name}" for name in _TYPES])


def _growth(examples: DataFrame) -> DataFrame:
    """Per lead time the line from bookings to final figures, both as shares of what is usual."""
    share = lambda of, name: ratio(F.col(f"{of}_{name}"), F.col(f"expected_{name}"))
    lines = []
    for name in _TYPES:
        final, booked = share("final", name), share("otb", name)
        slope = F.regr_slope(final, booked)
        # Without any spread in the bookings they simply grow by the usual amount.
        lines += [F.coalesce(slope, F.lit(1.0)).alias(f"slope_{name}"), F.coalesce(F.when(slope.isNotNull(), F.regr_intercept(final, booked)), F.avg(final - booked)).alias(f"base_{name}")]
    return examples.groupBy("lead").agg(*lines)


def _with_pickup(rows: DataFrame, growth: DataFrame) -> DataFrame:
    """Add the pick-up that the lines foresee.

    So far ahead that there is no line, a month is expected to bring what is usual; a hotel without final months gets 0.
    """
    base, slope = (lambda name: F.coalesce(f"base_{name}", F.lit(1.0))), (lambda name: F.coalesce(f"slope_{name}", F.lit(0.0)))
    grown = lambda name: base(name) * F.col(f"expected_{name}") + (slope(name) - 1) * F.col(f"otb_{name}").cast("double")
    return rows.join(F.broadcast(growth), "lead", "left").select(  # one row for each lead time
        *rows.columns, *[F.coalesce(grown(name), F.lit(0.0)).alias(f"pickup_{name}") for name in _TYPES]
    )


def budget_reforecast(stays: DataFrame, budgets: DataFrame, year: int = 2025) -> DataFrame:
    """Per hotel, the months of ``year`` that end after its latest snapshot: sold, booked and expected rooms and revenue.

    ``stays`` are the lines of all deliveries, ``budgets`` the latest stored ones. A month is
    listed whether or not it has bookings; pick-up may be negative where bookings usually shrink.
    """
    by_day = _by_day(stays)
    months = _months(by_day)
    final = months.where(F.last_day("month_start") <= F.col("latest"))
    usual = _usual(final)
    growth = _growth(_with_expected(_examples(by_day, final), usual, "snapshot_date"))

    starts = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.make_date(F.lit(year), m, F.lit(1)))
    wanted = months.groupBy(HOTEL).agg(F.max("latest").alias("snapshot_date")).withColumn("month_start", F.explode(starts))
    known = wanted.where(F.last_day("month_start") > F.col("snapshot_date")).join(months.drop("latest"), [HOTEL, "month_start"], "left")
    until = F.col("snapshot_date")
    sums = [c for name in _TYPES for c in (_total(name, until=until).alias(f"actual_{name}"), _total(name, after=until).alias(f"otb_{name}"))]
    forecast = _with_pickup(_with_expected(known.select(HOTEL, "month_start", "snapshot_date", *sums), usual, "snapshot_date"), growth)
    total = lambda name: (F.col(f"actual_{name}") + F.col(f"otb_{name}")).cast("double") + F.col(f"pickup_{name}")
    budget = budgets.where(F.col("year") == year).select(HOTEL, "month", "budget_revenue")
    return forecast.withColumn("month", F.month("month_start")).join(budget, [HOTEL, "month"], "left").select(
        HOTEL, "month", "snapshot_date", "actual_rooms", "actual_revenue", "otb_rooms", "otb_revenue", "pickup_rooms", "pickup_revenue",
        total("rooms").alias("forecast_rooms"), total("revenue").alias("forecast_revenue"), "budget_revenue",
    )


def reforecast_errors(stays: DataFrame, held_back: int = 3) -> DataFrame:
    """How far off the forecast is, by months ahead, on each hotel's last ``held_back`` final months, which it has not learned from.

    Columns: ``lead``, ``n_forecasts``, and for rooms and revenue the mean absolute error of
    the forecast and that of the bookings alone, both as a share of the mean final figure.
    """
    by_day = _by_day(stays)
    months = _months(by_day)
    final = months.where(F.last_day("month_start") <= F.col("latest"))
    first_held = F.add_months(F.trunc(F.date_add("latest", 1), "month"), -held_back)
    learned, held = final.where(F.col("month_start") < first_held), final.where(F.col("month_start") >= first_held)
    usual = _usual(learned)
    growth = _growth(_with_expected(_examples(by_day, learned), usual, "snapshot_date"))
    tried = _with_pickup(_with_expected(_examples(by_day, held), usual, "snapshot_date"), growth)
    errors = []
    for name in _TYPES:
        missing = F.col(f"final_{name}") - F.col(f"otb_{name}")
        size = F.avg(f"final_{name}")
        errors += [ratio(F.avg(F.abs(missing - F.col(f"pickup_{name}"))), size).alias(f"{name}_error"), ratio(F.avg(F.abs(missing)), size).alias(f"{name}_error_of_bookings")]
    return tried.groupBy("lead").agg(F.count("*").alias("n_forecasts"), *errors)
