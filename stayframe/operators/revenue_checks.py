"""Explaining and checking monthly room revenue: what changed it between two years, and whether the ledger agrees with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.numbers import money_sum0, pct_change, ratio, round_half_even, sum0

HOTEL = "hotel_id"


def revenue_change_bridge(stays: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Per hotel and calendar month, the change of room revenue between two years in three effects that add up to it.

    Volume: more or fewer rooms at the earlier average price. Mix: the later rooms' shift
    between dearer and cheaper segments. Price: what segments charge compared with before;
    a segment that is new is compared with the earlier average price. ``stays`` is the
    current view. Only months that had ended by the hotel's latest snapshot are compared.
    """
    segments = stays.groupBy(HOTEL, "year", "month", "sous_type").agg(
        sum0(F.col("n_rooms")).alias("rooms"), money_sum0(F.col("ca_room")).alias("revenue"), F.max("snapshot_date").alias("latest")
    )
    # The delivery of the latest snapshot is the newest for all its days, so the current view always holds lines of it.
    segments = segments.withColumn("latest", F.max("latest").over(Window.partitionBy(HOTEL))).where(F.col("year").isin(before, after))
    of = lambda year, name: F.sum(F.when(F.col("year") == year, F.col(name)).otherwise(0))
    sides = segments.groupBy(HOTEL, "month", "sous_type").agg(
        of(before, "rooms").alias("r0"), of(before, "revenue").alias("v0"), of(after, "rooms").alias("r1"), of(after, "revenue").alias("v1"),
        F.max("latest").alias("latest"), F.bool_or(F.col("year") == before).alias("has0"), F.bool_or(F.col("year") == after).alias("has1"),
    )
    month = Window.partitionBy(HOTEL, "month")
    mean = F.when(F.col("all_r0") > 0, ratio(F.col("all_v0"), F.col("all_r0")))
    totals = sides.select("*", *[F.sum(c).over(month).alias(f"all_{c}") for c in ("r0", "v0", "r1", "v1")]).withColumn("mean", mean)
    price = F.when(F.col("r0") > 0, ratio(F.col("v0"), F.col("r0"))).otherwise(F.col("mean"))
    bridge = totals.groupBy(HOTEL, "month").agg(
        F.max("all_v0").cast("decimal(28,2)").alias(f"revenue_{before}"), F.max("all_v1").cast("decimal(28,2)").alias(f"revenue_{after}"),
        F.max((F.col("all_r1") - F.col("all_r0")) * F.col("mean")).alias("volume_effect"),
        F.sum(F.col("r1") * (price - F.col("mean"))).alias("mix_effect"),
        F.sum(F.when(F.col("mean").isNotNull(), F.col("v1").cast("double") - F.col("r1") * price)).alias("price_effect"),
        F.max("latest").alias("latest"), F.bool_or("has0").alias("has0"), F.bool_or("has1").alias("has1"),
    )
    ended = F.last_day(F.make_date(F.lit(after), F.col("month"), F.lit(1))) <= F.col("latest")
    return bridge.where(F.col("has0") & F.col("has1") & ended).select(
        HOTEL, "month", f"revenue_{before}", f"revenue_{after}",
        *[round_half_even(F.col(c), 2).alias(c) for c in ("volume_effect", "mix_effect", "price_effect")],
    )


def ledger_stay_reconciliation(ledger_months: DataFrame, stays: DataFrame) -> DataFrame:
    """Revenue of each hotel and month in the merged ledger against the current extracts, months on one side only included.

    ``stays`` is the current view with ``ca_total``, revenue including extras. A month counts
    as closed once the hotel's latest snapshot reaches its end; until then the extracts hold only part of it.
    """
    extracts = stays.groupBy(HOTEL, F.trunc("day", "month").alias("month_start")).agg(
        money_sum0(F.col("ca_total")).alias("extract_revenue"), F.max("snapshot_date").alias("latest"), F.lit(True).alias("in_extracts")
    )
    ledger = ledger_months.select(HOTEL, "month_start", F.col("revenue").alias("ledger_revenue"), F.lit(True).alias("in_ledger"))
    both = ledger.join(extracts, [HOTEL, "month_start"], "full").withColumn("latest", F.max("latest").over(Window.partitionBy(HOTEL)))
    found_in = F.when(F.col("in_extracts").isNull(), "ledger").when(F.col("in_ledger").isNull(), "extracts").otherwise("both")
    return both.select(
        HOTEL, "month_start", found_in.alias("found_in"),
        F.coalesce(F.last_day("month_start") <= F.col("latest"), F.lit(False)).alias("month_closed"),
        "ledger_revenue", "extract_revenue",
        (F.col("ledger_revenue") - F.col("extract_revenue").cast("double")).alias("difference"),
        pct_change(F.col("ledger_revenue"), F.col("extract_revenue")).alias("difference_pct"),
    )
