"""Comparing extracts with each other: changes, booking pace, overlap, re-deliveries, quality.

Deliveries of a hotel are ordered by (snapshot_date, received_at, file_id).
Per-delivery tables here are first aggregated to one row per delivery and day
(or month), so windows over deliveries never hold raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.dates import parse_day_text, strip_ws, year_month
from stayframe.functions.numbers import money_sum0, ratio, sum0
from stayframe.sources.deliveries import classify_deliveries

HOTEL = "hotel_id"
ORDER = ["snapshot_date", "received_at", "file_id"]


def _delivery_window(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in ORDER])


def snapshot_changes(stays: DataFrame) -> DataFrame:
    """Rooms and revenue change per stay day and segment between consecutive extracts.

    Compares each delivery with the hotel's previous one on the days both
    hold; a segment missing on one side counts 0 there. Unchanged rows are
    left out.

    Every (delivery, day, segment) sum is emitted twice: once for its own
    delivery and once as the "previous" side of the hotel's next delivery.
    One shuffle on (delivery pair, day) then brings both sides together, and
    the days-both-hold test is a window on that same clustering. Only the
    delivery order (one row per delivery) is computed apart.
    """
    kept = stays.where(F.col("type").isNotNull() & F.col("sous_type").isNotNull())
    deliveries = kept.select(HOTEL, *ORDER).distinct()
    order = deliveries.select(
        "file_id",
        F.lead("file_id").over(_delivery_window(HOTEL)).alias("next_file_id"),
        F.lag("file_id").over(_delivery_window(HOTEL)).alias("previous_file_id"),
    )
    seg = kept.groupBy(HOTEL, "file_id", "day", "type", "sous_type").agg(
        sum0(F.col("n_rooms")).alias("rooms"), money_sum0(F.col("ca_room")).alias("revenue")
    )
    # A delivery's own side carries its predecessor; as the previous side of the
    # next delivery, the predecessor is the delivery itself.
    sides = seg.join(order, "file_id").select(
        HOTEL,
        "day",
        "type",
        "sous_type",
        F.explode(
            F.array(
                F.struct(
                    F.col("file_id").alias("pair_id"), F.col("previous_file_id"), F.lit(True).alias("is_cur"),
                    "rooms", "revenue",
                ),
                F.struct(
                    F.col("next_file_id").alias("pair_id"), F.col("file_id").alias("previous_file_id"),
                    F.lit(False).alias("is_cur"), "rooms", "revenue",
                ),
            )
        ).alias("s"),
    ).select(HOTEL, "day", "type", "sous_type", "s.*").where(F.col("pair_id").isNotNull())
    zero_money = F.lit(0).cast("decimal(28,2)")
    paired = (
        sides.repartition("pair_id", "day")
        .groupBy("pair_id", "day", "type", "sous_type")
        .agg(
            F.first(HOTEL).alias(HOTEL),
            F.max("previous_file_id").alias("previous_file_id"),
            F.max("is_cur").alias("in_cur"),
            F.max(~F.col("is_cur")).alias("in_prev"),
            sum0(F.when(F.col("is_cur"), F.col("rooms"))).alias("cur_rooms"),
            sum0(F.when(~F.col("is_cur"), F.col("rooms"))).alias("prev_rooms"),
            F.coalesce(F.sum(F.when(F.col("is_cur"), F.col("revenue"))), zero_money).alias("cur_revenue"),
            F.coalesce(F.sum(F.when(~F.col("is_cur"), F.col("revenue"))), zero_money).alias("prev_revenue"),
        )
    )
    day_w = Window.partitionBy("pair_id", "day")
    both = paired.withColumns(
        {"_cur_day": F.max("in_cur").over(day_w), "_prev_day": F.max("in_prev").over(day_w)}
    ).where(F.col("_cur_day") & F.col("_prev_day"))
    out = both.select(
        HOTEL,
        F.col("pair_id").alias("file_id"),
        "previous_file_id",
        "day",
        "type",
        "sous_type",
        (F.col("cur_rooms") - F.col("prev_rooms")).cast("bigint").alias("rooms_delta"),
        (F.col("cur_revenue") - F.col("prev_revenue")).cast("decimal(28,2)").alias("revenue_delta"),
    )
    return out.where((F.col("rooms_delta") != 0) | (F.col("revenue_delta") != 0))


def pickup_pace(stays: DataFrame) -> DataFrame:
    """Rooms and revenue on the books for future stay months at each extract, and the pick-up.

    Pick-up compares with the hotel's previous delivery holding future lines for
    the same stay month.
    """
    future = stays.where(F.col("day") > F.col("snapshot_date")).withColumn("year_month", year_month(F.col("day")))
    otb = future.groupBy(HOTEL, "file_id", "snapshot_date", "received_at", "year_month").agg(
        sum0(F.col("n_rooms")).alias("otb_rooms"), money_sum0(F.col("ca_room")).alias("otb_revenue")
    )
    prev = F.lag("otb_rooms").over(_delivery_window(HOTEL, "year_month"))
    return otb.select(
        HOTEL, "file_id", "snapshot_date", "year_month", "otb_rooms", "otb_revenue",
        (F.col("otb_rooms") - prev).cast("bigint").alias("pickup_rooms"),
    )


def extract_overlap_audit(stays: DataFrame) -> DataFrame:
    """How much stacking overlapping extracts overstates rooms and revenue against the current view.

    One pass: lines are summed per hotel, day and delivery before the (hotel, day)
    window flags the current ones, so no task sorts lines; then they are summed per
    hotel and day, then per hotel. The later aggregations run on data already
    clustered by hotel and day.
    """
    w = Window.partitionBy(HOTEL, "day")
    sums = stays.groupBy(HOTEL, "day", *ORDER).agg(sum0(F.col("n_rooms")).alias("n_rooms"), money_sum0(F.col("ca_room")).alias("ca_room"))
    flagged = sums.withColumn(
        "_current", F.col("file_id") == F.max(F.struct(*ORDER)).over(w).getField("file_id")
    )
    per_file = flagged.groupBy(HOTEL, "day", "file_id").agg(
        sum0(F.col("n_rooms")).alias("rooms"),
        money_sum0(F.col("ca_room")).alias("revenue"),
        F.max("_current").alias("current"),
    )
    per_day = per_file.groupBy(HOTEL, "day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("rooms").alias("rooms"),
        F.sum("revenue").alias("revenue"),
        sum0(F.when(F.col("current"), F.col("rooms"))).alias("cur_rooms"),
        money_sum0(F.when(F.col("current"), F.col("revenue"))).alias("cur_revenue"),
    )
    per_hotel = per_day.groupBy(HOTEL).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("n_files") >= 2, True)).alias("n_days_overlap"),
        F.sum("rooms").cast("bigint").alias("stacked_rooms"),
        F.sum("cur_rooms").cast("bigint").alias("current_rooms"),
        F.sum("revenue").cast("decimal(28,2)").alias("stacked_revenue"),
        F.sum("cur_revenue").cast("decimal(28,2)").alias("current_revenue"),
    )
    n_deliveries = per_file.select(HOTEL, "file_id").distinct().groupBy(HOTEL).agg(
        F.count(F.lit(1)).alias("n_deliveries")
    )
    return per_hotel.join(n_deliveries, HOTEL).select(
        HOTEL,
        "n_deliveries",
        "n_days",
        "n_days_overlap",
        "stacked_rooms",
        "current_rooms",
        (F.col("stacked_rooms") - F.col("current_rooms")).cast("bigint").alias("rooms_overcount"),
        "stacked_revenue",
        "current_revenue",
    )


LINE_COLUMNS = [
    "hotel_id", "source_file", "day", "type_0", "type_1", "sous_type", "nbre_ch", "nbre_clients",
    "ca_chambre", "room_pm", "pm_total_chambre", "ca_total", "nb_ch_facturees", "pct_ca",
]


def _line_hash(cols: list[str], salt: str) -> Column:
    """64-bit hash of a line; null positions are hashed too, so (null, 'x') differs from ('x', null)."""
    nulls = F.array(*[F.col(c).isNull() for c in cols])
    return F.xxhash64(F.lit(salt), nulls, *[F.col(c) for c in cols])


def _fingerprint(cols: list[str]) -> list[Column]:
    """Order-free multiset fingerprint: 32-bit halves of two salted hashes, summed, plus the count.

    Summing halves (not whole 64-bit values) cannot overflow for fewer than 2**31
    lines, and repeated lines count as often as they occur.
    """
    out = [F.count(F.lit(1)).alias("fp_n")]
    for salt in ("a", "b"):
        h = _line_hash(cols, salt)
        out.append(F.sum(F.shiftrightunsigned(h, 32)).alias(f"fp_{salt}_hi"))
        out.append(F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"fp_{salt}_lo"))
    return out


FP_COLUMNS = ["fp_n", "fp_a_hi", "fp_a_lo", "fp_b_hi", "fp_b_lo"]


def redelivery_detection(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Deliveries re-sent with identical content, each pointed at the first delivery.

    Copies share hotel and file name and hold the same lines as a multiset
    (every column but file_id). Each delivery is reduced to a 128-bit multiset
    fingerprint plus its line count in one aggregation, so comparing deliveries
    never moves their lines.
    """
    fp = rows.groupBy("file_id").agg(*_fingerprint(LINE_COLUMNS))
    named = files.where(F.col("file_name").isNotNull()).select("file_id", HOTEL, "file_name", "received_at")
    cand = named.join(fp, "file_id")
    group = [HOTEL, "file_name", *FP_COLUMNS]
    w = Window.partitionBy(*group)
    return (
        cand.withColumn("n_copies", F.count(F.lit(1)).over(w))
        .withColumn("original_file_id", F.min(F.struct("received_at", "file_id")).over(w).getField("file_id"))
        .where(F.col("n_copies") >= 2)
        .select("file_id", HOTEL, "original_file_id", F.col("n_copies").cast("bigint").alias("n_copies"))
    )


def extract_quality_report(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per delivery: acceptance and counts of faulty lines.

    Lines are first grouped by a 128-bit hash of their full content with a count,
    which yields the repeats. A task so holds a few numbers for each line, not its texts.
    """
    type_blank = F.col("type_1").isNull() | (F.length(strip_ws(F.col("type_1"))) == 0)
    negative = (F.col("nbre_ch") < 0) | (F.col("ca_chambre") < 0)
    grouped = rows.groupBy("file_id", *[_line_hash(LINE_COLUMNS, salt).alias(f"_{salt}") for salt in ("a", "b")]).agg(
        F.count(F.lit(1)).alias("c"), F.max(parse_day_text(F.col("day"))).alias("_day"),
        F.max(type_blank).alias("_blank"), F.max(F.coalesce(negative, F.lit(False))).alias("_negative"),
    )
    ok = F.col("_day").isNotNull()
    per_file = grouped.groupBy("file_id").agg(
        F.sum("c").alias("n_lines"),
        sum0(F.when(~ok, F.col("c"))).alias("n_bad_day"),
        sum0(F.when(ok & F.col("_blank"), F.col("c"))).alias("n_null_type"),
        sum0(F.when(ok & F.col("_negative"), F.col("c"))).alias("n_negative"),
        sum0(F.when(ok, F.col("c") - 1)).alias("n_repeated"),
        F.min("_day").alias("min_day"),
        F.max("_day").alias("max_day"),
    )
    zero = F.lit(0).cast("bigint")
    return classify_deliveries(files).join(per_file, "file_id", "left").select(
        "file_id",
        HOTEL,
        "accepted",
        F.coalesce(F.col("n_lines"), zero).alias("n_lines"),
        F.coalesce(F.col("n_bad_day"), zero).alias("n_bad_day"),
        F.coalesce(F.col("n_null_type"), zero).alias("n_null_type"),
        F.coalesce(F.col("n_negative"), zero).alias("n_negative"),
        F.coalesce(F.col("n_repeated"), zero).alias("n_repeated"),
        "min_day",
        "max_day",
    )


def booking_pace_to_actual(stays: DataFrame) -> DataFrame:
    """How much of each stay month's final revenue was on the books at each extract, and how early.

    For every delivery and stay month after its snapshot, on-the-books rooms and
    revenue (lines dated after the snapshot) are set against the month's actual
    figures in the current view; ``months_ahead`` counts calendar months from
    the snapshot month to the stay month. Months whose newest figures still hold
    bookings for later days have no final figures yet and are left out. One aggregation per (hotel, month,
    delivery) yields both sides; the month's actual is then summed over its
    deliveries by a window keyed by hotel and month.
    """
    w_day = Window.partitionBy(HOTEL, "day")
    flagged = stays.withColumns(
        {
            "_current": F.col("file_id") == F.max(F.struct(*ORDER)).over(w_day).getField("file_id"),
            "_future": F.col("day") > F.col("snapshot_date"),
            "year_month": year_month(F.col("day")),
        }
    )
    per = flagged.groupBy(HOTEL, "year_month", "file_id", "snapshot_date").agg(
        F.count(F.when(F.col("_future"), True)).alias("_n_future"),
        F.min("day").alias("_month_day"),
        sum0(F.when(F.col("_future"), F.col("n_rooms"))).alias("otb_rooms"),
        money_sum0(F.when(F.col("_future"), F.col("ca_room"))).alias("otb_revenue"),
        sum0(F.when(F.col("_current"), F.col("n_rooms"))).alias("_cur_rooms"),
        money_sum0(F.when(F.col("_current"), F.col("ca_room"))).alias("_cur_revenue"),
        F.count(F.when(F.col("_current") & F.col("_future"), True)).alias("_n_open"),
    )
    w_month = Window.partitionBy(HOTEL, "year_month")
    with_actual = per.withColumns(
        {
            "actual_rooms": F.sum("_cur_rooms").over(w_month).cast("bigint"),
            "actual_revenue": F.sum("_cur_revenue").over(w_month).cast("decimal(28,2)"),
            "_n_open": F.sum("_n_open").over(w_month),
        }
    ).where((F.col("_n_future") > 0) & (F.col("_n_open") == 0))
    months_ahead = (F.year("_month_day") * 12 + F.month("_month_day")) - (
        F.year("snapshot_date") * 12 + F.month("snapshot_date")
    )
    return with_actual.select(
        HOTEL,
        "file_id",
        "snapshot_date",
        "year_month",
        months_ahead.cast("int").alias("months_ahead"),
        "otb_rooms",
        "otb_revenue",
        "actual_rooms",
        "actual_revenue",
        (ratio(F.col("otb_revenue"), F.col("actual_revenue")) * 100.0).alias("revenue_share_pct"),
    )
