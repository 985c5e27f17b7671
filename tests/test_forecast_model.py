"""The trained daily revenue forecast: held-out accuracy against the flat forecast, and its shape."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stayframe.operators import forecast_model as fm
from stayframe.plans import stays as sq


def test_model_beats_flat_forecast_on_held_out_days(spark, data_root):
    daily = fm.daily_revenue(sq.current(spark, f"{data_root}/sf0.01"))
    scores = fm.evaluate(daily, holdout_days=28).agg(
        F.sum("model_mae").alias("model"), F.sum("flat_mae").alias("flat"), F.count(F.lit(1)).alias("n")
    ).first()
    assert scores.n > 0
    assert scores.model < scores.flat


def test_forecast_covers_each_hotel_horizon(spark, data_root):
    cur = sq.current(spark, f"{data_root}/sf0.001")
    out = fm.forecast(cur, horizon_days=30)
    per_hotel = out.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first")).collect()
    realised = cur.where("day <= snapshot_date")
    last = {r.hotel_id: r.last for r in realised.groupBy("hotel_id").agg(F.max("day").alias("last")).collect()}
    assert per_hotel and all(r.n == 30 for r in per_hotel)
    assert all((r.first - last[r.hotel_id]).days == 1 for r in per_hotel)
    assert out.where(F.col("predicted_revenue").isNull()).count() == 0


def test_partly_booked_days_are_left_out(spark):
    taken = dt.date(2025, 6, 1)
    stays = spark.createDataFrame(
        [(1, taken, taken, Decimal(500)), (1, taken + dt.timedelta(1), taken, Decimal(20))],
        "hotel_id long, day date, snapshot_date date, ca_room decimal(18,2)",
    )
    assert [(r.day, r.revenue) for r in fm.daily_revenue(stays).collect()] == [(taken, 500.0)]
