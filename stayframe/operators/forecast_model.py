"""A trained forecast of daily room revenue, the step beyond the flat trailing-mean forecast.

One model serves the whole portfolio. Each hotel's daily revenue is divided
by the hotel's recent level (its mean daily revenue over 30 earlier days with
rows, lagged by half the horizon, as it would be known when forecasting), so
the model learns shape (weekday and month effects, shared by hotels) while
each hotel keeps its own level. Forecasts multiply the shape by the mean of
the last 30 days before the forecast origin. Training
runs on the daily table (one row per hotel and stay day), which grows with the
calendar and the number of hotels rather than with the number of extract
lines, with Spark MLlib's distributed linear regression.

Evaluation holds out each hotel's latest days and compares the model with the
flat forecast (the mean of the 30 days before the held-out span), in mean
absolute error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.dates import weekday_no
from stayframe.operators.stay_metrics import revenue_daily

HOTEL = "hotel_id"


def _features(daily: DataFrame) -> DataFrame:
    return daily.withColumns(
        {
            "_dow": (weekday_no(F.col("day")) - 1).cast("double"),
            "_moy": (F.month("day") - 1).cast("double"),
        }
    )


def _pipeline(reg_param: float) -> Pipeline:
    encode = OneHotEncoder(inputCols=["_dow", "_moy"], outputCols=["_dow_v", "_moy_v"], dropLast=True)
    assemble = VectorAssembler(inputCols=["_dow_v", "_moy_v"], outputCol="features")
    regress = LinearRegression(featuresCol="features", labelCol="_shape", regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[encode, assemble, regress])


LEVEL_DAYS = 30
LEVEL_LAG = 15


@dataclass
class DailyRevenueForecaster:
    """A fitted shape model; levels come from each hotel's recent history."""

    model: PipelineModel

    def predict(self, days: DataFrame, levels: DataFrame) -> DataFrame:
        """Predicted revenue for (hotel_id, day) rows, given each hotel's level (hotel_id, level)."""
        scored = self.model.transform(_features(days).join(levels, HOTEL))
        return scored.withColumn("predicted_revenue", F.col("prediction") * F.col("level")).drop(
            "_dow", "_moy", "_dow_v", "_moy_v", "features", "prediction", "level"
        )


def daily_revenue(stays: DataFrame) -> DataFrame:
    """Revenue of each hotel and realised day.

    Days after the extract that reports them hold bookings so far, not revenue; they
    would pull levels and shapes down.
    """
    realised = stays.where(F.col("day") <= F.col("snapshot_date"))
    return revenue_daily(realised).withColumn("revenue", F.col("revenue").cast("double"))


def fit_forecaster(daily: DataFrame, reg_param: float = 0.01) -> DailyRevenueForecaster:
    """Fit the shape model on daily revenue (hotel_id, day, revenue).

    Each row's level is the mean of the 30 earlier days with rows, ending
    ``LEVEL_LAG`` days before it; the window runs over the daily table, at
    most one row per hotel and calendar day.
    """
    w = Window.partitionBy(HOTEL).orderBy("day").rowsBetween(-(LEVEL_DAYS + LEVEL_LAG - 1), -LEVEL_LAG)
    train = (
        _features(daily)
        .withColumn("_level", F.avg("revenue").over(w))
        .withColumn("_n", F.count("revenue").over(w))
        .where((F.col("_n") == LEVEL_DAYS) & (F.col("_level") > 0))
        .withColumn("_shape", F.col("revenue") / F.col("_level"))
    )
    # Fitting reads the training rows several times (encoder, solver, summary);
    # they are kept for the length of the fit only.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return DailyRevenueForecaster(model=_pipeline(reg_param).fit(train))
    finally:
        train.unpersist()


def recent_level(daily: DataFrame, days: int = LEVEL_DAYS) -> DataFrame:
    """Each hotel's mean daily revenue over its latest ``days`` days with rows."""
    w = Window.partitionBy(HOTEL).orderBy(F.col("day").desc())
    return (
        daily.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= days)
        .groupBy(HOTEL)
        .agg(F.avg("revenue").alias("level"))
    )


def _rank_recent(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy(HOTEL).orderBy(F.col("day").desc())
    return daily.withColumn("_recent", F.row_number().over(w))


def evaluate(daily: DataFrame, holdout_days: int = 28, baseline_days: int = 30) -> DataFrame:
    """Held-out accuracy: per hotel, mean absolute error of the model and of the flat forecast.

    The model is fitted without each hotel's latest ``holdout_days`` days; the
    flat forecast is the mean of the ``baseline_days`` days before them.
    """
    ranked = _rank_recent(daily)
    train = ranked.where(F.col("_recent") > holdout_days).drop("_recent")
    test = ranked.where(F.col("_recent") <= holdout_days).drop("_recent")
    flat = recent_level(train, baseline_days)
    fitted = fit_forecaster(train)
    scored = fitted.predict(test, flat).join(flat.withColumnRenamed("level", "flat_revenue"), HOTEL)
    return scored.groupBy(HOTEL).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.abs(F.col("predicted_revenue") - F.col("revenue"))).alias("model_mae"),
        F.avg(F.abs(F.col("flat_revenue") - F.col("revenue"))).alias("flat_mae"),
    )


def forecast(stays: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Fit on all history, then predict each hotel's ``horizon_days`` days after its last realised day.

    Output: hotel_id, day, predicted_revenue, flat_revenue (the trailing
    30-day mean, for comparison).
    """
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    daily = daily_revenue(stays)
    fitted = fit_forecaster(daily)
    last = daily.groupBy(HOTEL).agg(F.max("day").alias("last_day"))
    level = recent_level(daily)
    future = last.select(
        HOTEL, F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day")
    )
    return (
        fitted.predict(future, level)
        .join(level.withColumnRenamed("level", "flat_revenue"), HOTEL)
        .select(HOTEL, "day", "predicted_revenue", "flat_revenue")
    )
