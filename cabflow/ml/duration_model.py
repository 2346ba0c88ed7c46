"""Trip durations, learnt from one year's taxi trips and predicted for the next year's.

The model is a linear regression of the logarithm of the minutes. Its
prediction is therefore a typical duration, always above zero, and one pass
over the trips fits it, however many there are. Inputs are what is known
when a trip is planned: neither the dropoff time nor any money.
"""

from __future__ import annotations

import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import storage
from cabflow.operators.union import union_common_columns
from cabflow.session import configure
from cabflow.sources import tables

LONGEST_MINUTES = 360.0
KNOTS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0)  # miles at which the effect of distance may bend
FARTHEST = 100.0  # miles; longer trips count as having no known distance
CODES = {"pickup_zone": 1000, "dropoff_zone": 1000, "vendor": 10, "passengers": 10, "hour": 24, "weekday": 7}  # larger codes count as unknown
TRIP_COLUMNS = ["service_type", "VendorID", "pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]


def minutes() -> Column:
    return (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 60e6


def plausible(duration: str | Column) -> Column:
    duration = F.col(duration) if isinstance(duration, str) else duration
    return (duration > 0) & (duration <= LONGEST_MINUTES)


def with_inputs(trips: DataFrame) -> DataFrame:
    """Adds the model's inputs; none is null, whatever the trip's columns hold."""
    distance = F.col("trip_distance")
    known = F.coalesce((distance > 0) & (distance <= FARTHEST), F.lit(False))
    log_miles = F.when(known, F.log(F.greatest(distance, F.lit(0.05)))).otherwise(0.0)
    bends = {f"bend_{i}": F.when(known, F.greatest(log_miles - math.log(miles), F.lit(0.0))).otherwise(0.0) for i, miles in enumerate(KNOTS)}
    codes = {"pickup_zone": F.col("PULocationID"), "dropoff_zone": F.col("DOLocationID"), "vendor": F.col("VendorID"), "passengers": F.col("passenger_count"),
             "hour": F.hour("pickup_datetime"), "weekday": F.weekday("pickup_datetime")}
    clean = {name: F.coalesce(F.when(code.between(0, CODES[name] - 1), code + 1), F.lit(0)).cast("double") for name, code in codes.items()}
    return trips.withColumns({"no_distance": (~known).cast("double"), "log_miles": log_miles, **bends, **clean})


def fit(trips: DataFrame) -> PipelineModel:
    """Fit on trips with a plausible ``minutes``; a slight penalty settles inputs that always go together."""
    encoder = OneHotEncoder(inputCols=list(CODES), outputCols=[f"{c}_is" for c in CODES], handleInvalid="keep")
    numbers = ["no_distance", "log_miles", *[f"bend_{i}" for i in range(len(KNOTS))]]
    inputs = VectorAssembler(inputCols=[*numbers, *encoder.getOutputCols()], outputCol="inputs")
    regression = LinearRegression(featuresCol="inputs", labelCol="log_minutes", predictionCol="log_predicted", regParam=1e-3, solver="normal")
    return Pipeline(stages=[encoder, inputs, regression]).fit(with_inputs(trips).withColumn("log_minutes", F.log("minutes")))


def predict(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Adds ``predicted_minutes``, above 0 and at most the longest plausible duration."""
    scored = model.transform(with_inputs(trips))
    return scored.select(*trips.columns, F.least(F.exp("log_predicted"), F.lit(LONGEST_MINUTES)).alias("predicted_minutes"))


def errors(scored: DataFrame, usual_minutes: float) -> DataFrame:
    """Mean absolute error over trips of plausible duration, beside that of always saying ``usual_minutes``."""
    actual = F.col("actual_minutes")
    return scored.where(plausible(actual)).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.abs(actual - F.col("predicted_minutes"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - usual_minutes)).alias("error_of_the_median"))


def trip_duration_model(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Learn from the trips of ``year``, store the model, and score those of the next year with the stored copy.

    The error on the scored trips is stored in table ``trip_duration_errors``.
    """
    configure(spark)
    both = union_common_columns(tables.green_trips(spark, data_dir), tables.yellow_trips(spark, data_dir), "Green", "Yellow")

    def of_year(y: int) -> DataFrame:
        span = (F.col("pickup_datetime") >= F.make_timestamp(*map(F.lit, (y, 1, 1, 0, 0, 0)))) & (
            F.col("pickup_datetime") < F.make_timestamp(*map(F.lit, (y + 1, 1, 1, 0, 0, 0))))
        return both.where(span).withColumn("minutes", minutes()).select(*TRIP_COLUMNS, "passenger_count", "minutes")

    past = of_year(year).where(plausible("minutes"))
    usual = past.agg(F.percentile_approx("minutes", 0.5)).first()[0]
    if usual is None:
        raise ValueError(f"no trip of {year} has a plausible duration to learn from")
    path = f"{storage.dataset_root(spark, data_dir)}/models/trip_duration-{uuid.uuid4().hex}"
    fit(past).write().save(path)
    scored = predict(PipelineModel.load(path), of_year(year + 1).withColumnRenamed("minutes", "actual_minutes"))
    result = scored.select(*TRIP_COLUMNS, "actual_minutes", "predicted_minutes")
    storage.store_table(errors(result, usual), spark, data_dir, "trip_duration_errors")
    return result
