"""Cancellation risk of a flight from its origin weather, airport and season.

A Spark ML pipeline over the flights with the weather in force at their
scheduled departure, which is known before the outcome is: missing weather values are imputed
with training means, the origin airport and the month are one-hot encoded,
and a logistic regression is fitted without class weights, so its scores are
probabilities: their mean is the cancellation rate.  Training and scoring are distributed (tree aggregation of the
gradient); nothing but the fitted coefficients reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timeparts import at_clock, hour_of
from skyledger.operators.broadcast import small_side
from skyledger.plans.dashboard import snow_flag

NUMERIC = ["temperature", "pressure", "wind_speed", "visibility"]


def reports_per_hour(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """``(origin_code, hour, reports)``: station reports per airport in the clock hour before ``hour``.

    Stations send extra special reports during storms, so their number is a
    storm signal the single report in force does not carry.  Counting the hour
    before keeps out reports that come after the departure.
    """
    dim = small_side(airports.select("airport_rk", F.col("airport_iata_code").alias("origin_code")))
    following = hour_of("local_time") + F.make_dt_interval(hours=F.lit(1))
    per = weather.groupBy("airport_rk", following.alias("hour")).agg(F.count("*").cast("double").alias("reports"))
    return per.join(dim, "airport_rk").drop("airport_rk")


def _has(col: str, *words: str):
    c = F.upper(F.coalesce(F.col(col), F.lit("")))
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out.cast("double")


def features(weather_flights_asof: DataFrame, hourly_reports: DataFrame | None = None) -> DataFrame:
    """Model inputs of flights whose cancellation flag is known."""
    f = weather_flights_asof.where(F.col("cancelled_flg").isin(0, 1))
    hour = F.substring("sched_dep_tm", 1, 2).cast("int") % 24
    f = f.withColumn("dep_hour", F.coalesce(hour, F.lit(-1)))
    if hourly_reports is not None:
        f = f.withColumn("hour", hour_of(at_clock("flight_dt", "sched_dep_tm"))).join(hourly_reports, ["origin_code", "hour"], "left")
    else:
        f = f.withColumn("reports", F.lit(None).cast("double"))
    return f.select(
        "flight_rk", "origin_code", "flight_dt",
        F.col("cancelled_flg").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        snow_flag("weather_phenomena").cast("double").alias("snow"),
        F.coalesce(F.month("flight_dt"), F.lit(0)).cast("double").alias("month"),
        F.col("dep_hour").cast("double").alias("dep_hour"),
        F.coalesce(F.col("reports"), F.lit(0.0)).alias("reports"),
        _has("weather_phenomena", "TS", "THUNDER").alias("thunder"),
        _has("weather_phenomena", "FG", "FOG").alias("fog"),
        _has("weather_phenomena", "FZ", "FREEZING").alias("freezing"),
        F.col("weather_time").isNull().cast("double").alias("no_weather"),
        F.coalesce(F.col("origin_code"), F.lit("?")).alias("origin"),
    )


def pipeline() -> Pipeline:
    imputed = [f"{c}_i" for c in NUMERIC]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCol="origin", outputCol="origin_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["origin_ix", "month", "dep_hour_ix"], outputCols=["origin_oh", "month_oh", "hour_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, "snow", "thunder", "fog", "freezing", "reports", "no_weather", "origin_oh", "month_oh", "hour_oh"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label",
                           regParam=0.01, elasticNetParam=0.0, maxIter=50),
    ])


def _prepare(df: DataFrame) -> DataFrame:
    return df.withColumn("dep_hour_ix", F.col("dep_hour") + 1)


def fit(train: DataFrame) -> PipelineModel:
    return pipeline().fit(_prepare(train))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(_prepare(df))
    return out.withColumn("cancel_probability", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored)


def cancellation_forecast(
    weather_flights_asof: DataFrame,
    hourly_reports: DataFrame | None = None,
    test_share: float = 0.2,
    seed: int = 7,
    held_out: Column | None = None,
) -> DataFrame:
    """Every decided flight with its predicted cancellation probability.

    The model is fitted on the flights that are not ``held_out``, a condition
    on flight_rk, origin_code or flight_dt; the ``split`` column tells the
    training rows from the held-out ones on which the model's quality is
    judged.  By default a pseudo-random ``test_share`` is held out.  A
    flight's side is then drawn from a hash of its key and ``seed``, so it
    does not depend on how the rows are partitioned, and a recomputed
    partition lands its rows on the same side.
    """
    # Written once to the checkpoint folder, so the split, the fit and the
    # scoring all see the same rows and none recomputes the as-of join.
    data = features(weather_flights_asof, hourly_reports).checkpoint()
    draw = F.pmod(F.xxhash64(F.col("flight_rk"), F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    held_out = draw < F.lit(test_share) if held_out is None else held_out
    train, test = data.where(~held_out), data.where(held_out)
    model = fit(train)
    parts = [score(model, train).withColumn("split", F.lit("train")),
             score(model, test).withColumn("split", F.lit("test"))]
    out = parts[0].unionByName(parts[1])
    return out.select(
        "flight_rk", "origin_code", "flight_dt", F.col("label").cast("int").alias("cancelled_flg"),
        "cancel_probability", "split",
    )


def calibration(forecast: DataFrame, bins: int = 20) -> DataFrame:
    """Predicted and observed cancellation rate of the held-out flights, per bin of the probability.

    Where the two agree in every bin, a probability can be taken at its word.
    """
    number = F.least(F.floor(F.col("cancel_probability") * bins), F.lit(bins - 1)).cast("int")
    return forecast.where("split = 'test'").groupBy(number.alias("bin")).agg(
        F.count("*").alias("flight_count"), F.sum("cancelled_flg").alias("cancel_count"),
        F.avg("cancel_probability").alias("mean_predicted"), F.avg("cancelled_flg").alias("observed_rate"))
