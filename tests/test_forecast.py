"""The cancellation model ranks held-out flights better than chance."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from compare import data_root
from skyledger import jobs


def test_held_out_flights_are_ranked_above_chance(spark):
    d = os.path.join(data_root(), "sf0.01")
    out = jobs.cancellation_forecast(spark, d).cache()
    assert out.where("cancel_probability is null or cancel_probability < 0 or cancel_probability > 1").count() == 0
    assert out.count() == jobs.dds_flights(spark, d).where("cancelled_flg in (0, 1)").count()
    rate, predicted = out.selectExpr("avg(cancelled_flg)", "avg(cancel_probability)").first()
    assert abs(predicted - rate) < 0.2 * rate
    test = out.where("split = 'test'").selectExpr("cast(cancelled_flg as double) label", "cancel_probability")
    ev = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label")
    assert ev.evaluate(test) > 0.55
    out.unpersist()
