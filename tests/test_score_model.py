"""The review score model on held-out offers, against always predicting the mean."""

import math
import os

from pyspark.sql import functions as F

from jobsift.operators import companies, score_model
from jobsift.sources.tables import Tables
from tests.conftest import data_root


def test_held_out_error_not_worse_than_the_mean(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.1"))
    offers = companies.resolve_company_ids(t.positions, t.company_ratings)
    feats = score_model.offer_features(offers, t.company_ratings)
    scored = t.assessed_scores.where(F.col("value").isNotNull() & F.col("position_id").isNotNull())
    train_ids, test_ids = scored.randomSplit([0.8, 0.2], seed=11)
    model = score_model.fit_scores(feats, train_ids)
    test = feats.join(test_ids.select("position_id", F.col("value").cast("double").alias("y")),
                      "position_id")
    pred = score_model.predict_scores(model, test)
    mean = train_ids.agg(F.avg("value")).first()[0]
    row = pred.agg(F.avg((F.col("predicted_score") - F.col("y")) ** 2).alias("m"),
                   F.avg((F.lit(mean) - F.col("y")) ** 2).alias("b"),
                   F.min("predicted_score").alias("lo"), F.max("predicted_score").alias("hi")).first()
    assert 0.0 <= row["lo"] and row["hi"] <= 5.0
    assert math.sqrt(row["m"]) <= math.sqrt(row["b"]) * 1.05
