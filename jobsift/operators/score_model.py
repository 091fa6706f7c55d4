"""A model of the person's review scores, to rank shortlisted offers not yet scored.

Features are what the person sees when scoring: the description tags, the inferred
seniority, the board and the rating of the offer's company. A regularised linear
regression is fitted with Spark ML, whose training passes are distributed
aggregations, and its predictions are clipped to the 0-5 score range.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.clean import DESCRIPTION_TAGS, description_tags, seniority

TAGS = sorted({tag for _, tag in DESCRIPTION_TAGS})


def offer_features(offers: DataFrame, companies: DataFrame) -> DataFrame:
    """Model inputs per offer; ``company_id`` is expected resolved."""
    tags = F.split(F.coalesce(F.col("k_words_desc"), description_tags(F.col("description"))), ",")
    ratings = companies.select("company_id", F.col("score").cast("double").alias("_company_score"))
    out = (offers.join(ratings, "company_id", "left")
           .withColumn("_tags", tags)
           .withColumn("seniority", seniority(F.col("title"), F.col("description")))
           .withColumn("board", F.coalesce(F.col("source_name"), F.lit("unknown")))
           .withColumn("has_company_score", F.col("_company_score").isNotNull().cast("double"))
           .withColumn("company_score", F.coalesce(F.col("_company_score"), F.lit(0.0))))
    for t in TAGS:
        out = out.withColumn(f"tag_{t}", F.array_contains("_tags", t).cast("double"))
    return out.drop("_tags", "_company_score")


def score_pipeline() -> Pipeline:
    cats = ["seniority", "board"]
    return Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["has_company_score", "company_score"]
                        + [f"tag_{t}" for t in TAGS], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1,
                         elasticNetParam=0.0, maxIter=50),
    ])


def fit_scores(features: DataFrame, scores: DataFrame) -> PipelineModel:
    """Fit on offers with a non-NULL stored score."""
    labelled = (features.join(scores.where(F.col("value").isNotNull())
                              .select("position_id", F.col("value").cast("double").alias("label")),
                              "position_id"))
    return score_pipeline().fit(labelled)


def predict_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    pred = model.transform(features)
    return pred.withColumn("predicted_score",
                           F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(5.0)))
