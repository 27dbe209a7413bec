"""A price model for clean listings, trained and applied with Spark ML.

Features: make, model and city, hashed into a vector of fixed size, so the many
spellings in free text never have to be listed on one machine; model year and days
on market, with missing values imputed by the training median. The target is the log
of the asking price, fitted by regularized linear regression; predictions are turned
back into prices.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("make_name", "model_name", "city")
NUMERIC = ("year", "daysonmarket")
HASHED_SIZE = 2**16


def _prepared(clean: DataFrame) -> DataFrame:
    return clean.select(
        "listing_id",
        *[F.col(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        F.col("price"),
        F.log1p("price").alias("label"),
    )


def price_pipeline(reg_param: float = 0.3, max_iter: int = 50) -> Pipeline:
    hasher = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="hashed", numFeatures=HASHED_SIZE)
    imputer = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(inputCols=["hashed", *[f"{c}_f" for c in NUMERIC]], outputCol="features")
    model = LinearRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, solver="l-bfgs"
    )
    return Pipeline(stages=[hasher, imputer, assembler, model])


def train_price_model(clean: DataFrame, reg_param: float = 0.3) -> PipelineModel:
    """Fit the pipeline on clean listings that have a positive price."""
    train = _prepared(clean).where(F.col("price") > 0)
    return price_pipeline(reg_param).fit(train)


def score_listings(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Every listing with its asking price and the model's predicted price."""
    scored = model.transform(_prepared(clean))
    return scored.select(
        "listing_id",
        "price",
        F.expm1(F.col("prediction")).alias("predicted_price"),
    )


def listing_price_estimator(clean: DataFrame, reg_param: float = 0.3) -> DataFrame:
    """Train on the clean listings and score every one of them."""
    return score_listings(train_price_model(clean, reg_param), clean)
