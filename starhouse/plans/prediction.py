"""Happiness estimates for XML countries the survey does not cover.

A linear model is fitted with Spark MLlib on the surveyed countries, from
indicators every XML country has a chance to carry: unemployment,
inflation, infant mortality, log population (from the XML country) and
mean yearly air quality and precipitation (from the weather fact). Missing
features are filled with the training mean. Training and scoring are
distributed; only the fitted coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_key
from . import loads

FEATURES = ["unemployment", "inflation", "infant_mortality", "log_population",
            "air_quality", "precipitation"]


def country_features(countries: DataFrame, dim_country: DataFrame,
                     weather: DataFrame) -> DataFrame:
    """(id_country, nm_country, region, features...) per dimension row."""
    rates = loads.country_rates(countries).select(
        "name_key",
        F.col("unemployment_pct").cast("double").alias("unemployment"),
        F.col("inflation_pct").cast("double").alias("inflation"),
        F.col("infant_mortality_pct").cast("double").alias("infant_mortality"),
        F.log1p(F.col("population").cast("double")).alias("log_population"))
    climate = weather.groupBy("id_country").agg(
        F.avg(F.col("avg_air_quality").cast("double")).alias("air_quality"),
        F.avg(F.col("avg_precipitation").cast("double")).alias("precipitation"))
    dims = dim_country.withColumn("name_key", normalize_key("nm_country"))
    return (dims.join(rates, "name_key", "left").join(climate, "id_country", "left")
            .select("id_country", "nm_country", "region", *FEATURES))


def fit_happiness_model(train: DataFrame, label: str = "happiness"):
    """Fit imputation + linear regression; ``train`` holds FEATURES and ``label``."""
    filled = [f"{c}_filled" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label, regParam=0.01),
    ])
    typed = train
    for c in FEATURES:
        typed = typed.withColumn(c, F.col(c).cast("double"))
    return pipeline.fit(typed.withColumn(label, F.col(label).cast("double")))


def predict_missing_happiness(countries: DataFrame, dim_country: DataFrame,
                              fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimated happiness for every dimension row without a surveyed score."""
    features = country_features(countries, dim_country, weather)
    scores = fact.filter(F.col("happiness_score").isNotNull()).select(
        "id_country", F.col("happiness_score").cast("double").alias("happiness"))
    train = features.join(scores, "id_country")
    model = fit_happiness_model(train)
    missing = features.join(scores, "id_country", "left_anti")
    scored = model.transform(missing)
    return scored.select("id_country", "nm_country", "region",
                         F.round("prediction", 3).alias("predicted_happiness_score"),
                         *FEATURES)
