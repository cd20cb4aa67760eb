"""Abandonment propensity: a logistic model over cart, shopper, device and session features.

Training and scoring run as Spark ML jobs over all valid carts; the fitted
pipeline is saved so new carts can be scored later. Columns that reveal the
outcome (abandoned, its reason and category, revenue split) are never used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.rules import folded
from cartwheel.operators.summaries import valid_rows

CATEGORICAL = ["device", "gender", "size", "group", "minutes_band"]
NUMERIC = ["cart_value_d", "product_count_d", "total_products_d", "total_quantity_d", "avg_price_d",
           "minutes_d", "minutes_missing", "age_d", "age_missing", "registered", "hour_d", "weekend"]


# Session minutes have a weight of their own up to this many; longer sessions share one.
MINUTES_BANDS = 60
# Ages above this are taken for typing errors and count as this age.
HIGHEST_AGE = 120


def features(cleaned: DataFrame) -> DataFrame:
    minutes = F.col("session_duration_minutes")
    return cleaned.select(
        "cart_id",
        F.col("abandoned").cast("double").alias("label"),
        folded(F.col("device_type")).alias("device"),
        folded(F.col("user_gender")).alias("gender"),
        F.col("cart_size_category").alias("size"),
        F.col("category_group").alias("group"),
        F.when(minutes.isNull(), F.lit("none")).otherwise(
            F.least(minutes, F.lit(MINUTES_BANDS)).cast("string")).alias("minutes_band"),
        F.col("cart_value").cast("double").alias("cart_value_d"),
        F.coalesce(F.col("product_count"), F.lit(0)).cast("double").alias("product_count_d"),
        F.coalesce(F.col("total_products"), F.lit(0)).cast("double").alias("total_products_d"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("double").alias("total_quantity_d"),
        F.coalesce(F.col("avg_product_price"), F.lit(0)).cast("double").alias("avg_price_d"),
        F.coalesce(minutes, F.lit(0)).cast("double").alias("minutes_d"),
        minutes.isNull().cast("double").alias("minutes_missing"),
        F.coalesce(F.least(F.col("user_age"), F.lit(HIGHEST_AGE)), F.lit(0)).cast("double").alias("age_d"),
        F.col("user_age").isNull().cast("double").alias("age_missing"),
        F.col("is_registered_user").cast("double").alias("registered"),
        F.col("transaction_hour").cast("double").alias("hour_d"),
        F.col("is_weekend").cast("double").alias("weekend"),
    )


def propensity_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORICAL], outputCol="features",
                                handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001,
                            standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def abandonment_propensity(cleaned: DataFrame, model_path: str) -> DataFrame:
    """Fit on all valid carts, save the model to ``model_path`` and return (cart_id, abandon_probability)."""
    data = features(valid_rows(cleaned))
    model = propensity_pipeline().fit(data)
    model.write().save(model_path)
    return score(PipelineModel.load(model_path), data)


def score(model: PipelineModel, data: DataFrame) -> DataFrame:
    scored = model.transform(data)
    return scored.select("cart_id", vector_to_array("probability")[1].alias("abandon_probability"))
