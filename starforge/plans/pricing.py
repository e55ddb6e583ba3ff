"""Listing price model: learn asking prices from cleaned vehicle specifications.

A gradient-boosted tree regressor (Spark ML) on the log of the price.
Low-cardinality attributes (category, interior, fuel, gear box, color) are
indexed categories; manufacturer and model, whose number of values grows
with the data, are encoded as the smoothed mean log price of their training
rows, so the trees never need one bin per name. Listings whose id ends in 0
are held out: they take no part in training, in the encodings or in the
category indexes. All other listings with a price train, absurd prices
included; the absolute error as loss keeps these from pulling the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["category", "leather_interior", "fuel_type", "gear_box_type", "color"]
ENCODED = ["manufacturer", "model"]
NUMERIC = ["prod_year_num", "engine_volume", "mileage", "cylinders", "airbags"]
# Pseudo-count pulling a rare name's mean towards the overall mean.
SMOOTHING = 5.0


def is_holdout(id_col: str = "id"):
    return F.col(id_col) % 10 == 0


def model_frame(clean: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per listing id with its specification and price."""
    specs = clean.dropDuplicates(["id"]).withColumn("prod_year_num", F.col("prod_year").cast("int"))
    return specs.join(prices.dropDuplicates(["id"]), "id", "inner")


def training_rows(frame: DataFrame) -> DataFrame:
    price = F.greatest(F.col("price"), F.lit(1)).cast("double")
    return frame.filter(~is_holdout() & F.col("price").isNotNull()).withColumn("label", F.log(price))


def target_encodings(training: DataFrame) -> tuple[dict[str, DataFrame], float]:
    """Per encoded column: (value, smoothed mean log price) from training rows; and the overall mean."""
    mu = training.agg(F.avg("label")).first()[0] or 0.0
    out = {}
    for c in ENCODED:
        stats = training.groupBy(c).agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n"))
        smoothed = (F.col("s") + F.lit(SMOOTHING * mu)) / (F.col("n") + F.lit(SMOOTHING))
        out[c] = stats.select(c, smoothed.alias(f"{c}_enc"))
    return out, mu


def encode(frame: DataFrame, encodings: dict[str, DataFrame], mu: float) -> DataFrame:
    """Attach the encodings; values unseen in training take the overall mean."""
    out = frame
    for c in ENCODED:
        out = out.join(encodings[c], c, "left").withColumn(f"{c}_enc", F.coalesce(F.col(f"{c}_enc"), F.lit(mu)))
    return out


def build_pipeline(max_bins: int, max_iter: int = 40, max_depth: int = 6) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    inputs = [f"{c}_ix" for c in CATEGORICAL] + [f"{c}_enc" for c in ENCODED] + NUMERIC
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                       maxBins=max_bins, seed=7, stepSize=0.1, lossType="absolute")
    return Pipeline(stages=[*indexers, assembler, gbt])


def train(frame: DataFrame) -> tuple[PipelineModel, dict[str, DataFrame], float]:
    training = training_rows(frame)
    encodings, mu = target_encodings(training)
    # One small row: the number of values of each indexed category (plus one for unseen values).
    widest = training.agg(F.greatest(*[F.countDistinct(c) for c in CATEGORICAL]).alias("k")).first()["k"] or 0
    model = build_pipeline(max_bins=max(32, int(widest) + 2)).fit(encode(training, encodings, mu))
    return model, encodings, mu


def predict(model: PipelineModel, encodings: dict[str, DataFrame], mu: float, frame: DataFrame) -> DataFrame:
    scored = model.transform(encode(frame, encodings, mu))
    return scored.select("id", F.exp(F.col("prediction")).alias("predicted_price"))


def train_and_predict(clean: DataFrame, prices: DataFrame, out: str) -> DataFrame:
    """Train on non-holdout listings, store the model, encodings and predictions; return the predictions."""
    frame = model_frame(clean, prices)
    model, encodings, mu = train(frame)
    model.write().save(f"{out}/model")
    for c in ENCODED:
        encodings[c].write.parquet(f"{out}/encoding_{c}")
    predictions = predict(model, encodings, mu, frame)
    predictions.write.mode("errorifexists").parquet(f"{out}/predictions")
    return frame.sparkSession.read.parquet(f"{out}/predictions")
