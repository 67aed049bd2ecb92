"""Demand models: coding, three regressors, selection, scoring and bias.

Model input per feature row: the three lag columns divided by their sample
standard deviation (not centred), then neighborhood and weekday one-hot coded
by falling-frequency index (ties by value). Values unseen when the coding was
fitted, and NULL weekdays, code as all zeros. The label is the day's units.

Everything runs as Spark ML pipelines; the fitted coding is saved with the
model so a later job scores with exactly the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.plans.features import LAG_COLUMNS, regression_metrics, with_holdout_side

LABEL = "quantity_products"
SEED = 666
# Model names, in the order that breaks ties in held-out error.
MODEL_NAMES = ["LinearRegression", "RandomForest", "GradientBoostedTrees"]
# Partitions that models are fitted on: trees draw their samples per partition.
FIT_PARTITIONS = 32


def coding_stages() -> list:
    """Indexing, one-hot coding, scaling and assembly of the model input."""
    return [
        StringIndexer(
            inputCol="neighborhood", outputCol="neighborhood_idx",
            handleInvalid="keep", stringOrderType="frequencyDesc",
        ),
        StringIndexer(
            inputCol="day_number", outputCol="day_idx",
            handleInvalid="keep", stringOrderType="frequencyDesc",
        ),
        OneHotEncoder(
            inputCols=["neighborhood_idx", "day_idx"],
            outputCols=["neighborhood_vec", "day_vec"],
            dropLast=True,
        ),
        VectorAssembler(inputCols=LAG_COLUMNS, outputCol="lags", handleInvalid="keep"),
        StandardScaler(inputCol="lags", outputCol="lags_scaled", withMean=False, withStd=True),
        VectorAssembler(
            inputCols=["lags_scaled", "neighborhood_vec", "day_vec"], outputCol="features"
        ),
    ]


def regressor(name: str, seed: int = SEED):
    if name == "LinearRegression":
        return LinearRegression(featuresCol="independent", labelCol=LABEL, predictionCol="prediction")
    if name == "RandomForest":
        return RandomForestRegressor(
            featuresCol="features", labelCol=LABEL, numTrees=20, maxDepth=5, seed=seed
        )
    if name == "GradientBoostedTrees":
        return GBTRegressor(
            featuresCol="features", labelCol=LABEL, maxIter=20, maxDepth=5, stepSize=0.1, seed=seed
        )
    raise ValueError(f"unknown model {name}")


def labelled(features: DataFrame) -> DataFrame:
    """Rows a model can learn from: non-NULL label, as DOUBLE."""
    return features.where(F.col(LABEL).isNotNull()).withColumn(LABEL, F.col(LABEL).cast("double"))


def in_fixed_order(features: DataFrame) -> DataFrame:
    """The same rows in the same partitions and order, however they were laid out before."""
    return features.repartition(FIT_PARTITIONS, "neighborhood", "event_date").sortWithinPartitions(
        "neighborhood", "event_date"
    )


def independent_inputs(coding: PipelineModel, rows: DataFrame) -> VectorSlicer:
    """Leave out the inputs that follow from the others.

    If every row has a neighborhood, the neighborhood inputs add up to the
    intercept, and so do the weekday inputs. Least squares is solved exactly
    only without one input of each such set; the fitted values stay the same.
    """
    first = len(LAG_COLUMNS)
    dropped = set()
    for indexer, column in zip(coding.stages[:2], ["neighborhood", "day_number"], strict=True):
        if rows.where(F.col(column).isNull()).isEmpty():
            dropped.add(first)
        first += len(indexer.labels)
    kept = [i for i in range(first) if i not in dropped]
    return VectorSlicer(inputCol="features", outputCol="independent", indices=kept)


def fit(features: DataFrame, name: str, seed: int = SEED) -> PipelineModel:
    """Fit coding and one regressor on the labelled rows of ``features``."""
    rows = in_fixed_order(labelled(features)).cache()
    coding = fit_coding(rows)
    stages = [independent_inputs(coding, rows)] if name == "LinearRegression" else []
    model = Pipeline(stages=[*stages, regressor(name, seed)]).fit(coding.transform(rows))
    rows.unpersist()
    return PipelineModel([*coding.stages, *model.stages])


def fit_coding(features: DataFrame) -> PipelineModel:
    return Pipeline(stages=coding_stages()).fit(features)


def scaled_feature_vectors(features: DataFrame) -> DataFrame:
    """Each feature row's model input as an array, coding fitted on all rows."""
    coded = fit_coding(features).transform(features)
    return coded.select("neighborhood", "event_date", vector_to_array("features").alias("features"))


def predictions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """neighborhood, event_date, quantity_products and the model's prediction."""
    return model.transform(features).select(
        "neighborhood", "event_date", F.col(LABEL).cast("bigint").alias(LABEL),
        F.col("prediction").cast("double"),
    )


@dataclass
class Trained:
    metrics: DataFrame
    chosen: str
    model: PipelineModel


def train_demand_models(features: DataFrame, seed: int = SEED) -> Trained:
    """Fit the three regressors on one seeded 80/20 split and pick the lowest test RMSE."""
    split = with_holdout_side(features, seed, name="_side").cache()
    train = split.where(F.col("_side") == "train").drop("_side")
    test = split.where(F.col("_side") == "test").drop("_side")
    spark = features.sparkSession
    rows, models = [], {}
    for name in MODEL_NAMES:
        model = fit(train, name, seed)
        models[name] = model
        m = regression_metrics(model.transform(test), "prediction", LABEL).first()
        rows.append((name, m["rmse"], m["mae"], m["r2"]))
    split.unpersist()
    ranked = sorted(
        range(len(rows)), key=lambda i: (rows[i][1] is None, rows[i][1] or 0.0, i)
    )
    chosen = rows[ranked[0]][0]
    metrics = spark.createDataFrame(
        [(n, r, a, q, n == chosen) for n, r, a, q in rows],
        "model STRING, rmse DOUBLE, mae DOUBLE, r2 DOUBLE, chosen BOOLEAN",
    )
    return Trained(metrics, chosen, models[chosen])


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def prediction_bias(scored: DataFrame) -> DataFrame:
    """Per neighborhood: mean actual and predicted demand and the bias between them.

    bias_percentage is a fraction, rounded half up to 3 places, NULL when the
    mean actual demand is 0.
    """
    agg = scored.groupBy("neighborhood").agg(
        F.avg(F.col(LABEL).cast("double")).alias("avg_real"),
        F.avg("prediction").alias("avg_predicted"),
    )
    bias = F.col("avg_predicted") - F.col("avg_real")
    return agg.select(
        "neighborhood",
        "avg_real",
        "avg_predicted",
        bias.alias("avg_bias"),
        F.when(F.col("avg_real") != 0, F.round(bias / F.col("avg_real"), 3)).alias("bias_percentage"),
    )


def forecast(model: PipelineModel, next_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Tomorrow's units per neighborhood beside the model's historical bias."""
    bias = prediction_bias(model.transform(history))
    tomorrow = model.transform(next_rows).select("neighborhood", F.col("prediction").cast("double"))
    return (
        history.select("neighborhood").distinct()
        .join(tomorrow, "neighborhood", "left")
        .join(bias.select("neighborhood", "avg_bias", "bias_percentage"), "neighborhood", "left")
    )


def time_split_backtest(
    features: DataFrame, test_start: str, test_end: str, seed: int = SEED
) -> DataFrame:
    """Fit on rows before ``test_start``; measure on rows from ``test_start`` to ``test_end``."""
    dated = features.where(F.col("event_date").isNotNull()).cache()
    start, end = F.to_date(F.lit(test_start)), F.to_date(F.lit(test_end))
    train = dated.where(F.col("event_date") < start)
    test = dated.where((F.col("event_date") >= start) & (F.col("event_date") <= end))
    spark = features.sparkSession
    n_test = test.count()  # errors are measured on the labelled ones among them
    rows = []
    for name in MODEL_NAMES:
        m = regression_metrics(fit(train, name, seed).transform(test), "prediction", LABEL).first()
        rows.append((name, n_test, m["rmse"], m["mae"], m["r2"]))
    m = regression_metrics(test, "avg_demand_2d", LABEL).first()
    rows.append(("naive", n_test, m["rmse"], m["mae"], m["r2"]))
    dated.unpersist()
    return spark.createDataFrame(
        rows, "model STRING, test_rows BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE"
    )
