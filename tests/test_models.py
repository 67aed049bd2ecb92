"""Demand models: coding layout, laws of the fitted models and a save/load round trip."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geodemand.plans import features, jobs, models


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return jobs.feature_rows(spark, f"{data_root}/sf0.001").cache()


def test_vector_layout(spark, rows):
    vecs = models.scaled_feature_vectors(rows)
    n = rows.select("neighborhood").distinct().count()
    d = rows.where(F.col("day_number").isNotNull()).select("day_number").distinct().count()
    assert {len(r["features"]) for r in vecs.collect()} == {3 + n + d}
    idx = features.category_indexes(rows).where(F.col("feature") == "neighborhood").orderBy("idx").collect()
    first = idx[0]["value"]
    r = vecs.where(F.col("neighborhood") == first).first()
    assert r["features"][3] == 1.0 and sum(r["features"][3:3 + n]) == 1.0


def test_vectors_come_from_the_stored_features(spark, data_root, rows):
    vecs = jobs.scaled_feature_vectors(spark, f"{data_root}/sf0.001")
    assert not [f for f in vecs.inputFiles() if "order_feed" in f]
    vector = lambda r: (r["neighborhood"], str(r["event_date"]), [round(x, 9) for x in r["features"]])
    assert sorted(map(vector, vecs.collect())) == sorted(map(vector, models.scaled_feature_vectors(rows).collect()))


def test_linear_residuals_sum_to_zero(spark, rows):
    pred = models.predictions(models.fit(rows, "LinearRegression"), rows)
    r = pred.where(F.col("quantity_products").isNotNull()).agg(
        F.sum(F.col("quantity_products") - F.col("prediction")).alias("s"),
        F.sum("quantity_products").alias("t")).first()
    assert abs(r["s"]) <= 1e-6 * r["t"]


def test_linear_fit_is_the_least_squares_projection(spark, rows):
    table = rows.where(F.col("quantity_products").isNotNull()).toPandas()
    inputs = pd.get_dummies(table[["neighborhood", "day_number"]], columns=["neighborhood", "day_number"], dtype=float)
    x = np.column_stack([np.ones(len(table)), inputs, table[["demand_lag_1", "demand_lag_2", "avg_demand_2d"]]])
    y = table["quantity_products"].to_numpy(float)
    table["expected"] = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    pred = models.predictions(models.fit(rows, "LinearRegression"), rows).toPandas()
    both = table.merge(pred, on=["neighborhood", "event_date"])
    assert len(both) == len(table)
    np.testing.assert_allclose(both["prediction"], both["expected"], rtol=1e-7, atol=1e-7)


def test_forest_and_boosted_laws(spark, rows):
    lab = rows.where(F.col("quantity_products").isNotNull())
    lo, hi, sd = lab.agg(F.min("quantity_products"), F.max("quantity_products"),
                         F.stddev_pop("quantity_products")).first()
    forest = models.predictions(models.fit(rows, "RandomForest"), rows)
    assert forest.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    # Rows that are laid out in another way give the same forest.
    again = models.predictions(models.fit(rows.repartition(5), "RandomForest"), rows)
    by_key = lambda p: [r["prediction"] for r in p.orderBy("neighborhood", "event_date").collect()]
    assert by_key(again) == pytest.approx(by_key(forest), rel=1e-9)
    boosted = models.predictions(models.fit(rows, "GradientBoostedTrees"), rows)
    rmse = features.regression_metrics(boosted, "prediction", "quantity_products").first()["rmse"]
    assert rmse <= sd


def test_saved_model_scores_the_same_with_unseen_values(spark, rows):
    trained = models.train_demand_models(rows)
    metrics = trained.metrics.collect()
    assert sum(r["chosen"] for r in metrics) == 1
    assert all(0 <= r["mae"] <= r["rmse"] for r in metrics)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    models.save_model(trained.model, path)
    # A neighborhood the coding never saw must score without error.
    unseen = rows.limit(3).withColumn("neighborhood", F.lit("made-up neighborhood"))
    probe = rows.unionByName(unseen)
    before = {(r[0], r[1]): r[3] for r in models.predictions(trained.model, probe).collect()}
    after = {(r[0], r[1]): r[3] for r in models.predictions(models.load_model(path), probe).collect()}
    assert before.keys() == after.keys()
    for k, v in before.items():
        assert after[k] == pytest.approx(v, rel=1e-9, abs=1e-9)
