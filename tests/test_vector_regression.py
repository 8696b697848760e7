"""Regressions on several features against plain loops, and the split of rows without a key."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.functions.splitting import random_split
from rillet.operators import regression as reg
from rillet.plans import ratings, regression
from rillet.sources import tables
from tests.conftest import data_dir

FEATURES = ["x1", "x2", "x3", "x4"]


def bucket(key: int, n: int) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % n


def feature_table(spark, name):
    rows = tables.read_feature_points(spark, data_dir(name)).collect()
    return np.array([r.line_no for r in rows]), np.array([[r[f] for f in FEATURES] for r in rows]), np.array([r.label for r in rows])


def minimised(x, y, r):
    """The elastic net by plain gradient steps with soft thresholds, in standard units."""
    s, sy = x.std(0), y.std()
    z, t = (x - x.mean(0)) / np.where(s, s, 1), (y - y.mean()) / sy
    w = np.zeros(x.shape[1])
    for _ in range(20_000):
        new = w - 0.2 * (z.T @ (z @ w - t) / len(t) + 0.2 * r / sy * w)
        new = np.sign(new) * np.maximum(np.abs(new) - 0.2 * 0.8 * r / sy, 0)
        if np.abs(new - w).max() < 1e-13:
            break
        w = new
    w = w * sy / np.where(s, s, 1)
    return y.mean() - w @ x.mean(0), w


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_vector_gradient_descent_equals_plain_loop(spark, name):
    keys, x, y = feature_table(spark, name)
    train = np.array([bucket(k, 100) < 80 for k in keys])
    scale = lambda v: (v - v[train].mean(0)) / v[train].std(0)
    z, t = scale(x), scale(y)
    w = np.zeros(4)
    for step in range(1, 101):
        eta = 1 / math.sqrt(step)
        new = (1 - 0.01 * eta) * w - eta * (z[train].T @ (z[train] @ w - t[train])) / train.sum()
        done, w = step > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1), new
        if done:
            break
    row = regression.gd_ridge_vector_holdout_job(spark, data_dir(name)).first()
    assert list(row)[:4] == pytest.approx(w.tolist(), abs=1e-9) and (row.iterations, row.n) == (step, (~train).sum())
    assert row.mse == pytest.approx(((z[~train] @ w - t[~train]) ** 2).mean())


def test_one_feature_equals_scalar_descent_and_flat_columns_get_no_weight(spark):
    points = tables.read_points(spark, data_dir("sf0.01")).withColumn("flat", F.lit(0.1))
    as_is = reg.Scaling({"label": 0.0, "x": 0.0}, {"label": 1.0, "x": 1.0})
    single, vector = reg.fit_gd_ridge(points), reg.fit_gd_ridge_vector(points, ["x"], scaling=as_is)
    assert vector.weights["x"] == pytest.approx(single.weight) and vector.iterations == single.iterations
    assert reg.fit_gd_ridge_vector(points, ["x", "flat"]).weights["flat"] == 0


def test_vector_elastic_net_and_cross_validation(spark):
    keys, x, y = feature_table(spark, "odd")
    train = np.array([bucket(k, 100) < 80 for k in keys])
    b, w = minimised(x[train], y[train], 0.3)
    row = regression.elastic_net_vector_holdout_job(spark, data_dir("odd")).first()
    assert list(row)[:5] == pytest.approx([b, *w], abs=1e-5)
    assert (row.mse, row.n) == (pytest.approx(((b + x[~train] @ w - y[~train]) ** 2).mean(), rel=1e-5), (~train).sum())

    fold, found = np.array([bucket(k, 5) for k in keys]), regression.elastic_net_cross_validation_job(spark, data_dir("odd")).collect()
    errors = []
    for row in found:
        wrong = 0.0
        for k in range(5):
            b, w = minimised(x[fold != k], y[fold != k], row.reg_param)
            wrong += ((b + x[fold == k] @ w - y[fold == k]) ** 2).sum()
        errors.append(wrong / len(y))
        b, w = minimised(x, y, row.reg_param)
        assert list(row)[3:] == pytest.approx([b, *w], abs=1e-7)
    assert [r.mse for r in found] == pytest.approx(errors)
    assert [r.is_best for r in found] == [e == min(errors) for e in errors]


def test_random_split_keeps_all_rows_and_draws_copies_one_by_one(spark):
    rows = tables.read_ratings(spark, data_dir("sf0.01"))
    many = rows.unionByName(spark.range(200_000).selectExpr("1L user_id", "11L item_id", "4D rating", "cast(null as long) epoch_s"))
    split = random_split(many).cache()
    assert split.drop("is_train").exceptAll(many).isEmpty() and many.exceptAll(split.drop("is_train")).isEmpty()
    for keys in ([], ["user_id"], ["item_id"], ["rating"]):
        off = F.abs(F.sum(F.col("is_train").cast("int")) - 0.8 * F.count("*")) - 1 - 2.8 * F.sqrt(F.count("*"))
        assert split.groupBy(*keys).agg(off.alias("off")).where("off > 0").isEmpty()
    assert random_split(many.repartition(7, "rating")).exceptAll(split).isEmpty()
    assert not random_split(many, seed=1).exceptAll(split).isEmpty()
    assert ratings.ratings_random_split_job(spark, data_dir("odd")).columns == [*rows.columns, "is_train"]
