"""Linear regression of a label on one or more features, fitted from distributed aggregates.

Both fits need only a few moments of the data, so each is one Spark aggregation pass that
returns a single row; the tiny remaining arithmetic (a closed form, or a scalar recurrence)
runs on the driver. Predictions and errors are column expressions over the full table.

* Elastic net (least squares with an intercept, L1/L2 mix on standardised data, as Spark ML's
  ``LinearRegression`` defines it). With one feature the optimum has a closed form in the
  population means, standard deviations and covariance; ``fit_elastic_net_ml`` runs Spark ML's
  iterative solver instead and serves wider feature sets.
* Full-batch gradient descent for ridge regression without intercept. With the full batch the
  gradient at ``w`` is ``G*w - c`` for ``G = mean(x^2)`` and ``c = mean(x*label)``, so one pass
  gives every iteration.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.splitting import is_train, key_hash_bucket


def with_split(points: DataFrame, key: str = "line_no", train_percent: int = 80,
               seed: int = 42) -> DataFrame:
    """``points`` with a boolean ``is_train`` from a hash of ``key`` (reproducible anywhere)."""
    return points.withColumn("is_train", is_train(F.col(key), train_percent, seed))


def train_test_split(points: DataFrame, key: str = "line_no", train_percent: int = 80,
                     seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test sets that together hold every row."""
    flagged = with_split(points, key, train_percent, seed)
    train = flagged.where(F.col("is_train")).drop("is_train")
    test = flagged.where(~F.col("is_train")).drop("is_train")
    return train, test


@dataclass(frozen=True)
class LinearModel:
    weight: float
    intercept: float = 0.0
    iterations: int | None = None

    def predict(self, x: Column) -> Column:
        return F.lit(self.intercept) + F.lit(self.weight) * x


def fit_elastic_net(points: DataFrame, label: str = "label", feature: str = "x",
                    reg: float = 0.3, elastic_net: float = 0.8) -> LinearModel:
    """Elastic-net fit with intercept for one feature, from one aggregation pass.

    With population statistics (means mx, my; deviations sx, sy; covariance cxy):
    ``z = cxy/sx``, ``w = sign(z) * max(|z| - reg*alpha, 0) / (1 + reg*(1-alpha)/sy) / sx``,
    ``b = my - w*mx``.
    """
    x, y = F.col(feature), F.col(label)
    row = points.agg(
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
        F.covar_pop(x, y).alias("cxy"), F.count(F.lit(1)).alias("n"),
    ).first()
    if not row["n"]:
        raise ValueError("cannot fit a regression on no rows")
    if not row["sx"]:
        raise ValueError("the feature has zero variance")
    l1 = round(reg * elastic_net, 12)
    l2 = round(reg * (1.0 - elastic_net), 12)
    z = row["cxy"] / row["sx"]
    shrunk = math.copysign(max(abs(z) - l1, 0.0), z) if z != 0 else 0.0
    weight = shrunk / (1.0 + l2 / row["sy"]) / row["sx"] if row["sy"] else 0.0
    return LinearModel(weight=weight, intercept=row["my"] - weight * row["mx"])


def fit_elastic_net_ml(points: DataFrame, label: str = "label", features: list[str] | None = None,
                       reg: float = 0.3, elastic_net: float = 0.8, max_iter: int = 100, tol: float = 1e-6):
    """Spark ML's elastic-net ``LinearRegression`` over any number of feature columns."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    cols = features or ["x"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(points)
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=reg,
                          elasticNetParam=elastic_net, maxIter=max_iter, tol=tol)
    return lr.fit(assembled)


def fit_gd_ridge(points: DataFrame, label: str = "label", feature: str = "x", step: float = 1.0,
                 reg: float = 0.01, max_iter: int = 100, tolerance: float = 0.001) -> LinearModel:
    """Full-batch gradient descent for ridge regression without intercept.

    ``w_0 = 0``; ``eta_t = step/sqrt(t)``; ``w_t = (1 - reg*eta_t) * w_(t-1) - eta_t * (G*w_(t-1) - c)``;
    stop after ``max_iter`` steps or at the first ``t > 1`` with
    ``|w_t - w_(t-1)| < tolerance * max(|w_t|, 1)``.
    """
    x, y = F.col(feature), F.col(label)
    row = points.agg(F.avg(x * x).alias("g"), F.avg(x * y).alias("c"),
                     F.count(F.lit(1)).alias("n")).first()
    if not row["n"]:
        raise ValueError("cannot fit a regression on no rows")
    g, c = row["g"], row["c"]
    w, t = 0.0, 0
    for t in range(1, max_iter + 1):
        eta = step / math.sqrt(t)
        new = (1.0 - reg * eta) * w - eta * (g * w - c)
        converged = t > 1 and abs(new - w) < tolerance * max(abs(new), 1.0)
        w = new
        if not math.isfinite(w):
            raise ArithmeticError(f"gradient descent diverged at iteration {t}")
        if converged:
            break
    return LinearModel(weight=w, intercept=0.0, iterations=t)


@dataclass(frozen=True)
class Scaling:
    """Column means and population standard deviations; a column without spread becomes 0."""
    means: dict[str, float]
    deviations: dict[str, float]

    def apply(self, column: str) -> Column:
        spread = self.deviations[column]
        return (F.col(column) - F.lit(self.means[column])) / F.lit(spread) if spread else F.lit(0.0)


@dataclass(frozen=True)
class VectorModel:
    """Weights by feature, in standard units of the label and the features."""
    weights: dict[str, float]
    label: str
    scaling: Scaling
    iterations: int

    def errors(self, points: DataFrame) -> DataFrame:
        """One row: mean squared error in standard units (null for no rows) and the row count ``n``."""
        predicted = sum((self.scaling.apply(c) * F.lit(w) for c, w in self.weights.items()), F.lit(0.0))
        wrong = predicted - self.scaling.apply(self.label)
        return points.agg(F.avg(wrong * wrong).alias("mse"), F.count(F.lit(1)).alias("n"))


def column_scaling(points: DataFrame, columns: list[str]) -> Scaling:
    """Means and deviations from one pass. A column whose values are all equal has none, whatever rounding says."""
    parts = [F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread"), (F.min(c) == F.max(c)).alias("flat")).alias(c) for c in columns]
    row = points.agg(*parts, F.count(F.lit(1)).alias("_n")).first()
    if not row["_n"]:
        raise ValueError("cannot fit a regression on no rows")
    return Scaling({c: row[c]["mean"] for c in columns}, {c: 0.0 if row[c]["flat"] else row[c]["spread"] for c in columns})


def fit_gd_ridge_vector(points: DataFrame, features: list[str], label: str = "label", scaling: Scaling | None = None, step: float = 1.0,
                        reg: float = 0.01, max_iter: int = 100, tolerance: float = 0.001) -> VectorModel:
    """``fit_gd_ridge`` for any number of features, in standard units (those of ``points`` unless given).

    The gradient needs only ``G = mean(x_i * x_j)`` and ``c = mean(x_j * label)``. One pass sums both, in as
    many numbers as there are pairs of features, and the steps then run on vectors of that length.
    """
    scaling = scaling or column_scaling(points, [label, *features])
    unit = {c: scaling.apply(c) for c in [label, *features]}
    pairs = [(i, j) for j in range(len(features)) for i in range(j + 1)]
    products = [F.avg(unit[features[i]] * unit[features[j]]) for i, j in pairs] + [F.avg(unit[f] * unit[label]) for f in features]
    means = points.agg(*[p.alias(f"m{k}") for k, p in enumerate(products)]).first()
    if means[0] is None:
        raise ValueError("cannot fit a regression on no rows")
    gram = np.zeros((len(features), len(features)))
    for (i, j), value in zip(pairs, means):
        gram[i, j] = gram[j, i] = value
    cross, weights = np.array(means[len(pairs):]), np.zeros(len(features))
    for t in range(1, max_iter + 1):
        eta = step / math.sqrt(t)
        new = (1.0 - reg * eta) * weights - eta * (gram @ weights - cross)
        if not np.isfinite(new).all():
            raise ArithmeticError(f"gradient descent diverged at iteration {t}")
        moved, weights = float(np.linalg.norm(new - weights)), new
        if t > 1 and moved < tolerance * max(float(np.linalg.norm(weights)), 1.0):
            break
    return VectorModel(dict(zip(features, weights.tolist())), label, scaling, t)


def _elastic_net(moments: np.ndarray, scale: np.ndarray, reg: float, elastic_net: float) -> np.ndarray:
    """Intercept and weights from the sums of products of ``(1, features, label)``, by coordinate descent.

    ``scale`` holds the size of a unit of each feature and of the label.
    """
    mean = moments[0, 1:] / moments[0, 0]
    spread = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
    size = np.sqrt(np.where(np.diag(spread) > 1e-14, np.diag(spread), 0))
    weights = np.zeros(len(mean) - 1)
    usable = [j for j in range(len(weights)) if size[j] and size[-1]]
    if usable:
        likeness = spread / np.where(size, size, 1) / np.where(size, size, 1)[:, None]
        l1, l2 = (reg * share / (size[-1] * scale[-1]) for share in (elastic_net, 1 - elastic_net))
        while True:
            before = weights.copy()
            for j in usable:
                rest = likeness[j, -1] - likeness[j, :-1] @ weights + weights[j]
                weights[j] = math.copysign(max(abs(rest) - l1, 0.0), rest) / (1 + l2)
            if np.abs(weights - before).max() < 1e-14:
                break
        weights *= size[-1] / np.where(size[:-1], size[:-1], 1)
    return np.r_[mean[-1] - weights @ mean[:-1], weights]


def cross_validated(points: DataFrame, features: list[str], choices: tuple[float, ...], label: str = "label", key: str = "line_no",
                    folds: int = 5, elastic_net: float = 0.8, seed: int = 42) -> DataFrame:
    """One row for each regularisation in ``choices``: its error over all folds, and its fit to all points.

    Each row is predicted by the fit to the other folds. A fit and its error need only the sums of products
    of the columns, so a single pass that sums them by fold serves all fits. A tie for the best goes to the
    stronger regularisation.
    """
    columns = [*features, label]
    scaling = column_scaling(points, columns)
    unit = [F.lit(1.0), *map(scaling.apply, columns)]
    pairs = [(i, j) for i in range(len(unit)) for j in range(i, len(unit))]
    sums = points.groupBy(key_hash_bucket(F.col(key), seed, folds).alias("fold")).agg(*[F.sum(unit[i] * unit[j]) for i, j in pairs]).collect()
    by_fold = np.zeros((folds, len(unit), len(unit)))
    for row in sums:
        for (i, j), value in zip(pairs, row[1:]):
            by_fold[row["fold"], i, j] = by_fold[row["fold"], j, i] = value
    every, scale = by_fold.sum(0), np.array([scaling.deviations[c] or 1.0 for c in columns])
    rows = []
    for reg in choices:
        error = 0.0
        for part in by_fold[by_fold[:, 0, 0] > 0]:
            if every[0, 0] == part[0, 0]:
                raise ValueError("cross-validation needs points in more than one fold")
            wrong = np.r_[_elastic_net(every - part, scale, reg, elastic_net), -1.0]
            error += wrong @ part @ wrong
        intercept, *weights = _elastic_net(every, scale, reg, elastic_net)
        raw = [w * scale[-1] / s for w, s in zip(weights, scale)]
        intercept = scaling.means[label] + intercept * scale[-1] - sum(w * scaling.means[c] for w, c in zip(raw, features))
        rows.append([float(reg), float(error * scale[-1] ** 2 / every[0, 0]), False, float(intercept), *(float(w) + 0.0 for w in raw)])
    min(rows, key=lambda r: (r[1], -r[0]))[2] = True
    schema = "reg_param double, mse double, is_best boolean, intercept double, " + ", ".join(f"weight_{k} double" for k in range(1, len(features) + 1))
    return points.sparkSession.createDataFrame(rows, schema)


def predictions(points: DataFrame, model: LinearModel, key: str = "line_no",
                label: str = "label", feature: str = "x") -> DataFrame:
    """``(key, label, prediction)`` per row, matched by key, never by position."""
    return points.select(key, label, model.predict(F.col(feature)).alias("prediction"))


def squared_error(points: DataFrame, model: LinearModel, label: str = "label",
                  feature: str = "x") -> DataFrame:
    """One row: mean squared error (null for no rows) and the row count ``n``."""
    err = model.predict(F.col(feature)) - F.col(label)
    return points.agg(F.avg(err * err).alias("mse"), F.count(F.lit(1)).alias("n"))
