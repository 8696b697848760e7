"""Jobs that fit and evaluate one-feature linear regressions on the labelled points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.formatting import fixed_decimals
from rillet.operators import regression as reg
from rillet.sources import tables


def finite_points(points: DataFrame) -> DataFrame:
    """Points with label first, then feature; a non-finite value stops the job with an error."""
    def checked(c: str):
        bad = F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))
        return F.when(bad, F.raise_error(F.lit(f"non-finite {c} in points"))).otherwise(
            F.col(c)).cast("double").alias(c)
    return points.select("line_no", checked("label"), checked("x"))




def train_test_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return reg.with_split(tables.read_points(spark, folder)).select("line_no", "label", "x", "is_train")


def _fit_summary(model: reg.LinearModel, rows: DataFrame, with_iterations: bool) -> DataFrame:
    err = reg.squared_error(rows, model)
    cols = [F.lit(model.weight).alias("weight")]
    cols += [F.lit(model.iterations).cast("int").alias("iterations")] if with_iterations else [
        F.lit(model.intercept).alias("intercept")]
    return err.select(*cols, "mse", "n")


def elastic_net_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on every point; report weight, intercept and the training error."""
    points = tables.read_points(spark, folder)
    return _fit_summary(reg.fit_elastic_net(points), points, with_iterations=False)


def elastic_net_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training split; report the held-out error."""
    train, test = reg.train_test_split(tables.read_points(spark, folder))
    return _fit_summary(reg.fit_elastic_net(train), test, with_iterations=False)


def holdout_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    train, test = reg.train_test_split(tables.read_points(spark, folder))
    return reg.predictions(test, reg.fit_elastic_net(train))


def gd_ridge_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    points = tables.read_points(spark, folder)
    return _fit_summary(reg.fit_gd_ridge(points), points, with_iterations=True)


def gd_ridge_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    train, test = reg.train_test_split(tables.read_points(spark, folder))
    return _fit_summary(reg.fit_gd_ridge(train), test, with_iterations=True)


def gd_holdout_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    train, test = reg.train_test_split(tables.read_points(spark, folder))
    return reg.predictions(test, reg.fit_gd_ridge(train))


def regression_report_line(summary: DataFrame) -> DataFrame:
    """``mean squared error: <mse to 6 places> (pairs: <n>)``; ``null`` when there are no pairs."""
    mse = F.when(F.col("n") > 0, fixed_decimals(F.col("mse"), 6)).otherwise(F.lit("null"))
    return summary.select(
        F.concat(F.lit("mean squared error: "), mse, F.lit(" (pairs: "),
                 F.col("n").cast("string"), F.lit(")")).alias("line")
    )


def regression_report_line_job(spark: SparkSession, folder: str,
                               model: str = "elastic_net") -> DataFrame:
    if model == "elastic_net":
        return regression_report_line(elastic_net_holdout_job(spark, folder))
    if model == "gd_ridge":
        return regression_report_line(gd_ridge_holdout_job(spark, folder))
    raise ValueError("model must be 'elastic_net' or 'gd_ridge'")


def elastic_net_vector_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on four features of the training split; report the weights and the held-out error."""
    features = ["x1", "x2", "x3", "x4"]
    train, test = reg.train_test_split(tables.read_feature_points(spark, folder))
    model = reg.fit_elastic_net_ml(train, features=features, max_iter=1000, tol=1e-12)
    predicted = sum((F.col(c) * float(w) for c, w in zip(features, model.coefficients)), F.lit(float(model.intercept)))
    return test.agg(F.avg((predicted - F.col("label")) ** 2).alias("mse"), F.count(F.lit(1)).alias("n")).select(
        F.lit(float(model.intercept)).alias("intercept"), *[F.lit(float(w)).alias(f"weight_{k}") for k, w in enumerate(model.coefficients, 1)], "mse", "n")


def gd_ridge_vector_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on four features by gradient descent, in standard units; report the weights and the held-out error."""
    train, test = reg.train_test_split(tables.read_feature_points(spark, folder))
    model = reg.fit_gd_ridge_vector(train, ["x1", "x2", "x3", "x4"])
    weights = [F.lit(w).alias(f"weight_{k}") for k, w in enumerate(model.weights.values(), 1)]
    return model.errors(test).select(*weights, F.lit(model.iterations).alias("iterations"), "mse", "n")


def elastic_net_cross_validation_job(spark: SparkSession, folder: str, choices: tuple[float, ...] = (0.03, 0.1, 0.3, 1.0, 3.0)) -> DataFrame:
    """The error of each regularisation in five-fold cross-validation, the best one, and its fit to all points."""
    return reg.cross_validated(tables.read_feature_points(spark, folder), ["x1", "x2", "x3", "x4"], choices)


EXPECTED_SQL_JOBS = [
    ("train_test_split", train_test_split_job, False),
    ("elastic_net_fit", elastic_net_fit_job, False),
    ("elastic_net_holdout", elastic_net_holdout_job, False),
    ("holdout_predictions", holdout_predictions_job, False),
    ("gd_ridge_fit", gd_ridge_fit_job, False),
    ("gd_ridge_holdout", gd_ridge_holdout_job, False),
    ("gd_holdout_predictions", gd_holdout_predictions_job, False),
    ("regression_report_line", regression_report_line_job, False),
]
