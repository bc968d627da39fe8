"""The modelling jobs: design matrix, split, linear models and the rent network.

Query functions take ``(spark, data_dir)``. The design rows feed several passes (levels,
Gram matrix, residuals, scoring), so they are materialized once per job: written to the
shared checkpoint folder when the cluster names one, cached otherwise.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.models import features as feat
from leaselens.models import linear, network
from leaselens.models.backtest import backtest_rent_forecast
from leaselens.plans.curation import curated_history
from leaselens.plans.refresh import COLLECTED_VERSION, refresh_curated_history_query
from leaselens.session import materialize
from leaselens.sources.files import work_dir

LINEAR_FRACTION, LINEAR_SEED = 0.7, 100
NETWORK_FRACTION, NETWORK_SEED = 0.8, 0


def _complete_rows(curated: DataFrame) -> DataFrame:
    """The columns that the linear models read, of every row that has them all. Spark then also
    leaves out the joins that only other columns need."""
    used = dict.fromkeys([*feat.DESIGN_KEY, *feat.NUMERIC_FEATURES, "city", feat.LABEL])
    return feat.complete_rows(curated).select(*used)


def _split_design(curated: DataFrame):
    # The level scan and the later passes read the same rows: keep them once.
    wide, levels = feat.design_rows(materialize(_complete_rows(curated)))
    return feat.with_membership(wide, LINEAR_FRACTION, LINEAR_SEED), levels


def rent_design_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features, one-hot indicators and the label of every complete history row."""
    wide, levels = feat.design_rows(curated_history(spark, data_dir))
    return feat.as_feature_map(wide, levels)


def train_test_membership_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 assignment of design rows, independent of partitioning."""
    rows = _complete_rows(curated_history(spark, data_dir))
    return feat.train_test_membership(rows, LINEAR_FRACTION, LINEAR_SEED)


def _fit(curated: DataFrame, with_residuals: bool = False):
    """The no-intercept fit; only inference and fit statistics need the pass over residuals."""
    split, levels = _split_design(curated)
    fit = linear.fit_ols(split.filter(F.col("in_train")), levels.feature_names(), with_residuals=with_residuals)
    return split, levels, fit


def ols_through_origin(curated: DataFrame) -> DataFrame:
    """No-intercept least squares on the training rows: one row per feature."""
    _, _, fit = _fit(curated)
    return linear.coefficients_frame(curated.sparkSession, fit.names, fit.coef)


def ols_through_origin_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the no-intercept rent model."""
    return ols_through_origin(curated_history(spark, data_dir))


def ols_coefficient_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors, t statistics, p-values and 95% intervals of the no-intercept fit."""
    _, _, fit = _fit(curated_history(spark, data_dir), with_residuals=True)
    return spark.createDataFrame(linear.coefficient_summary(fit), linear.COEFFICIENT_SUMMARY_SCHEMA)


def _floats(row: tuple) -> tuple:
    return tuple(None if v is None else (int(v) if i < 2 else float(v)) for i, v in enumerate(row))


def ols_fit_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-fit statistics of the no-intercept model."""
    _, _, fit = _fit(curated_history(spark, data_dir), with_residuals=True)
    return spark.createDataFrame([_floats(linear.fit_statistics(fit))], linear.FIT_STATISTICS_SCHEMA)


def residual_diagnostics(curated: DataFrame) -> DataFrame:
    """Whether the no-intercept model's errors are normally distributed, and whether rows next to
    each other in time share them. One row."""
    split, _, fit = _fit(curated, with_residuals=True)
    error = (F.col("label") - linear.prediction(fit.names, fit.coef)).alias("e")
    rows = split.filter(F.col("in_train")).select("day_recorded", "file_version", "line_no", error)
    spread = rows.agg(F.min("e") == F.max("e")).first()[0]
    k2 = None if spread else linear.omnibus(fit.stats.n, fit.residuals.skew, fit.residuals.kurtosis)
    order = [F.asc_nulls_last(c) for c in ("day_recorded", "file_version", "line_no", "e")]
    row = (fit.stats.n, k2, None if k2 is None else math.exp(-k2 / 2), linear.durbin_watson(rows, order))
    return curated.sparkSession.createDataFrame([row], "n bigint, omnibus double, omnibus_pvalue double, durbin_watson double")


def ols_residual_diagnostics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normality and serial correlation of the no-intercept model's errors."""
    return residual_diagnostics(curated_history(spark, data_dir))


def _scored(curated: DataFrame) -> DataFrame:
    split, _, fit = _fit(curated)
    held_out = split.filter(~F.col("in_train"))
    pred = linear.prediction(fit.names, fit.coef)
    return held_out.select(
        "file_version", "line_no", "unique_id", "label", pred.alias("prediction"),
    ).withColumn("residual", F.col("label") - F.col("prediction"))


def predict_rent_linear_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the no-intercept model."""
    return _scored(curated_history(spark, data_dir))


def holdout_metrics(scored: DataFrame, model: str) -> DataFrame:
    """Centred R² (NULL for constant labels) and MAE over scored rows, in one aggregation."""
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("residual") * F.col("residual")).alias("sse"),
        F.var_pop("label").alias("var"),
        F.avg(F.abs("residual")).alias("mae"),
    )
    r2 = F.when(F.col("var") > 0, 1.0 - F.col("sse") / (F.col("var") * F.col("n")))
    return stats.select(F.lit(model).alias("model"), "n", r2.alias("r2"), "mae")


def linear_holdout_metrics(curated: DataFrame) -> DataFrame:
    """Held-out R² and MAE of the no-intercept model."""
    return holdout_metrics(_scored(curated), "ols_through_origin")


def holdout_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out R² and MAE of the no-intercept rent model."""
    return linear_holdout_metrics(curated_history(spark, data_dir))


def score_new_listings(archive: DataFrame, listings: DataFrame) -> DataFrame:
    """Score curated ``listings`` with the model fitted on the ``archive``. A city, weekday or
    month that the archive never saw adds nothing."""
    _, levels, fit = _fit(archive)
    own = ["url", "day_recorded", "unique_id", "apartment_name", "city", "beds", feat.LABEL]
    features = [c.alias(n) for n, c in feat.feature_columns(levels).items()]
    rows = feat.complete_rows(listings).select(F.struct(*own).alias("listing"), *features)
    return rows.select("listing.*", linear.prediction(fit.names, fit.coef).alias("prediction")).withColumn(
        "residual", F.col(feat.LABEL) - F.col("prediction"))


def score_new_listings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly collected listings with the rent that the archive's model expects."""
    refreshed = refresh_curated_history_query(spark, data_dir)
    return score_new_listings(curated_history(spark, data_dir),
                              refreshed.filter(F.col("file_version") == COLLECTED_VERSION))


def backtest_rent_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly forecast errors of the rent model, next to those of each unit's last cost."""
    return backtest_rent_forecast(materialize(_complete_rows(curated_history(spark, data_dir))))


def variance_inflation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred VIF of each training feature, largest first."""
    _, _, fit = _fit(curated_history(spark, data_dir))
    rows = linear.variance_inflation(fit.stats)
    df = spark.createDataFrame(rows, "feature string, vif double").withColumn("vif", F.bround("vif", 2))
    order = Window.orderBy(F.col("vif").desc_nulls_last(), "feature")
    return df.withColumn("position", F.row_number().over(order).cast("int"))


def ols_with_intercept_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with an intercept on every design row (the split is not used)."""
    wide, levels = _split_design(curated_history(spark, data_dir))
    fit = linear.fit_ols(wide, levels.feature_names(), intercept=True, with_residuals=False)
    return linear.coefficients_frame(spark, fit.names, fit.coef)


def linear_rent_model_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole linear modelling run as one long table (section, feature, statistic,
    value): coefficients with inference, fit statistics, held-out metrics, VIFs and the
    all-rows intercept fit."""
    split, levels, fit = _fit(curated_history(spark, data_dir), with_residuals=True)
    names = levels.feature_names()
    rows = []
    for feature, coef, se, t, p, lo, hi in linear.coefficient_summary(fit):
        for stat, value in (("coef", coef), ("std_err", se), ("t", t), ("p_value", p), ("ci_low", lo), ("ci_high", hi)):
            rows.append(("ols_through_origin", feature, stat, value))
    labels = linear.FIT_STATISTICS_SCHEMA.split(", ")
    for spec, value in zip(labels, linear.fit_statistics(fit)):
        rows.append(("fit_statistics", None, spec.split(" ")[0], None if value is None else float(value)))
    held_out = split.filter(~F.col("in_train")).select(
        "label", (F.col("label") - linear.prediction(names, fit.coef)).alias("residual"))
    metrics = holdout_metrics(held_out, "ols_through_origin").first()
    for stat in ("n", "r2", "mae"):
        rows.append(("holdout", None, stat, None if metrics[stat] is None else float(metrics[stat])))
    for feature, vif in linear.variance_inflation(fit.stats):
        rows.append(("variance_inflation", feature, "vif", None if vif is None else round(vif, 2)))
    full = linear.fit_ols(split, names, intercept=True, with_residuals=False)
    for feature, coef in zip(full.names, full.coef):
        rows.append(("ols_with_intercept", feature, "coef", float(coef)))
    return spark.createDataFrame(rows, "section string, feature string, statistic string, value double")


# ---- network ---------------------------------------------------------------------------------

def representative_row_per_unit_query(spark: SparkSession, data_dir: str, by: str = "min_price") -> DataFrame:
    """One whole history row per unit, at the lowest ``by`` (earliest row on ties)."""
    picked = feat.representative_row_per_unit(curated_history(spark, data_dir), by)
    rest = [c for c in picked.columns if c not in
            ("unique_id", "day_recorded", "file_version", "line_no", "price", "min_price", "true_monthly_cost")]
    return picked.select("unique_id", "day_recorded", "file_version", "line_no", "price", "min_price",
                         "true_monthly_cost", *rest)


def _network_rows(spark: SparkSession, data_dir: str):
    """Design rows of each unit's representative row (levels from the whole design matrix),
    split 80/20 with seed 0."""
    # Two passes over the history (levels, then one row per unit); only the per-unit rows,
    # a small fraction of the history, are kept for the passes that follow.
    curated = curated_history(spark, data_dir)
    levels = feat.find_levels(feat.complete_rows(curated))
    reps = feat.representative_row_per_unit(curated, "min_price")
    wide, _ = feat.design_rows(reps, levels)
    split = materialize(feat.with_membership(wide, NETWORK_FRACTION, NETWORK_SEED))
    return split, levels.feature_names()


def _standardization(split: DataFrame, names: list[str]):
    train = split.filter(F.col("in_train"))
    stats = feat.standardization(train, names)
    rows = {r["feature"]: r for r in stats.collect()}
    mean = np.array([rows[n]["mean"] or 0.0 for n in names])
    std = np.array([rows[n]["std_pop"] or 0.0 for n in names])
    return stats, mean, std


def standardize_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population standard deviation of each network feature."""
    split, names = _network_rows(spark, data_dir)
    stats, _, _ = _standardization(split, names)
    return stats


def fit_rent_network(spark: SparkSession, data_dir: str, cfg: network.NetworkConfig | None = None,
                     model_dir: str | None = None):
    """Train the rent network, score the held-out units and report their mean absolute error
    against predicting the training median; weights and metrics are saved under
    ``model_dir`` (default: a new folder under the shared checkpoint folder)."""
    cfg = cfg or network.NetworkConfig()
    split, names = _network_rows(spark, data_dir)
    _, mean, std = _standardization(split, names)
    label_stats = split.filter(F.col("in_train")).agg(F.avg("label").alias("m"), F.stddev_pop("label").alias("s")).first()
    label_mean, label_std = float(label_stats["m"]), float(label_stats["s"] or 1.0) or 1.0
    x = network.standardized_features(split, names, mean, std)
    val = feat.split_hash(cfg.seed + 1) < F.lit(cfg.validation_fraction)
    rows = split.filter(F.col("in_train")).select(
        x.alias("x"), ((F.col("label") - label_mean) / label_std).alias("y"),
        F.when(val, "val").otherwise("train").alias("role"),
        F.floor(feat.split_hash(cfg.seed + 2) * cfg.batches_per_epoch).cast("int").alias("batch"),
    )
    model_dir = model_dir or work_dir(spark, "rent-network")
    net = network.train_network(rows, cfg, names, mean, std, label_mean, label_std, model_dir)
    held_out = split.filter(~F.col("in_train")).select("unique_id", F.col("label").alias("actual"), x.alias("x"))
    scored = materialize(network.predict(net, held_out).select(
        "unique_id", "actual", "prediction", (F.col("prediction") - F.col("actual")).alias("residual")))
    # The baseline predicts the training median for every row (a bounded quantile sketch).
    median = split.filter(F.col("in_train")).agg(F.percentile_approx("label", 0.5, 10000).alias("m")).first()["m"]
    metrics = scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg(F.abs("residual")).alias("held_out_mae"),
        F.avg(F.abs(F.col("actual") - F.lit(median))).alias("median_baseline_mae"),
    ).first().asDict()
    spark.createDataFrame([metrics], "held_out_rows bigint, held_out_mae double, median_baseline_mae double") \
        .coalesce(1).write.mode("errorifexists").parquet(net.model_path + "-metrics")
    return net, scored, metrics


def neural_rent_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out units scored by the rent network: actual, predicted and residual cost."""
    _, scored, _ = fit_rent_network(spark, data_dir)
    return scored


def network_training_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation mean absolute error after each epoch."""
    net, _, _ = fit_rent_network(spark, data_dir)
    return spark.createDataFrame(
        [(int(e), float(a), float(b)) for e, a, b in net.history], "epoch int, loss double, val_loss double")
