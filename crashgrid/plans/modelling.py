"""Model queries: train, evaluate, compare and apply severity classifiers.

All models share one deterministic split of the feature rows by record ID. Fitted models are
kept for as long as the input files stay the same, so composite reports reuse a model instead
of refitting; :func:`crashgrid.sources.reuse.release_kept` lets go of them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.operators import models as M
from crashgrid.operators.spatial import pair_regions
from crashgrid.plans import layers as L
from crashgrid.sources.checkpoints import materialise
from crashgrid.sources.reuse import reuse
from crashgrid.streaming.pipelines import stream_workspace

MODELS = {
    "severity_multiclass_lr": ("lr", "severity"),
    "severity_multiclass_rf": ("rf", "severity"),
    "high_risk_lr": ("lr", "high_risk"),
    "high_risk_rf": ("rf", "high_risk"),
    "high_risk_gbt": ("gbt", "high_risk"),
}


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows for modelling, materialised once for the same input files.

    Training makes many passes (imputer, indexers, every optimiser iteration, scoring,
    evaluation); cutting the lineage once keeps each pass from re-reading and re-typing the
    raw records, and dealing the rows out lets every core take part.
    """
    def build() -> DataFrame:
        return materialise(M.spread(L.feature_layer(spark, base_dir), L.raw_layer(spark, base_dir).count()))

    return reuse(spark, base_dir, ["accident_records"], ("feature rows",), build)


def split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return M.split_by_key(model_rows(spark, base_dir))


def fitted(spark: SparkSession, base_dir: str, name: str, variant: str = "plain") -> PipelineModel:
    """The fitted model ``name`` (see :data:`MODELS`), trained on the shared split."""

    def build() -> PipelineModel:
        algo, task = MODELS[name]
        train, _ = split(spark, base_dir)
        weight_col = None
        if variant == "weighted":
            train = with_training_weights(train)
            weight_col = "class_weight"
        elif variant == "rebalanced":
            # Fitting reads the chosen rows several times; they are far fewer than those they are chosen from.
            train = M.stratified_rebalance(train).persist()
        model = M.fit(train, algo, task, weight_col)
        if variant == "rebalanced":
            train.unpersist()
        return model

    return reuse(spark, base_dir, ["accident_records"], ("model", name, variant), build)


def for_each_model(spark: SparkSession, work: Callable[[str], Any]) -> dict[str, Any]:
    """What ``work`` returns for the name of each model, with several models at work side by side.

    Regressions and boosted trees make many short passes, with idle cores between them that
    the others use. Forests follow, since their long passes would keep the short ones waiting.
    """
    found = {}
    forests = [name for name in MODELS if MODELS[name][0] == "rf"]
    for names in ([name for name in MODELS if name not in forests], forests):
        with ThreadPoolExecutor(len(names)) as pool:
            # Each thread gets its own copy of the session's local properties.
            started = {name: pool.submit(inheritable_thread_target(spark)(work), name) for name in names}
        found |= {name: job.result() for name, job in started.items()}
    return {name: found[name] for name in MODELS}


def with_training_weights(train: DataFrame) -> DataFrame:
    """Weight each training row by ``N / (K * n)`` of its high-risk class, from training rows."""
    w = M.class_weights(train).filter(F.col("task") == "high_risk").select(
        F.col("class").alias("high_risk"), F.col("weight").alias("class_weight")
    )
    return train.join(F.broadcast(w), "high_risk", "left").fillna(1.0, ["class_weight"])


def scored(spark: SparkSession, base_dir: str, name: str, variant: str = "plain") -> DataFrame:
    _, test = split(spark, base_dir)
    return M.score(fitted(spark, base_dir, name, variant), test, MODELS[name][1])


def save_model(spark: SparkSession, base_dir: str, name: str, path: str) -> None:
    """Save the fitted model ``name`` with its preprocessing stages."""
    fitted(spark, base_dir, name).write().overwrite().save(path)


def _metrics(spark, base_dir, name, variant="plain") -> DataFrame:
    return test_metrics(scored(spark, base_dir, name, variant), name)


def test_metrics(scored_rows: DataFrame, name: str) -> DataFrame:
    """``(metric, value)`` of a model's scored test rows."""
    return M.multiclass_metrics(scored_rows) if MODELS[name][1] == "severity" else M.binary_metrics(scored_rows)


def severity_multiclass_lr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-class severity model by multinomial logistic regression: test metrics."""
    return _metrics(spark, base_dir, "severity_multiclass_lr")


def severity_multiclass_rf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-class severity model by random forest: test metrics."""
    return _metrics(spark, base_dir, "severity_multiclass_rf")


def high_risk_lr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary high-risk model by logistic regression: test metrics."""
    return _metrics(spark, base_dir, "high_risk_lr")


def high_risk_rf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary high-risk model by random forest: test metrics."""
    return _metrics(spark, base_dir, "high_risk_rf")


def high_risk_gbt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary high-risk model by gradient-boosted trees: test metrics."""
    return _metrics(spark, base_dir, "high_risk_gbt")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balancing weights per class of both labels over all feature rows."""
    return M.class_weights(L.feature_layer(spark, base_dir))


def class_weighted_high_risk_lr(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-risk logistic model with balancing weights on training rows: test metrics."""
    return _metrics(spark, base_dir, "high_risk_lr", "weighted")


def stratified_rebalance(spark: SparkSession, base_dir: str, seed: int = M.SEED) -> DataFrame:
    """Feature rows resampled to balance the high-risk classes."""
    return M.stratified_rebalance(model_rows(spark, base_dir), seed=seed)


def rebalanced_high_risk_rf(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-risk forest trained on class-rebalanced training rows: test metrics."""
    return _metrics(spark, base_dir, "high_risk_rf", "rebalanced")


def high_risk_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the logistic model per cut-off."""
    return M.threshold_sweep(scored(spark, base_dir, "high_risk_lr"))


def severity_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the severity forest on the test rows."""
    s = scored(spark, base_dir, "severity_multiclass_rf")
    return M.confusion(s, "label_class", "predicted").select(
        F.col("label").cast("int"), F.col("prediction").cast("int"), "n"
    )


def severity_per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support, precision, recall and F1 per severity class of the forest."""
    s = scored(spark, base_dir, "severity_multiclass_rf")
    return M.per_class_metrics(M.confusion(s, "label_class", "predicted"))


def high_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every test row with its class-1 probability and 0.5-cut prediction."""
    s = scored(spark, base_dir, "high_risk_lr")
    return s.select("ID", "high_risk", F.col("p1").alias("probability"), F.col("predicted").alias("prediction"))


def county_predicted_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per county: scored test rows, observed high-risk share and mean predicted probability."""
    s = scored(spark, base_dir, "high_risk_lr").select(
        "ID", "high_risk", F.col("p1").alias("probability"), "Start_Lat", "Start_Lng"
    )
    pairs = pair_regions(s, L.county_index(spark, base_dir), "geoid")
    return M.observed_and_predicted(pairs)


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importances of the tree models and absolute coefficients of the linear ones."""
    sample = model_rows(spark, base_dir)
    rows = []
    for name, model in for_each_model(spark, lambda name: fitted(spark, base_dir, name)).items():
        names = M.feature_names(model, sample)
        rows += [(name, f, v) for f, v in M.importances(model, names)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per model with its test metrics; metrics of the other task are null."""
    model_rows(spark, base_dir)  # kept before the models ask for them at the same time
    return compare(for_each_model(spark, lambda name: _metrics(spark, base_dir, name)))


def compare(metrics: dict[str, DataFrame]) -> DataFrame:
    """One row per model from each model's ``(metric, value)`` rows."""
    cols = ["accuracy", "weighted_f1", "macro_precision", "macro_recall", "f1",
            "high_risk_recall", "roc_auc", "pr_auc"]
    out = None
    for name, m in metrics.items():
        task = MODELS[name][1]
        wide = m.groupBy().pivot("metric", cols).agg(F.first("value"))
        row = wide.select(F.lit(name).alias("model"), F.lit(task).alias("task"),
                          *[F.col(c).cast("double").alias(c) for c in cols])
        out = row if out is None else out.unionByName(row)
    return out


def year_split_high_risk_evaluation(spark: SparkSession, base_dir: str, test_year: int = 2022) -> DataFrame:
    """Train on years before ``test_year`` and test on ``test_year``."""
    feats = model_rows(spark, base_dir)
    train = feats.filter(F.col("year") < test_year)
    test = feats.filter(F.col("year") == test_year)
    model = M.fit(train, "lr", "high_risk")
    metrics = M.binary_metrics(M.score(model, test, "high_risk"))
    counts = feats.agg(
        F.count_if(F.col("year") < test_year).cast("double").alias("n_train"),
        F.count_if(F.col("year") == test_year).cast("double").alias("n_test"),
    )
    return metrics.unionByName(M.long_metrics(counts))


def calibrated_model(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, IsotonicRegressionModel]:
    """The class-weighted high-risk model, and the map from its probabilities to how often incidents are high-risk.

    Balancing weights make rare incidents count more, so the model's probabilities are far too
    high. The map is learned, without weights, from a quarter of the training IDs that the
    model hasn't seen; it never falls as the probability rises.
    """

    def build() -> tuple[PipelineModel, IsotonicRegressionModel]:
        train, _ = split(spark, base_dir)
        fitting, held = M.split_by_key(train, test_percent=25, seed=M.SEED + 1)
        model = M.fit(with_training_weights(fitting), "lr", "high_risk", "class_weight")
        seen = M.score(model, held, "high_risk").select("p1", F.col("high_risk").cast("double").alias("high_risk"))
        return model, IsotonicRegression(featuresCol="p1", labelCol="high_risk").fit(seen)

    return reuse(spark, base_dir, ["accident_records"], ("calibrated model",), build)


def save_calibrated_model(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Save the model and its calibration under ``folder``."""
    for name, part in zip(("model", "calibration"), calibrated_model(spark, base_dir), strict=True):
        part.write().overwrite().save(f"{folder}/{name}")


def calibrated_high_risk(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """How well the weighted model's probabilities match what happened, before and after calibration.

    The model and its calibration are saved under ``folder``, by default a new one in the
    session's checkpoint folder, and the test rows are scored with what was saved.
    """
    folder = folder or stream_workspace(spark, "calibrated-model")
    save_calibrated_model(spark, base_dir, folder)
    _, test = split(spark, base_dir)
    scored_rows = M.score(PipelineModel.load(f"{folder}/model"), test, "high_risk").select("high_risk", "p1")
    scored_rows = IsotonicRegressionModel.load(f"{folder}/calibration").transform(scored_rows)
    return M.reliability(scored_rows, {"raw": "p1", "calibrated": "prediction"})
