"""Models: split discipline, metric laws and the planted-signal bars."""

from __future__ import annotations

import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from crashgrid.operators import models as M
from crashgrid.plans import layers as L
from crashgrid.plans import modelling


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_split_is_by_id_and_deterministic(spark, small_dir):
    feats = L.feature_layer(spark, small_dir)
    train, test = M.split_by_key(feats)
    assert train.join(test, "ID", "left_semi").count() == 0
    assert train.count() + test.count() == feats.count()
    again = M.split_by_key(feats)[1]
    assert sorted(r.ID for r in test.select("ID").collect()) == sorted(r.ID for r in again.select("ID").collect())


def test_binary_models_beat_chance(spark, mid_dir):
    lr = _metrics(modelling.high_risk_lr(spark, mid_dir))
    assert lr["roc_auc"] > 0.6 and all(0 <= v <= 1 for v in lr.values())
    weighted = _metrics(modelling.class_weighted_high_risk_lr(spark, mid_dir))
    assert weighted["high_risk_recall"] >= lr["high_risk_recall"]


def test_severity_model_and_per_class_laws(spark, mid_dir):
    m = _metrics(modelling.severity_multiclass_rf(spark, mid_dir))
    pc = modelling.severity_per_class_metrics(spark, mid_dir).collect()
    _, test = modelling.split(spark, mid_dir)
    assert sum(r.support for r in pc) == test.count()
    acc = sum(r.recall * r.support for r in pc) / sum(r.support for r in pc)
    assert abs(acc - m["accuracy"]) < 1e-12
    train, _ = modelling.split(spark, mid_dir)
    top = train.groupBy("Severity").count().orderBy(F.col("count").desc()).first().Severity
    share = test.filter(F.col("Severity") == top).count() / test.count()
    majority_wf1 = share * (2 * share / (share + 1))
    assert m["weighted_f1"] >= majority_wf1 - 1e-12


def test_threshold_sweep_laws(spark, mid_dir):
    rows = modelling.high_risk_threshold_sweep(spark, mid_dir).orderBy("threshold").collect()
    assert len(rows) == 19
    assert len({r.tp + r.fn for r in rows}) == 1 and len({r.fp + r.tn for r in rows}) == 1
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(rows, rows[1:]))


def test_class_weights_and_rebalance(spark, mid_dir):
    feats = L.feature_layer(spark, mid_dir)
    n = feats.count()
    w = modelling.class_weights(spark, mid_dir).collect()
    for task in ("severity", "high_risk"):
        rows = [r for r in w if r.task == task]
        assert abs(sum(r.n * r.weight for r in rows) - n) < 1e-6
        assert max(r.n * r.weight for r in rows) - min(r.n * r.weight for r in rows) < 1e-6
    reb = modelling.stratified_rebalance(spark, mid_dir)
    c = {r.high_risk: r["count"] for r in reb.groupBy("high_risk").count().collect()}
    assert abs(c[0] - c[1]) <= max(100, 0.02 * c[1])
    assert reb.columns == feats.columns
    again = modelling.stratified_rebalance(spark, mid_dir)
    assert reb.exceptAll(again).count() == 0


def test_saved_model_round_trip(spark, small_dir, scratch):
    from pyspark.ml import PipelineModel

    path = os.path.join(scratch, "model")
    modelling.save_model(spark, small_dir, "high_risk_lr", path)
    loaded = PipelineModel.load(path)
    _, test = modelling.split(spark, small_dir)
    assert loaded.transform(M.with_label(test, "high_risk")).count() == test.count()


def test_rebalanced_forest_raises_recall(spark, mid_dir):
    plain = _metrics(modelling.high_risk_rf(spark, mid_dir))
    reb = _metrics(modelling.rebalanced_high_risk_rf(spark, mid_dir))
    assert plain["roc_auc"] > 0.6 and reb["high_risk_recall"] >= plain["high_risk_recall"]
    gbt = _metrics(modelling.high_risk_gbt(spark, mid_dir))
    assert gbt["roc_auc"] > 0.6


def test_rebalance_stays_within_tolerance_for_many_seeds(spark):
    rows = spark.range(45_000).select("id", (F.col("id") < 5_031).cast("int").alias("high_risk")).persist()
    for seed in range(20):
        kept = M.stratified_rebalance(rows, seed=seed)
        n = {r.high_risk: r["count"] for r in kept.groupBy("high_risk").count().collect()}
        assert n[1] == 5_031 and abs(n[0] - n[1]) <= 101
    rows.unpersist()


def test_models_fit_with_a_reading_that_is_always_null(spark, small_dir):
    rows = L.feature_layer(spark, small_dir).withColumn("Pressure_in", F.lit(None).cast("double")).persist()
    for algo, task in (("lr", "high_risk"), ("rf", "severity")):
        assert M.score(M.fit(rows, algo, task), rows, task).where("prediction is not null").count() == rows.count()
    rows.unpersist()


def test_comparison_and_importances(spark, small_dir):
    rows = {r.model: r for r in modelling.model_comparison(spark, small_dir).collect()}
    assert set(rows) == {"severity_multiclass_lr", "severity_multiclass_rf", "high_risk_lr", "high_risk_rf", "high_risk_gbt"}
    single = _metrics(modelling.severity_multiclass_lr(spark, small_dir))
    row = rows["severity_multiclass_lr"]
    assert (row.accuracy, row.weighted_f1, row.roc_auc) == (single["accuracy"], single["weighted_f1"], None)
    found = modelling.feature_importances(spark, small_dir).toPandas()
    trees = found[found.model.isin(["severity_multiclass_rf", "high_risk_rf", "high_risk_gbt"])]
    assert set(found.model) == set(rows) and (found.importance >= 0).all()
    assert all(abs(total - 1) < 1e-6 for total in trees.groupby("model").importance.sum())


def test_confusion_scores_and_county_means(spark, small_dir):
    _, test = modelling.split(spark, small_dir)
    matrix = modelling.severity_confusion_matrix(spark, small_dir).collect()
    truth = {r.Severity: r["count"] for r in test.groupBy("Severity").count().collect()}
    assert {k: sum(r.n for r in matrix if r.label == k) for k in truth} == truth
    scores = modelling.high_risk_scores(spark, small_dir).toPandas()
    assert len(scores) == test.count() and scores.probability.between(0, 1).all()
    assert ((scores.probability >= 0.5) == (scores.prediction == 1)).all()
    counties = modelling.county_predicted_risk(spark, small_dir).toPandas()
    assert counties.mean_predicted.between(scores.probability.min(), scores.probability.max()).all()
    assert 0 < counties.n_scored.sum() <= len(scores)


def test_year_split_counts(spark, small_dir):
    m = _metrics(modelling.year_split_high_risk_evaluation(spark, small_dir, 2022))
    years = {r.year: r["count"] for r in L.feature_layer(spark, small_dir).groupBy("year").count().collect()}
    assert m["n_test"] == years[2022] and m["n_train"] == sum(n for y, n in years.items() if y < 2022)


def test_trees_read_one_number_per_text_column(spark, small_dir):
    """However many counties there are, and also for one that training never saw."""
    rows = L.feature_layer(spark, small_dir).persist()
    model = M.fit(rows, "gbt", "high_risk")
    assert model.stages[-1].numFeatures == len(M.NUMERIC_FEATURES) + len(M.CATEGORICAL_FEATURES)
    unseen = rows.withColumn("County", F.lit("Nowhere"))
    assert M.score(model, unseen, "high_risk").where("p1 between 0 and 1").count() == rows.count()
    rows.unpersist()


def test_metrics_per_class_score_each_row_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def predict(severity):
        scored.add(1)
        return 2

    rows = spark.range(40).select((F.col("id") % 4 + 1).cast("int").alias("label_class")).withColumn("predicted", predict("label_class"))
    found = {r.metric: r.value for r in M.multiclass_metrics(rows).collect()}
    assert found["accuracy"] == 0.25 and scored.value == 40


def test_training_rows_are_dealt_evenly_over_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(1000).select(F.col("id").cast("string").alias("ID"))
    assert M.spread(rows, 1000).rdd.getNumPartitions() == cores
    assert M.spread(rows, cores * M.PARTITION_ROWS + 1).rdd.getNumPartitions() == 2 * cores


def test_a_forest_is_the_same_with_and_without_noted_nodes(spark, small_dir, monkeypatch):
    rows = L.feature_layer(spark, small_dir).persist()
    noted = M.fit(rows, "rf", "high_risk").stages[-1]
    monkeypatch.setattr(M, "NOTED_NODES", 0)
    followed = M.fit(rows, "rf", "high_risk").stages[-1]
    assert [t.toDebugString.split("\n", 1)[1] for t in noted.trees] == [t.toDebugString.split("\n", 1)[1] for t in followed.trees]
    rows.unpersist()


def test_models_of_short_passes_are_fitted_side_by_side(spark):
    together = Barrier(3)

    def work(name):
        if modelling.MODELS[name][0] != "rf":
            together.wait(timeout=20)  # fails unless three are at work at the same time
        return spark.range(len(name)).count()

    assert modelling.for_each_model(spark, work) == {name: len(name) for name in modelling.MODELS}


def test_rebalanced_rows_are_chosen_once_and_let_go(spark, small_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(modelling, "reuse", lambda spark, base_dir, tables, key, build: build())
    monkeypatch.setattr(modelling.M, "fit", lambda train, *rest: seen.append((train, train.storageLevel.useMemory)))
    modelling.fitted(spark, small_dir, "high_risk_rf", "rebalanced")
    (train, kept), = seen
    assert kept and not train.storageLevel.useMemory
