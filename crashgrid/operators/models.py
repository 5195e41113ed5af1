"""Severity models with MLlib: preprocessing pipeline, deterministic split, metrics.

The split assigns each record ID to training or test by a seeded hash, so every row of an
ID lands on one side, a recomputed partition gives the same assignment, and no driver-side
sampling is involved. Preprocessing (imputation, indexing, encoding, assembly) is
fitted on training rows only and saved inside the model pipeline.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.functions.numeric import half_up_ratio
from crashgrid.schema import ROAD_FLAGS

NUMERIC_FEATURES = (
    "hour", "day_of_week", "month", "year", "is_weekend", "is_rush_hour", "is_night",
    "duration_min", "Distance_mi", "Temperature_F", "Humidity_pct", "Pressure_in",
    "Visibility_mi", "Wind_Speed_mph", "Precipitation_in", "precip_missing",
) + ROAD_FLAGS + ("Start_Lat", "Start_Lng")
CATEGORICAL_FEATURES = ("weather_group", "County", "State")
SEED = 42
TEST_PERCENT = 20
#: Rows of one partition that an executor can hold while a model passes over them.
PARTITION_ROWS = 1_000_000
#: A forest notes the node of each row in each tree as long as there are no more of these notes.
NOTED_NODES = 400_000_000


def spread(rows: DataFrame, n_rows: int, key: str = "ID") -> DataFrame:
    """The rows, about ``n_rows``, dealt evenly over all cores, always in the same order.

    A model passes over its rows many times, with one task for each of their partitions. With
    a multiple of the number of cores, no core waits for the others at the end of a pass; with
    no more partitions than needed, few partial sums are sent around.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * max(1, math.ceil(n_rows / (cores * PARTITION_ROWS))), key).sortWithinPartitions(key, *(c for c in ("Severity", "duration_min") if c in rows.columns))


def split_by_key(df: DataFrame, key: str = "ID", test_percent: int = TEST_PERCENT,
                 seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split on a seeded hash of ``key``."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(100))
    return df.filter(bucket >= test_percent), df.filter(bucket < test_percent)


def feature_pipeline(numeric: Sequence[str] = NUMERIC_FEATURES,
                     categorical: Sequence[str] = CATEGORICAL_FEATURES, empty: Sequence[str] = ()) -> list:
    """Stages that turn feature-layer rows into numbers without nulls and category codes; nulls
    are imputed (numbers) or given their own category (text), so no row is ever dropped. Numbers
    named in ``empty`` are null in every training row, so they have no mean; they always count as 0."""
    casts = ", ".join([(f"CAST(0 AS DOUBLE) AS `{c}__d`" if c in empty else f"CAST(`{c}` AS DOUBLE) AS `{c}__d`") for c in numeric]
                      + [f"coalesce(`{c}`, '(null)') AS `{c}__s`" for c in categorical])
    prep = SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")
    imputer = Imputer(inputCols=[f"{c}__d" for c in numeric], outputCols=[f"{c}__i" for c in numeric],
                      strategy="mean")
    indexer = StringIndexer(inputCols=[f"{c}__s" for c in categorical],
                            outputCols=[f"{c}__x" for c in categorical], handleInvalid="keep")
    return [prep, imputer, indexer]


def one_hot(categorical: Sequence[str] = CATEGORICAL_FEATURES) -> OneHotEncoder:
    """A slot for each category, which linear models need."""
    return OneHotEncoder(inputCols=[f"{c}__x" for c in categorical],
                         outputCols=[f"{c}__v" for c in categorical], handleInvalid="keep")


def category_means(coded: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES, smoothing: float = 20.0) -> SQLTransformer:
    """Each text column as one number: the mean label of the category's training rows.

    Trees cut this order wherever it helps, and their time and memory don't grow with the
    number of categories. Means of few rows are drawn towards the overall one, as if
    ``smoothing`` average rows were added; categories unseen in training get the overall mean.
    """
    codes = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"{c}__x").cast("int").alias("code")) for c in categorical]))
    sums = coded.select("label", codes).groupBy("name", "code").agg(F.sum("label").alias("total"), F.count("label").alias("n")).collect()
    columns = []
    for c in categorical:
        own = sorted((r for r in sums if r["name"] == c), key=lambda r: r["code"])
        overall = sum(r["total"] or 0 for r in own) / max(sum(r["n"] for r in own), 1)
        means = [((r["total"] or 0) + smoothing * overall) / (r["n"] + smoothing) for r in own] + [overall]
        columns.append(f"array({', '.join(f'{m!r}D' for m in means)})[CAST(`{c}__x` AS INT)] AS `{c}__v`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def assembler(numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[f"{c}__i" for c in numeric] + [f"{c}__v" for c in categorical],
        outputCol="features", handleInvalid="keep",
    )


def classifier(algo: str, task: str, weight_col: str | None = None):
    """The MLlib estimator for ``algo`` in ``lr``, ``rf``, ``gbt``."""
    if algo == "lr":
        kw = dict(maxIter=60, regParam=0.001, elasticNetParam=0.0, standardization=True,
                  family="multinomial" if task == "severity" else "binomial")
        if weight_col:
            kw["weightCol"] = weight_col
        return LogisticRegression(featuresCol="features", labelCol="label", **kw)
    if algo == "rf":
        kw = dict(numTrees=40, maxDepth=12, seed=SEED, subsamplingRate=0.8, featureSubsetStrategy="onethird",
                  minInstancesPerNode=2)
        if weight_col:
            kw["weightCol"] = weight_col
        return RandomForestClassifier(featuresCol="features", labelCol="label", **kw)
    if algo == "gbt":
        if task != "high_risk":
            raise ValueError("gradient-boosted trees are binary only")
        return GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5, seed=SEED)
    raise ValueError(f"unknown algorithm {algo!r}")


def with_label(df: DataFrame, task: str) -> DataFrame:
    """``label``: Severity 1-4 as 0-3 for the severity task, ``high_risk`` for the binary one."""
    if task == "severity":
        return df.withColumn("label", (F.col("Severity") - 1).cast("double"))
    return df.withColumn("label", F.col("high_risk").cast("double"))


def fit(train: DataFrame, algo: str, task: str, weight_col: str | None = None) -> PipelineModel:
    """Learn ``task`` from the rows of ``train``: preprocessing and model in one pipeline."""
    held = train.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c).cast("double")).alias(c) for c in NUMERIC_FEATURES]).first()
    empty = [c for c in NUMERIC_FEATURES if not held[c]]
    train = with_label(train, task)
    prepared = Pipeline(stages=feature_pipeline(empty=empty)).fit(train)
    coded = prepared.transform(train)
    learner = classifier(algo, task, weight_col)
    if algo == "lr":
        model = Pipeline(stages=[one_hot(), assembler(), learner]).fit(coded)
        return PipelineModel(stages=prepared.stages + model.stages)
    if algo == "rf" and held["rows"] * learner.getNumTrees() <= NOTED_NODES:
        # Else each pass follows every row from the root of each tree. The trees are the same.
        learner = learner.setCacheNodeIds(True).setCheckpointInterval(-1)
    encoder = category_means(coded)
    # Trees read their rows several times before they keep them in a form of their own.
    vectors = assembler().transform(encoder.transform(coded)).select("label", "features", *([weight_col] if weight_col else [])).persist()
    trees = learner.fit(vectors)
    vectors.unpersist()
    return PipelineModel(stages=[*prepared.stages, encoder, assembler(), trees])


def score(model: PipelineModel, test: DataFrame, task: str) -> DataFrame:
    """Test rows with ``label``, ``probability`` of class 1 (binary) and ``predicted``."""
    out = model.transform(with_label(test, task))
    if task == "severity":
        return out.withColumn("predicted", (F.col("prediction") + 1).cast("int")).withColumn(
            "label_class", F.col("Severity").cast("int")
        )
    p1 = vector_to_array("probability")[1]
    return out.withColumn("p1", p1).withColumn("predicted", (F.col("p1") >= 0.5).cast("int"))


def confusion(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per pair of class and predicted class. They are few, and counted here, so that what builds on them doesn't score the rows again."""
    counts = scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    return scored.sparkSession.createDataFrame(counts.collect(), counts.schema)


def per_class_metrics(conf: DataFrame) -> DataFrame:
    """Support, precision (null when never predicted), recall and F1 per true class."""
    sup = conf.groupBy("label").agg(F.sum("n").alias("support"))
    pred = conf.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    tp = conf.filter(F.col("label") == F.col("prediction")).select("label", F.col("n").alias("tp"))
    m = sup.join(pred, "label", "left").join(tp, "label", "left").fillna(0, ["predicted", "tp"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted"))
    recall = F.col("tp") / F.col("support")
    f1 = F.when((F.coalesce(precision, F.lit(0.0)) + recall) > 0,
                2 * F.coalesce(precision, F.lit(0.0)) * recall / (F.coalesce(precision, F.lit(0.0)) + recall)
                ).otherwise(F.lit(0.0))
    return m.select(
        F.col("label").cast("int"), F.col("support").cast("long"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


def multiclass_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, weighted F1/precision/recall and macro precision/recall on test rows.

    All come from the small per-class table; a class never predicted has precision 0 in
    the macro and weighted means.
    """
    pc = per_class_metrics(confusion(scored, "label_class", "predicted"))
    p = F.coalesce(F.col("precision"), F.lit(0.0))
    agg = pc.agg(
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
        F.avg(p).alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        (F.sum(p * F.col("support")) / F.sum("support")).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("weighted_recall"),
    )
    return long_metrics(agg)


def long_metrics(wide: DataFrame) -> DataFrame:
    """One-row wide metrics to ``(metric, value)`` rows."""
    cols = wide.columns
    rows = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])
    return wide.select(F.inline(rows))


def binary_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, F1, recall of class 1, ROC-AUC and PR-AUC of class-1 probabilities.

    The rows are scored once; all metrics come from their kept labels and probabilities.
    """
    scored = scored.select("label", "p1", "predicted").persist()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p1", labelCol="label", metricName="areaUnderROC")
    roc = auc.evaluate(scored)
    pr = auc.copy({auc.metricName: "areaUnderPR"}).evaluate(scored)
    counts = _binary_counts(scored, F.col("predicted") == 1)
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    wide = counts.select(
        ((tp + tn) / (tp + fp + tn + fn)).alias("accuracy"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0).alias("f1"),
        recall.alias("high_risk_recall"),
        F.lit(roc).alias("roc_auc"),
        F.lit(pr).alias("pr_auc"),
    ).first()
    scored.unpersist()
    return counts.sparkSession.createDataFrame(
        [(name, None if value is None else float(value)) for name, value in wide.asDict().items()], "metric string, value double")


def _binary_counts(scored: DataFrame, positive: Column) -> DataFrame:
    y = F.col("label") == 1
    return scored.agg(
        F.count_if(positive & y).alias("tp"), F.count_if(positive & ~y).alias("fp"),
        F.count_if(~positive & ~y).alias("tn"), F.count_if(~positive & y).alias("fn"),
    )


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] | None = None) -> DataFrame:
    """Confusion counts with precision, recall and F1 per probability cut-off, one scan."""
    if thresholds is None:
        thresholds = [round(0.05 * i, 2) for i in range(1, 20)]
    y = F.col("label") == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pos = F.col("p1") >= F.lit(t)
        aggs += [F.count_if(pos & y).alias(f"tp{i}"), F.count_if(pos & ~y).alias(f"fp{i}"),
                 F.count_if(~pos & ~y).alias(f"tn{i}"), F.count_if(~pos & y).alias(f"fn{i}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"),
                 F.col(f"tp{i}").cast("long").alias("tp"), F.col(f"fp{i}").cast("long").alias("fp"),
                 F.col(f"tn{i}").cast("long").alias("tn"), F.col(f"fn{i}").cast("long").alias("fn"))
        for i, t in enumerate(thresholds)
    ])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).when(
        precision.isNotNull() & recall.isNotNull(), F.lit(0.0))
    return wide.select(F.inline(rows)).select(
        "threshold", "tp", "fp", "tn", "fn",
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


def class_weights(features: DataFrame) -> DataFrame:
    """Balancing weight ``N / (K * n)`` per class of both labels (severity and high risk)."""
    per = features.groupBy("Severity", "high_risk").agg(F.count(F.lit(1)).alias("n"))
    sev = per.groupBy(F.col("Severity").alias("class")).agg(F.sum("n").alias("n")).withColumn("task", F.lit("severity"))
    hi = per.groupBy(F.col("high_risk").alias("class")).agg(F.sum("n").alias("n")).withColumn("task", F.lit("high_risk"))
    both = sev.unionByName(hi).filter(F.col("class").isNotNull())
    w = Window.partitionBy("task")  # at most a handful of classes per task
    return both.select(
        "task", F.col("class").cast("int"), F.col("n").cast("long"),
        (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("weight"),
    )


def stratified_rebalance(features: DataFrame, label: str = "high_risk", seed: int = SEED,
                         buckets: int = 4096) -> DataFrame:
    """Keep every row of the smaller class and about as many rows of the larger one.

    A seeded hash deals rows to buckets, so the same seed keeps the same rows. One aggregate
    counts them; buckets of the larger class are then kept up to the one that brings its
    count nearest to the smaller class, which leaves a difference of half a bucket at most.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in features.columns], F.lit(seed)), F.lit(buckets))
    sizes = features.groupBy(F.col(label).alias("y"), bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    total = {y: sum(r["n"] for r in sizes if r["y"] == y) for y in (0, 1)}
    minority = 1 if total[1] <= total[0] else 0
    held, best = 0, (total[minority], 0)
    for r in sorted((r for r in sizes if r["y"] == 1 - minority), key=lambda r: r["b"]):
        held += r["n"]
        best = min(best, (abs(held - total[minority]), r["b"] + 1))
    return features.filter((F.col(label) == minority) | (bucket < F.lit(best[1])))


def feature_names(model: PipelineModel, sample: DataFrame) -> list[str]:
    """Names of the assembled vector's slots: source column, plus category when encoded."""
    prep = PipelineModel(stages=model.stages[:-1])
    meta = prep.transform(sample.limit(1)).schema["features"].metadata
    attrs = []
    for group in meta.get("ml_attr", {}).get("attrs", {}).values():
        attrs.extend(group)
    names = [""] * meta.get("ml_attr", {}).get("num_attrs", len(attrs))
    for a in attrs:
        names[a["idx"]] = a.get("name", f"f{a['idx']}")
    return [_clean_name(n) for n in names]


def _clean_name(name: str) -> str:
    for suffix in ("__i", "__d", "__v"):
        if name.endswith(suffix):
            return name[: -len(suffix)]
    if "__v_" in name:
        col, cat = name.split("__v_", 1)
        return f"{col}={cat}"
    return name


def importances(model: PipelineModel, names: list[str]) -> list[tuple[str, float]]:
    """Per feature: tree importance (sums to 1) or the largest absolute coefficient."""
    est = model.stages[-1]
    if hasattr(est, "featureImportances"):
        vals = est.featureImportances.toArray()
    else:
        mat = est.coefficientMatrix.toArray()
        vals = abs(mat).max(axis=0)
    return [(names[i] if i < len(names) else f"f{i}", float(v)) for i, v in enumerate(vals)]


def observed_and_predicted(scored_regions: DataFrame) -> DataFrame:
    """Per region: scored rows, observed high-risk share (4 places) and mean probability."""
    n = F.count(F.lit(1))
    return scored_regions.groupBy("geoid").agg(
        n.cast("long").alias("n_scored"),
        half_up_ratio(F.sum("high_risk"), n, 4).alias("observed_rate"),
        F.avg("probability").alias("mean_predicted"),
    )


def reliability(scored: DataFrame, stages: dict[str, str], label: str = "high_risk", bins: int = 10) -> DataFrame:
    """``stage, bin, n, mean_probability, observed_rate`` for each stage's column of probabilities."""
    each = F.explode(F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(c).alias("p")) for stage, c in stages.items()]))
    rows = scored.select(F.col(label).alias("label"), each.alias("s")).select("label", "s.*")
    rows = rows.withColumn("bin", F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int"))
    return rows.groupBy("stage", "bin").agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_probability"), F.avg("label").alias("observed_rate"))
