"""Severity grades of toxic text by cumulative-link ordinal regression.

One weight vector over sparse text features serves all grades, and ordered thresholds split
its score: P(grade > k) = logistic(score - threshold[k]). The output is the expected grade.

Features are hashed words and word beginnings, so that inflected forms count together. A text
has a feature or not; how often it occurs makes no difference, nor does the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.llm.words import slices

STEMS = (4, 5)
MARKS = ".,;:!?\"'()[]{}<>|*#%&$"


def text_features(text: str | None) -> set[str]:
    """Lower-cased words of a text and their first letters (those of longer words end in ``*``)."""
    words = {word.strip(MARKS) for word in set((text or "").lower().split())}
    return words | {word[:n] + "*" for word in words for n in STEMS if len(word) > n}


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature and the thresholds between neighbouring grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, texts: list[str | None]) -> np.ndarray:
        """P(grade > k) of each text, texts x thresholds."""
        known = self.weights
        score = np.array([sum(known[f] for f in text_features(t) & known.keys()) for t in texts])
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, features: int, penalty: float = 0.3, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the penalised likelihood (Adam steps).

    ``rows`` holds the indexes of each text's features. Thresholds are kept in order by
    learning the first one and the logarithms of the gaps between them.
    """
    top = max(int(grades.max()), 1) if len(grades) else 1
    column = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = np.concatenate([np.zeros(features), [1.0], np.zeros(top - 1)])
    first, second = np.zeros_like(value), np.zeros_like(value)
    at = np.arange(len(rows))
    for step in range(1, steps + 1):
        weights, gaps = value[:features], np.exp(value[features + 1 :])
        cuts = value[features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column], len(rows))
        above = _logistic(score[:, None] - cuts)
        edges = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-9)
        slope = edges * (1 - edges)
        to_score = (slope[at, grades] - slope[at, grades + 1]) / chance
        to_cut = np.zeros((len(rows), top + 2))
        np.add.at(to_cut, (at, grades), -slope[at, grades] / chance)
        np.add.at(to_cut, (at, grades + 1), slope[at, grades + 1] / chance)
        by_cut = to_cut[:, 1:-1].sum(0)
        up = np.concatenate([
            np.bincount(column, to_score[row], features) - penalty * weights,
            [by_cut.sum()],
            [by_cut[k + 1 :].sum() * gaps[k] for k in range(top - 1)],
        ])
        first, second = 0.9 * first + 0.1 * up, 0.99 * second + 0.01 * up * up
        value = value + 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return value[:features], value[features] + np.concatenate([[0.0], np.cumsum(np.exp(value[features + 1 :]))])


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    most_rows: int = 20_000,
    features: int = 4096,
    least_texts: int = 5,
    least_score: float = 4.0,
    split_top: int = 1,
) -> SeverityModel:
    """Fit on about ``most_rows`` labelled texts at most, drawn by the hash of their id.

    The ``features`` words and beginnings whose presence differs most between grade 0 and
    the others are kept, among those that at least ``least_texts`` texts have and whose
    difference is at least ``least_score`` standard deviations. Rows with a
    null text or grade are left out. Without both kinds of text every text is graded 0.

    Labels that only say toxic or not give two grades. With ``split_top`` above 1, texts of
    the top grade are divided into so many grades of equal size by the score of a first fit.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).dropna()
    share = min(1.0, most_rows / max(1, usable.count()))
    few = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    drawn = texts.join(F.broadcast(few), "id").select("text", "grade")  # most_rows bounds the broadcast

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [sorted(text_features(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"grade": batch.column("grade"), "features": pa.array(found, pa.list_(pa.string()))})

    sample = drawn.mapInArrow(extract, "grade int, features array<string>").persist()
    bad = F.sum(F.when(F.col("grade") > 0, 1).otherwise(0))
    sizes = sample.agg(F.count("*").alias("n"), F.coalesce(bad, F.lit(0)).alias("bad")).first()
    if not sizes.bad or sizes.bad == sizes.n:
        sample.unpersist()
        return SeverityModel({}, np.array([40.0]))
    held = sample.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), bad.alias("bad"))
    rate = sizes.bad / sizes.n
    score = (F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    kept = held.where((F.col("n") >= least_texts) & (F.abs(score) >= least_score)).orderBy(F.abs(score).desc(), "feature").limit(features)
    names = [r.feature for r in kept.collect()]
    place = {name: k for k, name in enumerate(names)}
    shared = docs.sparkSession.sparkContext.broadcast(place)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = [[known[f] for f in fs if f in known] for fs in batch.column("features").to_pylist()]
            yield pa.RecordBatch.from_pydict({"grade": batch.column("grade"), "features": pa.array(rows, pa.list_(pa.int32()))})

    table = sample.mapInArrow(index, "grade int, features array<int>").toArrow()
    sample.unpersist()
    rows = [np.array(r, dtype=np.int64) for r in table.column("features").to_pylist()]
    grades = table.column("grade").to_numpy().astype(np.int64)
    weights, thresholds = fit_ordinal(rows, grades, len(names))
    if split_top > 1:
        at = np.flatnonzero(grades == grades.max())
        order = np.argsort([weights[rows[k]].sum() for k in at], kind="stable")
        grades[at[order]] += np.arange(len(at)) * split_top // len(at)
        weights, thresholds = fit_ordinal(rows, grades, len(names))
    return SeverityModel(dict(zip(names, weights.tolist(), strict=True)), thresholds)


def grade_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Add ``severity`` (the expected grade), ``grade`` (the most likely one) and ``toxic``.

    A text is toxic when a grade above 0 is more likely than not. Null and empty texts have
    severity 0. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.withColumns({"severity": F.lit(0.0), "grade": F.lit(0), "toxic": F.lit(False)})

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            above = shared.value.above(texts)
            above[[not (t and t.strip()) for t in texts]] = 0
            edges = np.hstack([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))])
            likely = (edges[:, :-1] - edges[:, 1:]).argmax(1)
            for name, column in (("severity", above.sum(1)), ("grade", likely), ("toxic", above[:, 0] > 0.5)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(column).cast(batch.schema.field(at).type))
            yield batch

    return out.mapInArrow(grade, out.schema)
