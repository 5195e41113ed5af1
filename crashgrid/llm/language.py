"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language over every labelled text and sums the counts in Spark;
only the table of ``languages x buckets`` counts reaches the driver. Scoring broadcasts the
log-probability matrix and multiplies it with each batch's sparse rows of n-gram buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.llm.words import mix, slices

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams per language; ``log_prob`` is buckets x languages."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray
    sizes: tuple[int, ...]


def _ngrams(texts: pa.Array, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of every text, and each text's first n-gram (one more at the end).

    Texts are lower-cased and padded with a space on both sides.
    """
    rows = [f" {t.lower()} " if t else "" for t in texts.to_pylist()]
    chars = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    first = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    text_of = np.repeat(np.arange(len(rows)), np.diff(first))
    ids, owner = [], []
    for size in sizes:
        n = len(chars) - size + 1
        if n <= 0:
            continue
        key = np.full(n, np.uint64(size))
        for j in range(size):
            key = key * np.uint64(0x100000001B3) + chars[j : j + n]
        within = text_of[:n] == text_of[size - 1 :]
        ids.append((mix(key[within]) % np.uint64(buckets)).astype(np.int64))
        owner.append(text_of[:n][within])
    if not ids:
        return np.empty(0, np.int64), np.zeros(len(rows) + 1, np.int64)
    ids, owner = np.concatenate(ids), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return ids[order], np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(rows)))))


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    sizes: tuple[int, ...] = (1, 2, 3),
    buckets: int = 1 << 15,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Fit the model on all rows with a language; null texts count for the prior only.

    Without any labelled row the model knows no language, and every text is undetermined.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            ids, first = _ngrams(batch.column("text"), sizes, buckets)
            languages = np.array(batch.column("language").to_pylist(), dtype=object)
            for language in set(languages):
                own = np.repeat(languages == language, np.diff(first))
                total = totals.setdefault(language, np.zeros(buckets + 1, np.int64))
                total[:buckets] += np.bincount(ids[own], minlength=buckets)
                total[buckets] += int((languages == language).sum())
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"language": pa.array([language] * len(at), pa.string()), "bucket": pa.array(at, pa.int64()), "n": pa.array(total[at], pa.int64())})

    labelled = docs.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).where("language is not null")
    counts = labelled.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    languages = tuple(sorted(set(table.column("language").to_pylist())))
    matrix = np.zeros((buckets + 1, len(languages)))
    column = np.searchsorted(np.array(languages, dtype=object), np.array(table.column("language").to_pylist(), dtype=object)) if languages else []
    matrix[table.column("bucket").to_numpy(), column] = table.column("n").to_numpy()
    texts, matrix = matrix[buckets], matrix[:buckets] + smoothing
    log_prior = np.log(texts / texts.sum()) if languages else texts
    return LanguageModel(languages, log_prior, np.log(matrix / matrix.sum(0)).astype(np.float32), sizes)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    Texts that are null or hold no letter are ``und`` with score 0, and so is everything
    when the model knows no language. Existing columns of these names are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    out = docs.withColumns({"lang_pred": F.when(~has_letter, UNDETERMINED), "score": F.when(~has_letter, 0.0)})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, dtype=object)
        for batch in slices(batches, text_col):
            ids, first = _ngrams(batch.column(text_col), model.sizes, len(model.log_prob))
            rows = np.flatnonzero(np.diff(first))
            total = np.tile(model.log_prior, (batch.num_rows, 1))
            for k in range(len(names)):
                if len(rows):
                    total[rows, k] += np.add.reduceat(model.log_prob[:, k][ids], first[rows], dtype=np.float64)
            total -= total.max(1, keepdims=True)
            best = total.argmax(1)
            certainty = 1 / np.exp(total).sum(1)
            known = batch.column("lang_pred").is_valid().to_numpy(zero_copy_only=False)
            for name, values, plain in (("lang_pred", names[best], UNDETERMINED), ("score", certainty, 0.0)):
                at = batch.schema.get_field_index(name)
                field = batch.schema.field(at)
                batch = batch.set_column(at, field, pa.array(np.where(known, plain, values).tolist(), field.type))
            yield batch

    return out.mapInArrow(score, out.schema)
