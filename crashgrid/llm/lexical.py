"""The best documents for each query by weighted common terms, through Bloom signatures.

1. One pass over the documents counts them, their terms and the documents that hold each
   asked term, and builds signatures: for a block of documents of similar size, one bitmap
   per bit of a Bloom filter, with a bit for each document. A term is entered once for each
   level of occurrences that it reaches.
2. The bitmaps of a term and level show every document that reaches it, and a few others. The
   sum of a query's weights over them is never below a document's score.
3. The documents with the highest bounds are scored exactly. The last place among them is a
   score that the final list reaches too, so documents with a lower bound are excluded.
4. All others are scored exactly on their whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.llm.storage import materialise, small_side
from crashgrid.llm.words import ALPHANUMERIC, hash_words, mix, slices

#: Levels of occurrences: a term that stands in a document LEVELS[i] times is entered i + 1 times.
LEVELS = np.array([1, 2, 3, 4, 6, 9, 14, 22, 40, 80])
#: Bits of a signature per entry of the largest document of a block, and bits set for an entry.
BITS_PER_ENTRY = 16
BITS_SET = 3
BLOCK_DOCS = 1024
SCALE = 1_000_000_000


@dataclass
class Queries:
    """Asked terms in ascending order of their hash, and each query's distinct terms."""

    ids: list
    terms: np.ndarray
    of_query: list[np.ndarray]

    @staticmethod
    def of(ids: list, texts: list[str | None]) -> Queries:
        words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        terms = np.unique(words.hash)
        pairs = zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)
        return Queries(ids, terms, [np.searchsorted(terms, np.unique(words.hash[a:b])) for a, b in pairs])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold an asked term, and the terms."""
        if not len(self.terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        found = np.flatnonzero(self.terms[at] == hashes)
        return found, at[found]


def _occurrences(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and number of occurrences for every distinct term of each document."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])))) if len(hashes) else np.empty(0, np.int64)
    return owner[new], hashes[new], np.diff(new, append=len(hashes))


def _places(terms: np.ndarray, level: np.ndarray, bits: int) -> list[np.ndarray]:
    """Bits of the signature that stand for each term at a level."""
    entry = mix(terms + (level.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    start, step = (entry >> np.uint64(32)).astype(np.int64), (entry & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return [(start + k * step) % bits for k in range(BITS_SET)]


def _signatures(docs: DataFrame, queries) -> DataFrame:
    """One row per block: ids, numbers of terms, width and bitmaps of its signatures, and its documents with each asked term."""

    def block(ids: list, lengths: np.ndarray, owner: np.ndarray, terms: np.ndarray, times: np.ndarray, id_type: pa.DataType) -> pa.RecordBatch:
        levels = np.searchsorted(LEVELS, times, side="right")
        entries = np.bincount(owner, weights=levels, minlength=len(ids))
        bits = int(max(64, BITS_PER_ENTRY * entries.max()))
        step = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
        row = (len(ids) + 7) // 8
        sliced = np.zeros(bits * row, np.uint8)
        holder = np.repeat(owner, levels)
        for place in _places(np.repeat(terms, levels), step, bits):
            np.bitwise_or.at(sliced, place * row + (holder >> 3), np.uint8(128) >> (holder & 7).astype(np.uint8))
        asked, held = np.unique(queries.value.find(terms)[1], return_counts=True)
        columns = [pa.array([ids], pa.list_(id_type)), pa.array([lengths]), pa.array([bits]), pa.array([sliced.tobytes()], pa.binary()), pa.array([asked]), pa.array([held])]
        return pa.RecordBatch.from_arrays(columns, names=["ids", "lengths", "bits", "slices", "asked", "held"])

    def blocks(waiting: list[tuple], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """Documents of similar size share a block, so that long ones don't widen the others' signatures."""
        waiting.sort(key=lambda doc: len(doc[2]))
        a = 0
        while a < len(waiting):
            b = a + 1
            while b < min(len(waiting), a + BLOCK_DOCS) and (len(waiting[b][2]) <= 2 * len(waiting[a][2]) + 64):
                b += 1
            part, a = waiting[a:b], b
            owner = np.repeat(np.arange(len(part)), [len(doc[2]) for doc in part])
            yield block([doc[0] for doc in part], np.array([doc[1] for doc in part]), owner, np.concatenate([doc[2] for doc in part]), np.concatenate([doc[3] for doc in part]), id_type)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, id_type = [], 0, None
        for batch in slices(batches, "text"):
            id_type = batch.column("id").type
            words = hash_words(batch.column("text"), ALPHANUMERIC)
            owner, terms, times = _occurrences(words.hash, words.first)
            cut = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            for k, (name, n) in enumerate(zip(batch.column("id").to_pylist(), np.diff(words.first).tolist(), strict=True)):
                if n:
                    waiting.append((name, n, terms[cut[k] : cut[k + 1]].copy(), times[cut[k] : cut[k + 1]].copy()))
                    held += int(cut[k + 1] - cut[k])
            if len(waiting) >= 4 * BLOCK_DOCS or held > 2_000_000:
                yield from blocks(waiting, id_type)
                waiting, held = [], 0
        yield from blocks(waiting, id_type)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(build, f"ids array<{kind}>, lengths array<long>, bits long, slices binary, asked array<long>, held array<long>")


@dataclass
class Weights:
    """Weight of each asked term, and what a document's length is compared with."""

    weight: np.ndarray
    documents: int
    terms: int

    def penalty(self, lengths: np.ndarray) -> np.ndarray:
        """100 for a document of mean length, and half as much as that for a very short one."""
        return 50 + 50 * lengths * self.documents // self.terms

    @staticmethod
    def share(times: np.ndarray | int, penalty: np.ndarray) -> np.ndarray:
        """What occurrences count: more for each, but ever less."""
        return SCALE * times // (1000 * times + 20 * penalty)


def _bounds(batch: pa.RecordBatch, queries: Queries, weights: Weights) -> Iterator[tuple[list, np.ndarray]]:
    """Ids of each block, and queries x documents upper bounds of their scores."""
    for ids, lengths, bits, packed in zip(*(batch.column(c) for c in ("ids", "lengths", "bits", "slices")), strict=True):
        penalty, bits = weights.penalty(lengths.values.to_numpy()), bits.as_py()
        sliced = np.frombuffer(packed.as_buffer(), np.uint8).reshape(bits, -1)
        most = [weights.share(int(n) - 1, penalty) for n in LEVELS[1:]] + [np.full(len(penalty), SCALE // 1000)]
        of_term = np.zeros((len(queries.terms), len(penalty)), np.int64)
        left, below = np.arange(len(queries.terms)), np.uint8(255)
        for level, top in enumerate(most):
            # A document that reaches a level has also reached those below it.
            here = below & np.bitwise_and.reduce([sliced[p] for p in _places(queries.terms[left], np.full(len(left), level), bits)])
            reached = here.any(axis=1)
            left, below = left[reached], here[reached]
            if not len(left):
                break
            term, doc = np.nonzero(np.unpackbits(below, axis=1, count=len(penalty)))
            of_term[left[term], doc] = top[doc]
        of_term *= weights.weight[:, None]
        yield ids, np.array([of_term[terms].sum(axis=0) for terms in queries.of_query], np.int64).reshape(len(queries.ids), len(penalty))


def _highest(blocks: DataFrame, queries, weights: Weights, k: int, id_type) -> DataFrame:
    """(query, id) of the documents with the ``k`` highest bounds."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[tuple]] = [[] for _ in queries.value.ids]
        for batch in batches:
            for ids, bounds in _bounds(batch, queries.value, weights):
                for q, row in enumerate(bounds):
                    top = np.argpartition(-row, k)[:k] if len(row) > k else np.arange(len(row))
                    low = kept[q][-1][0] if len(kept[q]) == k else 0
                    top = top[row[top] > low]
                    if len(top):
                        kept[q] = sorted(kept[q] + [(int(row[i]), ids[int(i)].as_py()) for i in top], key=lambda x: -x[0])[:k]
        rows = [(q, *row) for q, found in enumerate(kept) for row in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], id_type)], names=["query", "bound", "id"])

    found = blocks.select("ids", "lengths", "bits", "slices").mapInArrow(best, f"query long, bound long, id {blocks.schema['ids'].dataType.elementType.simpleString()}")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("bound").desc(), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k).select("query", "id")


def _not_excluded(blocks: DataFrame, queries, weights: Weights, least: np.ndarray, id_type) -> DataFrame:
    """(id, queries) of all documents whose bound reaches the least score of a query's list."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, bounds in _bounds(batch, queries.value, weights):
                doc, query = np.nonzero((bounds >= least[:, None]).T)
                docs, first = np.unique(doc, return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)), pa.int32()), pa.array(query))
                yield pa.RecordBatch.from_arrays([ids.values.take(pa.array(docs)), lists], names=["id", "queries"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.select("ids", "lengths", "bits", "slices").mapInArrow(reach, f"id {kind}, queries array<long>")


def _scored(docs: DataFrame, wanted: DataFrame, queries, weights: Weights, k: int, id_type) -> DataFrame:
    """(query, id, score) of the ``k`` best among the wanted documents of each query, by exact scores."""
    wanted = materialise(wanted.where("id is not null").groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("queries"))).alias("queries")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, kept = queries.value, [[] for _ in queries.value.ids]

        def cut(found: list[tuple]) -> list[tuple]:
            return sorted(found, key=lambda x: (-x[0], x[1]))[:k]

        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), ALPHANUMERIC)
            penalty = weights.penalty(np.diff(words.first))
            found, term = asked.find(words.hash)
            cuts = np.searchsorted(found, words.first)
            for d, (name, wanted) in enumerate(zip(batch.column("id").to_pylist(), batch.column("queries").to_pylist(), strict=True)):
                times = np.bincount(term[cuts[d] : cuts[d + 1]], minlength=len(asked.terms))
                points = weights.weight * weights.share(times, penalty[d])
                for q in wanted:
                    total = int(points[asked.of_query[q]].sum())
                    if total > 0:
                        kept[q].append((total, name))
                        if len(kept[q]) > 4 * k:
                            kept[q] = cut(kept[q])
        rows = [(q, name, total) for q, found in enumerate(kept) for total, name in cut(found)]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), id_type, pa.int64()))], names=["query", "id", "score"])

    texts = docs.join(small_side(wanted), "id").select("id", "text", "queries")
    found = texts.mapInArrow(score, f"query long, id {docs.schema['id'].dataType.simpleString()}, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
    query_col: str = "item_id", query_text_col: str = "text", block_letters: int = 1_000_000,
) -> DataFrame:
    """``(query_col, rank, id_col, score)``: the ``k`` documents with the highest scores above 0 for each query.

    Terms are runs of ASCII letters, digits and anything beyond ASCII, with A-Z lower-cased. A
    term counts more the fewer documents hold it and the more often it stands in a document,
    and less in long documents. Equal scores are ranked by id. Null texts have no terms, and
    queries without a known term no rows. Documents that share an id are scored one by one;
    those without an id count in the statistics but are never returned. Rows of ``queries``
    that are equal in id and text are one query.

    Queries are answered in blocks of about ``block_letters``, each with two passes over the texts.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("item"), F.coalesce(query_text_col, F.lit("")).alias("text")).distinct()
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_letters
    parts = [_search(docs, asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b), k) for b in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.select(F.col("item").alias(query_col), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")


def _search(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = asked.orderBy("item", "text").collect()
    queries = spark.sparkContext.broadcast(Queries.of([r.item for r in rows], [r.text for r in rows]))
    signed = materialise(_signatures(docs, queries))
    total = signed.agg(F.sum(F.size("ids").cast("long")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    held = signed.select(F.explode(F.arrays_zip("asked", "held")).alias("t")).groupBy("t.asked").agg(F.sum("t.held").alias("held")).collect()
    weight = np.zeros(len(queries.value.terms), np.int64)
    for term, n in held:
        weight[term] = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1)))
    weights = Weights(weight, total[0] or 0, total[1] or 1)
    id_type = docs.select("id").limit(0).toArrow().schema.field("id").type

    first = _highest(signed, queries, weights, 2 * k, id_type).select("id", F.array("query").alias("queries"))
    least = np.ones(len(rows), np.int64)
    for query, n, score in _scored(docs, first, queries, weights, k, id_type).groupBy("query").agg(F.count("*"), F.min("score")).collect():
        if n == k:
            least[query] = score
    best = _scored(docs, _not_excluded(signed, queries, weights, least, id_type), queries, weights, k, id_type)
    names = spark.createDataFrame([(q, r.item) for q, r in enumerate(rows)], f"query long, item {asked.schema['item'].dataType.simpleString()}")
    return best.join(F.broadcast(names), "query").select("item", "rank", "id", "score")
