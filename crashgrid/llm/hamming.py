"""Exact nearest binary codes by multi-index hashing.

A code is cut into segments of 16 bits, and each segment has an index of its own. A query
looks up its segments with 0 flipped bits, then 1, then 2, ...: after radius r in the first
j + 1 segments and r - 1 in the others, every code within a distance of segments * r + j has
been seen, so a query ends when its k-th best distance is that small. Every distance is
computed on whole codes, and the result is exact.

Rows are dealt to shards and queries to blocks; each pair of a shard and a block is one group
of bounded size, and a query's best rows of all shards are merged at the end.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 16
QUERIES_AT_ONCE = 64


@cache
def _flips(radius: int) -> np.ndarray:
    """All 16-bit values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), radius)], dtype=np.uint16)


class MultiIndex:
    """Segment indexes over the distinct codes of some rows.

    Rows with equal codes count as one entry that keeps their ``most`` smallest ids, since no
    more of them can be among a query's ``most`` nearest rows.
    """

    def __init__(self, ids: np.ndarray, codes: np.ndarray, most: int):
        order = np.lexsort((ids, *codes.T[::-1]))
        ids, codes = ids[order], codes[order]
        new = np.ones(len(codes), dtype=bool)
        new[1:] = (codes[1:] != codes[:-1]).any(1)
        self.ids, self.first = ids, np.flatnonzero(new)
        self.codes = codes[self.first]
        self.copies = np.minimum(np.diff(self.first, append=len(ids)), most)
        self.most = most
        self.order = [np.argsort(column, kind="stable") for column in self.codes.T]
        self.start = [np.concatenate(([0], np.cumsum(np.bincount(column, minlength=1 << SEGMENT)))) for column in self.codes.T]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, distance) of the ``most`` nearest rows of each query, and ties that may be dropped."""
        segments = self.codes.shape[1]
        counts = np.zeros((len(queries), segments * SEGMENT + 1), np.int64)
        active = np.arange(len(queries))
        hits = [np.empty((3, 0), np.int64)]
        for radius in range(SEGMENT + 1):
            for j in range(segments):
                keys = (queries[active, j, None] ^ _flips(radius)).ravel()
                start, size = self.start[j][keys], self.start[j][keys.astype(np.int64) + 1] - self.start[j][keys]
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                entry = self.order[j][np.repeat(start, size) + within]
                query = np.repeat(np.repeat(active, len(_flips(radius))), size)
                bits = np.bitwise_count(self.codes[entry] ^ queries[query]).astype(np.int64)
                fresh = (bits[:, :j] > radius).all(1) & (bits[:, j + 1 :] >= radius).all(1)  # not found before
                query, entry, distance = query[fresh], entry[fresh], bits[fresh].sum(1)
                np.add.at(counts, (query, distance), self.copies[entry])
                hits.append(np.stack([query, entry, distance]))
                enough = np.cumsum(counts, 1) >= self.most
                worst = np.where(enough.any(1), enough.argmax(1), segments * SEGMENT)
                active = active[worst[active] > segments * radius + j]
                if not len(active):
                    break
            hits = [np.concatenate(hits, 1)]
            hits = [hits[0][:, hits[0][2] <= worst[hits[0][0]]]]
            if not len(active):
                break
        query, entry, distance = hits[0]
        copies = self.copies[entry]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(query, copies), self.ids[np.repeat(self.first[entry], copies) + within], np.repeat(distance, copies)


def sign_codes(vectors: DataFrame, vector_col: str, code_col: str = "code", bits: int = 64) -> DataFrame:
    """Add a binary code of the signs of a vector's first ``bits`` numbers, filled with zeros.

    Null vectors have a null code; null numbers count as 0.
    """
    if bits % SEGMENT:
        raise ValueError(f"bits must be a multiple of {SEGMENT}")
    byte = [F.conv(F.concat(*[F.when(F.get(vector_col, F.lit(k + j)) > 0, "1").otherwise("0") for j in range(8)]), 2, 16) for k in range(0, bits, 8)]
    code = F.unhex(F.concat(*[F.lpad(b, 2, "0") for b in byte]))
    return vectors.withColumn(code_col, F.when(F.col(vector_col).isNotNull(), code))


def nearest_codes(
    rows: DataFrame, queries: DataFrame, k: int, id_col: str, code_col: str = "code", shard_rows: int = 1 << 20, block_queries: int = 1 << 16
) -> DataFrame:
    """``(query_id, id, distance, rank)``: each query's ``k`` nearest other rows by Hamming distance.

    Both tables have a 64-bit id and a binary code of the same length, a multiple of 16 bits.
    Equal distances rank by id. A row is not its own neighbour. Rows and queries with a null
    id or code are left out, and a query has fewer than ``k`` neighbours only if there are no more.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).dropna()
    queries = queries.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).dropna()
    shards = max(spark.sparkContext.defaultParallelism, -(-rows.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_queries))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return table.select("*", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own), every.alias(other))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        if held.num_rows and asked.num_rows:
            codes, wanted = (np.frombuffer(b"".join(t.column("code").to_pylist()), ">u2").astype(np.uint16).reshape(t.num_rows, -1) for t in (held, asked))
            index, names = MultiIndex(held.column("id").to_numpy(), codes, k + 1), asked.column("id").to_numpy()
            for a in range(0, len(wanted), QUERIES_AT_ONCE):
                query, found, distance = index.nearest(wanted[a : a + QUERIES_AT_ONCE])
                order = np.lexsort((found, distance, query))
                query, found, distance = query[order], found[order], distance[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                best = place <= k
                out.append(np.stack([names[a + query[best]], found[best], distance[best]]))
        query, found, distance = np.concatenate(out, 1)
        return pa.table({"query_id": query, "id": found, "distance": pa.array(distance.astype(np.int32))})

    held = dealt(rows, "shard", shards, "block", blocks).groupBy("shard", "block")
    asked = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = held.cogroup(asked).applyInArrow(search, "query_id long, id long, distance int").where("query_id != id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
