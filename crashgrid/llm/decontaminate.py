"""Find, count and remove benchmark text in documents.

Every run of ``window`` consecutive words of a benchmark item is a window; an item of fewer
words is one window by itself. The hashes of all windows go to every task as a sorted array
behind a bit table. Each document's own word runs are looked up there, and every hit is
confirmed word by word. No row is shuffled.

A benchmark of any size works: beyond ``block_words`` words it is taken in blocks of items,
each broadcast on its own and followed by one more narrow pass over the documents.

Null and empty texts have no words and no hits; null or empty items have no windows. Rows
of the benchmark that share an id count as one item, and items with a null id as the item "".
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashgrid.llm.words import ALPHANUMERIC, hash_words, slices

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_FOUND = pa.struct({"n_words": pa.int64(), "items": pa.list_(pa.string()), "words": pa.list_(pa.int64()), "bytes": pa.list_(pa.int64())})
FOUND_TYPE = "struct<n_words:bigint,items:array<string>,words:array<bigint>,bytes:array<bigint>>"


class WindowIndex:
    """Windows of benchmark items by hash, with their words and the items that hold them."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        known: dict[tuple[int, int], tuple[bytes, set[str]]] = {}
        sizes = np.diff(words.first)
        for size in sorted({min(int(n), window) for n in sizes if n}):
            keys, at = words.windows(size)
            items = np.searchsorted(words.first, at, side="right") - 1
            for key, a, item in zip(keys.tolist(), at.tolist(), items.tolist(), strict=True):
                if size == window or sizes[item] == size:
                    known.setdefault((size, key), (words.bytes_of(a, a + size), set()))[1].add(ids[item])
        by_size = defaultdict(list)
        for (size, key), value in sorted(known.items()):
            by_size[size].append((key, *value))
        #: For each window size: sorted hashes, a table of their leading bits, words, items.
        self.parts = []
        for size, rows in by_size.items():
            keys = np.array([key for key, _, _ in rows], dtype=np.uint64)
            shift = np.uint64(64 - max(16, int(np.ceil(np.log2(len(keys)))) + 5))
            table = np.zeros(1 << int(np.uint64(64) - shift), dtype=bool)
            table[keys >> shift] = True
            self.parts.append((size, keys, shift, table, [text for _, text, _ in rows], [sorted(x) for _, _, x in rows]))

    def hits(self, words) -> Iterator[tuple[int, int, list[str]]]:
        """First word, size and items of every window that occurs in the texts."""
        for size, keys, shift, table, texts, items in self.parts:
            found, at = words.windows(size)
            likely = np.flatnonzero(table[found >> shift])
            place = np.minimum(np.searchsorted(keys, found[likely]), len(keys) - 1)
            same = keys[place] == found[likely]
            for k, a in zip(place[same].tolist(), at[likely[same]].tolist(), strict=True):
                if words.bytes_of(a, a + size) == texts[k]:
                    yield a, size, items[k]


def _merge(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges."""
    out: list[list[int]] = []
    for a, b in sorted(pairs):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def _scan(batch: pa.RecordBatch, text_col: str, found_col: str, index: WindowIndex) -> pa.RecordBatch:
    """Add the index's hits to ``found_col``."""
    words = hash_words(batch.column(text_col), ALPHANUMERIC)
    spans, items = defaultdict(list), defaultdict(set)
    for a, size, held_by in index.hits(words):
        doc = int(np.searchsorted(words.first, a, side="right")) - 1
        spans[doc].append((a - int(words.first[doc]), a - int(words.first[doc]) + size))
        items[doc].update(held_by)
    place = batch.schema.get_field_index(found_col)
    before = batch.column(place)
    rows = []
    for doc, n in enumerate(np.diff(words.first).tolist()):
        old = before[doc].as_py() if before[doc].is_valid else None
        if doc not in spans:
            rows.append(old or {"n_words": n, "items": [], "words": [], "bytes": []})
            continue
        if old:
            spans[doc] += zip(old["words"][::2], old["words"][1::2], strict=True)
            items[doc].update(old["items"])
        first, base = int(words.first[doc]), int(words.offsets[doc])
        merged = _merge(spans[doc])
        in_bytes = [
            x
            for a, b in merged
            for x in (int(words.start[first + a]) - base, int(words.start[first + b - 1] + words.length[first + b - 1]) - base)
        ]
        rows.append({"n_words": n, "items": sorted(items[doc]), "words": [x for pair in merged for x in pair], "bytes": in_bytes})
    return batch.set_column(place, pa.field(found_col, _FOUND), pa.array(rows, _FOUND))


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    found_col: str = "benchmark_text",
    window: int = 10,
    block_words: int = 2_000_000,
) -> DataFrame:
    """Documents with a struct column ``found_col`` that says what benchmark text they hold.

    Its fields: ``n_words``; ``items``, ids of the items with an occurring window, sorted as
    strings; ``words`` and ``bytes``, the hit ranges as flat start, end, start, end, ... in
    words and in bytes of the UTF-8 text. A column of that name in ``docs`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"), F.coalesce(item_text_col, F.lit("")).alias("text")
    )
    letters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + letters // (2 * block_words)  # a word and its separator take two characters at least
    out = docs.withColumn(found_col, F.lit(None).cast(FOUND_TYPE))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(WindowIndex([r.id for r in rows], [r.text for r in rows], window))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_col):
                yield _scan(batch, text_col, found_col, index.value)

        out = out.mapInArrow(scan, out.schema)
    return out


def remove_ranges(docs: DataFrame, text_col: str, ranges: F.Column) -> DataFrame:
    """Cut byte ranges (flat start, end, start, end, ...) out of a text column.

    A cut leaves one space where words stood on both sides. Rows without ranges, null texts
    included, stay as they are.
    """
    name = "__ranges"
    with_ranges = docs.withColumn(name, ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text_col)
            texts = batch.column(place).to_pylist()
            for row, flat in enumerate(batch.column(name).to_pylist()):
                if flat and texts[row] is not None:
                    raw, kept, at = texts[row].encode(), [], 0
                    for a, b in zip(flat[::2], flat[1::2], strict=True):
                        kept.append(raw[at:a].rstrip(b" "))
                        at = b
                    kept.append(raw[at:])
                    texts[row] = " ".join(x for x in (part.decode().strip(" ") for part in kept) if x)
            batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
            yield batch.drop_columns([name])

    return with_ranges.mapInArrow(cut, docs.schema)
