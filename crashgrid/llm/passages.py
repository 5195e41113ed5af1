"""Find and remove passages that documents repeat from one another.

Copied passages often sit in the middle of a line, so nothing depends on line feeds. Texts are
searched by seeds: of every ``SEED_WINDOW`` neighbouring runs of ``SEED`` words, the one with
the least hash. Two texts that share ``SEED + SEED_WINDOW - 1`` words in a row, wherever they
stand, always share a seed.

1. In each bucket of equal seeds every seed is paired with the first one, by document and
   place. Seeds of one document that run along the same other document become one stretch.
2. The other document's words along each stretch are fetched, and equal runs are sought. Runs
   that follow one another in both documents with a few other words between them are joined,
   so a word added, dropped or replaced doesn't end a passage. What has enough shingles in
   common is repeated.
3. The first document of a bucket may hold only a part of what later ones share. Where it
   doesn't explain a seed, every run of ``least_words`` words around the seeds of that bucket
   becomes a key of its own. Whoever has such a key has the whole passage, the first one too,
   so no further search is needed, however many documents share a common line.
4. Documents linked by repeated passages form components. Each passage stays in the first
   document that has it and goes from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.llm.components import connected_components
from crashgrid.llm.decontaminate import remove_ranges
from crashgrid.llm.storage import materialise
from crashgrid.llm.words import NOT_SPACE, Words, combine, hash_words, slices

SHINGLE = 5
GAP = 10  # most words, in either document, between two equal runs of one passage
SEED = 10
SEED_WINDOW = 13
BLOCK = 64
#: Equal hashes are told apart by their place in a fixed random order, so that text which
#: repeats itself has no more seeds than other text.
_ORDER = np.random.default_rng(11).permutation(64).astype(np.uint64)
_PLACE = np.argsort(_ORDER)


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the seeds of all texts."""
    size = SEED + SEED_WINDOW - 1
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = combine(words.hash, SEED)
    least = (runs & ~np.uint64(63)) | np.resize(_ORDER, len(runs))
    width = 1
    while width < SEED_WINDOW:
        step = min(width, SEED_WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.arange(n)
    end = np.repeat(words.first[1:], np.diff(words.first))[:n]
    at, least = at[at + size <= end], least[at + size <= end]
    found = np.zeros(len(runs), dtype=bool)
    found[at + (_PLACE[(least & np.uint64(63)).astype(np.int64)] - at) % 64] = True
    found = np.flatnonzero(found)
    return runs[found], found


def _seed_rows(source: DataFrame) -> DataFrame:
    """(key, id, place): one row for each seed."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), NOT_SPACE)
            key, start = seeds(words)
            doc = np.searchsorted(words.first, start, side="right") - 1
            columns = [pa.array(key.view(np.int64)), batch.column("id").take(pa.array(doc)), pa.array((start - words.first[doc]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "id", "place"])

    return source.mapInArrow(sketch, f"key long, id {source.schema['id'].dataType.simpleString()}, place int")


def _run_rows(chosen: DataFrame, size: int) -> DataFrame:
    """(key, id, place): one row for each run of ``size`` words that holds one of the seeds at ``places``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), NOT_SPACE)
            key, start = words.windows(size)
            doc = np.searchsorted(words.first, start, side="right") - 1
            places = batch.column("places")
            seed = words.first[np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())] + places.flatten().to_numpy()
            count = np.zeros(len(words.hash) + 1, np.int64)
            count[seed + 1] = 1
            count = np.cumsum(count)  # seeds before each word
            near = count[start + size - SEED + 1] > count[start]
            key, start, doc = key[near], start[near], doc[near]
            columns = [pa.array(key.view(np.int64)), batch.column("id").take(pa.array(doc)), pa.array((start - words.first[doc]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "id", "place"])

    return chosen.mapInArrow(cut, f"key long, id {chosen.schema['id'].dataType.simpleString()}, place int")


def _meet_first(rows: DataFrame) -> DataFrame:
    """(key, id, place, hub, shift): every row with the first document that has its key."""
    first = rows.groupBy("key").agg(F.min(F.struct("id", "place")).alias("hub"), F.max("id").alias("last")).where("hub.id < last").select("key", "hub")
    return rows.join(first, "key").where("id > hub.id").select("key", "id", "place", F.col("hub.id").alias("hub"), (F.col("hub.place") - F.col("place")).alias("shift"))


def _short_hashes(words: Words) -> np.ndarray:
    return (words.hash >> np.uint64(32)).astype(np.uint32)


def _blocks(wanted: DataFrame, kind: str) -> DataFrame:
    """(hub, block, words): 32-bit word hashes of the wanted blocks of each document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), NOT_SPACE)
            short, doc, number, held = _short_hashes(words), [], [], []
            for k, blocks in enumerate(batch.column("blocks").to_pylist()):
                own = short[words.first[k] : words.first[k + 1]]
                for b in blocks:
                    doc.append(k)
                    number.append(b)
                    held.append(own[b * BLOCK : (b + 1) * BLOCK].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(doc, pa.int64())), pa.array(number, pa.int32()), pa.array(held, pa.binary())], names=["hub", "block", "words"])

    return wanted.mapInArrow(cut, f"hub {kind}, block int, words binary")


def _runs(start: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    """Rows of first, end and shift: places that follow one another at the same shift, each of ``size`` words."""
    if not len(start):
        return np.empty((0, 3), np.int64)
    breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(shift) != 0))
    a, b = np.append(0, breaks + 1), np.append(breaks, len(start) - 1)
    return np.column_stack([start[a], start[b] + size, shift[a]])


def equal_runs(own: np.ndarray, place: np.ndarray, shift: np.ndarray, words: np.ndarray) -> np.ndarray:
    """First, end and shift of runs of ``SHINGLE`` words or more that the other text has ``shift`` words further on.

    ``words`` are the other text's, each at its ``place`` there, in order of shift and place.
    """
    at = place - shift
    inside = np.flatnonzero((at >= 0) & (at < len(own)))
    same = inside[own[at[inside]] == words[inside]]
    runs = _runs(at[same], shift[same], 1)
    return runs[runs[:, 1] - runs[:, 0] >= SHINGLE]


def runs_between(own: np.ndarray, place: np.ndarray, shift: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Equal runs at shifts that are not in ``shift`` but at most ``GAP`` words from one that is.

    Between two edits a run can be too short for a seed.
    """
    known = shift[np.append(True, np.diff(shift) != 0)]
    if len(known) > 1:
        place, first = np.unique(place, return_index=True)
        words = words[first]
    if min(len(own), len(words)) < SHINGLE:
        return _runs(place[:0], place[:0], SHINGLE)
    mine, theirs = (combine(x.astype(np.uint64), SHINGLE) for x in (own, words))
    theirs, first = np.unique(theirs, return_index=True)
    at = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
    start = np.flatnonzero(theirs[at] == mine)
    shift = place[first[at[start]]] - start
    near = np.searchsorted(known, shift)
    away = np.minimum(np.abs(known[np.minimum(near, len(known) - 1)] - shift), np.abs(known[np.maximum(near - 1, 0)] - shift))
    start, shift = start[(away > 0) & (away <= GAP)], shift[(away > 0) & (away <= GAP)]
    order = np.lexsort((start, shift))
    return _runs(start[order], shift[order], SHINGLE)


def within_reach(runs: np.ndarray, least_words: int) -> np.ndarray:
    """The runs, in order, without those whose surroundings are too short for a passage.

    No chain crosses more than ``GAP`` words without a run.
    """
    runs = runs[np.lexsort(runs.T[::-1])]
    end = np.maximum.accumulate(runs[:, 1])
    first = np.flatnonzero(np.append(True, end[:-1] + GAP < runs[1:, 0])[: len(runs)])
    last = np.append(first[1:], len(runs))[: len(first)] - 1
    return runs[np.repeat(end[last] - runs[first, 0] >= least_words, last - first + 1)]


def chains(runs: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Runs that follow one another in both texts, at most ``GAP`` words apart; ``runs`` are in order."""
    done, live = [], []
    for a, b, shift in runs:
        best, ended = None, False
        for chain in live:
            _, end, before = chain[-1]
            if end + GAP < a:
                ended = True
                continue
            if not -GAP <= shift - before <= GAP:
                continue
            start = max(a, end, end + before - shift)  # words that both runs claim stay with the first
            if b - start >= SHINGLE and start - end <= GAP and start + shift - end - before <= GAP:
                cost = start - a + abs(shift - before)
                if best is None or cost < best[0]:
                    best = cost, chain, start
        if ended:
            done += [chain for chain in live if chain[-1][1] + GAP < a]
            live = [chain for chain in live if chain[-1][1] + GAP >= a]
        if best:
            best[1].append((best[2], b, shift))
        else:
            live.append([(a, b, shift)])
    return done + live


def repeated_words(own: np.ndarray, place: np.ndarray, shift: np.ndarray, words: np.ndarray, least_words: int, percent: int) -> list[tuple[int, int]]:
    """Ranges of at least ``least_words`` of ``own`` words that another text repeats.

    The other text's ``words`` are given as for :func:`equal_runs`. A range begins and ends with
    equal runs, and its shingles and the other text's agree in ``percent`` percent of their union.
    """
    runs = equal_runs(own, place, shift, words)
    out = [(a, b) for a, b, _ in runs[runs[:, 1] - runs[:, 0] >= least_words].tolist()]
    runs = np.concatenate([runs, runs_between(own, place, shift, words)])
    for chain in chains(within_reach(runs, least_words).tolist()):
        if chain[-1][1] - chain[0][0] < least_words:
            continue
        if len(chain) == 1:
            out.append(chain[0][:2])
            continue
        first, end, shift = np.array(chain).T
        # From run i to run j: shingles in common, and the sum of both texts' shingles.
        common = np.cumsum(end - first - SHINGLE + 1)
        before = common - (end - first - SHINGLE + 1)
        close = (100 + percent) * common - percent * (2 * end + shift)
        begin = (100 + percent) * before - percent * (2 * first + shift)
        # The farthest run j with (100 + percent) * common >= percent * sum.
        farthest = np.maximum.accumulate(close[::-1])[::-1]
        last = -1
        for i in range(len(chain)):
            j = int(np.searchsorted(-farthest, -(begin[i] - 2 * percent * (SHINGLE - 1)), side="right")) - 1
            if j > last and j >= i and end[j] - first[i] >= least_words:
                out.append((int(first[i]), int(end[j])))
                last = j
    return out


def _other_texts(others: pa.ListArray) -> Iterator[tuple]:
    """For each row and hub the hub's words in order of shift and place: row, hub, places, shifts, words."""
    parts = others.flatten()
    hubs = parts.field("hub").dictionary_encode()
    row = np.repeat(np.arange(len(others)), others.value_lengths().to_numpy())
    hub, shift, block = (x.to_numpy().astype(np.int64) for x in (hubs.indices, parts.field("shift"), parts.field("block")))
    order = np.lexsort((block, shift, hub, row))
    row, hub, shift, block = row[order], hub[order], shift[order], block[order]
    pair = np.append(True, (np.diff(row) != 0) | (np.diff(hub) != 0))[: len(row)]
    # Texts that share an id have the same blocks; one of them is taken.
    one = pair | np.append(True, (np.diff(shift) != 0) | (np.diff(block) != 0))[: len(row)]
    order, row, hub, shift, block, pair = (x[one] for x in (order, row, hub, shift, block, pair))
    words = parts.field("words").take(pa.array(order))
    edges = np.append(np.flatnonzero(pair), len(row)).tolist()
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        held = words[a:b].to_pylist()
        size = np.array([len(x) // 4 for x in held])
        place = np.arange(size.sum()) + np.repeat(block[a:b] * BLOCK - np.cumsum(size) + size, size)
        yield int(row[a]), hubs.dictionary[int(hub[a])].as_py(), place, np.repeat(shift[a:b], size), np.frombuffer(b"".join(held), np.uint32)


def _compare(source: DataFrame, met: DataFrame, least_words: int, percent: int) -> DataFrame:
    """(id, text_hash, hub, ranges): what each text repeats from the documents it met, in words and bytes."""
    kind = source.schema["id"].dataType.simpleString()
    stretches = materialise(met.groupBy("id", "hub", "shift").agg(F.min("place").alias("a"), F.max("place").alias("b")))
    low, high = F.greatest(F.lit(0), F.col("a") + F.col("shift") - least_words), F.col("b") + F.col("shift") + SEED + least_words
    parts = stretches.select("id", "hub", "shift", F.explode(F.sequence((low / BLOCK).cast("int"), (high / BLOCK).cast("int"))).alias("block"))
    wanted = parts.groupBy("hub").agg(F.collect_set("block").alias("blocks")).withColumnRenamed("hub", "id")
    held = _blocks(source.join(wanted, "id"), kind)
    others = parts.join(held, ["hub", "block"]).groupBy("id").agg(F.collect_list(F.struct("hub", "shift", "block", "words")).alias("others"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), NOT_SPACE)
            short, names, found = _short_hashes(words), batch.column("id"), {}
            for k, hub, *other in _other_texts(batch.column("others")):
                base, first = int(words.offsets[k]), int(words.first[k])
                for a, b in repeated_words(short[first : words.first[k + 1]], *other, least_words, percent):
                    end = first + b - 1
                    hubs, ranges = found.setdefault(k, (set(), []))
                    hubs.add(hub)
                    ranges.append({"a": a, "b": b, "start": int(words.start[first + a]) - base, "end": int(words.start[end] + words.length[end]) - base})
            rows = [(names[k].as_py(), batch.column("text_hash")[k].as_py(), sorted(hubs), ranges) for k, (hubs, ranges) in found.items()]
            id_type = batch.schema.field("id").type
            types = [id_type, pa.int64(), pa.list_(id_type), pa.list_(pa.struct([(c, pa.int64()) for c in ("a", "b", "start", "end")]))]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["id", "text_hash", "hubs", "ranges"])

    both = source.join(others, "id").withColumn("text_hash", F.xxhash64("text"))
    return both.mapInArrow(compare, f"id {kind}, text_hash long, hubs array<{kind}>, ranges array<struct<a: long, b: long, start: long, end: long>>")


def _unexplained(met: DataFrame, found: DataFrame) -> DataFrame:
    """(id, places): seeds of buckets in which some document doesn't repeat the first one, but may repeat another."""
    ranges = found.groupBy("id").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    explained = F.coalesce(F.exists("ranges", lambda r: (r["a"] <= F.col("place")) & (F.col("place") < r["b"])), F.lit(False))
    seen = met.join(ranges, "id", "left").select("key", "id", explained.alias("explained"))
    keys = seen.groupBy("key").agg(F.min("explained").alias("all"), F.min("id").alias("a"), F.max("id").alias("b")).where("not all and a < b")
    return met.join(keys.select("key"), "key", "left_semi").groupBy("id").agg(F.collect_set("place").alias("places"))


def _joined(found: DataFrame) -> DataFrame:
    """One row for each text of ``found``, with its ranges in order and without overlaps."""
    kind = found.schema["id"].dataType.simpleString()
    texts = found.groupBy("id", "text_hash").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hubs")))).alias("hubs"), F.array_sort(F.flatten(F.collect_list("ranges"))).alias("ranges"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, flat = [], []
            for ranges in batch.column("ranges").to_pylist():
                n, last, edges = 0, 0, []
                for r in ranges:
                    if r["b"] <= last:
                        continue
                    n += r["b"] - max(r["a"], last)
                    if edges and r["a"] <= last:
                        edges[-1] = r["end"]
                    else:
                        edges += [r["start"], r["end"]]
                    last = r["b"]
                total.append(n)
                flat.append(edges)
            columns = [batch.column("id"), batch.column("text_hash"), pa.array(total, pa.int64()), pa.array(flat, pa.list_(pa.int64())), batch.column("hubs")]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text_hash", "n_repeated", "bytes", "repeated_from"])

    return texts.mapInArrow(join, f"id {kind}, text_hash long, n_repeated long, bytes array<long>, repeated_from array<{kind}>")


def find_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50, percent: int = 75) -> DataFrame:
    """``(id_col, text_hash, n_repeated, bytes, repeated_from)`` for documents that repeat a passage of an earlier one.

    Earlier means a smaller id. A passage has ``least_words`` words or more; ``bytes`` are its
    ranges in the UTF-8 text as flat start, end, start, end, ..., ``n_repeated`` their words,
    and ``repeated_from`` the ids of the documents they are repeated from. Texts that are null
    or shorter have none, and repeats within one document don't count. ``text_hash`` is the
    text's ``xxhash64``: it tells rows apart that share an id. Where an earlier id stands for
    several texts, a passage is compared with one of them.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    met = materialise(_meet_first(_seed_rows(source)))
    found = materialise(_compare(source, met, least_words, percent))
    rest = materialise(_unexplained(met, found))
    if not rest.isEmpty():
        runs = materialise(_meet_first(_run_rows(source.join(rest, "id"), least_words)))
        if not runs.isEmpty():
            found = found.union(_compare(source, runs, least_words, percent))
    return _joined(found).withColumnRenamed("id", id_col)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50) -> DataFrame:
    """Documents without the passages they repeat from earlier ones.

    Adds ``n_repeated`` (words removed), ``repeated_from`` (ids of the documents that keep
    them) and ``component_id``, the smallest id among documents linked by shared passages.
    Columns of these names in ``docs`` are replaced. Rows that share an id give one row each.
    """
    found = materialise(find_repeated_passages(docs, id_col, text_col, least_words))
    links = found.select(F.col(id_col).alias("a"), F.explode("repeated_from").alias("b"))
    components = connected_components(links, "a", "b").toDF(id_col, "component_id")
    by_text = found.groupBy(id_col).agg(F.collect_set(F.struct("text_hash", "n_repeated", "repeated_from", "bytes")).alias("__found"))
    out = docs.drop("component_id", "n_repeated", "repeated_from").join(components.join(by_text, id_col, "left"), id_col, "left")
    out = out.withColumn("__found", F.get(F.filter("__found", lambda x: x["text_hash"] == F.xxhash64(text_col)), F.lit(0)))
    out = out.withColumns({
        "component_id": F.coalesce("component_id", id_col), "n_repeated": F.coalesce("__found.n_repeated", F.lit(0)), "repeated_from": F.col("__found.repeated_from"),
    })
    return remove_ranges(out, text_col, F.col("__found.bytes")).drop("__found")
