"""Groups of near-duplicate documents by MinHash, confirmed on full sets of shingles.

1. One-permutation hashing: a document's shingle hashes fall into slots, and each slot keeps
   its least. Empty slots borrow from slots of a fixed random order of their own (optimal
   densification), so short texts have full signatures too.
2. Documents with equal sets are one node from here on, however many they are.
3. Slots in bands of a few give bucket keys. In each bucket every member is paired with one
   hub only, the member that shares the most buckets with others: in a group of edited copies
   that is the original. A bucket of n members gives n - 1 pairs.
4. Pairs are confirmed on their full shingle sets, and confirmed pairs are joined to components.
5. Where a bucket still holds members of several components that their hub didn't match,
   these meet a new hub, until a round confirms nothing.
6. Members of buckets that still hold several components go through a prefix filter
   (:func:`_cross_pairs`), which loses no pair of different components: pages that share a
   template but aren't near-duplicates share only common shingles and never meet.

With the default bands a pair at the similarity threshold shares no bucket with a probability
of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.llm.components import connected_components
from crashgrid.llm.storage import materialise, small_side
from crashgrid.llm.words import NOT_SPACE, combine, hash_words, mix, slices

SLOT_BITS = 7
SLOTS = 1 << SLOT_BITS
ROWS_PER_BAND = 4
#: For each slot, the order in which it asks other slots for a value.
_ORDER = np.argsort(np.random.default_rng(5).random((SLOTS, SLOTS)), axis=0)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and each text's first (one more at the end).

    A text of fewer than ``size`` words is one shingle; a text without words has none.
    """
    words = hash_words(texts, NOT_SPACE)
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, n > 0)
    first = np.concatenate(([0], np.cumsum(count)))
    values = np.empty(first[-1], np.uint64)
    values[np.repeat(n >= size, count)] = words.windows(size)[0]
    for short in range(1, size):
        at = np.flatnonzero(n == short)
        if len(at):
            values[first[at]] = combine(words.hash, short)[words.first[at]]
    new = np.zeros(len(values), dtype=bool)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b > a:
            values[a:b].sort()
            new[a] = True
    new[1:] |= values[1:] != values[:-1]
    kept = np.concatenate(([0], np.cumsum(new)))
    return values[new], kept[first]


def band_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bucket keys of each non-empty set, sets x bands; rows of empty sets mean nothing."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    slot = (values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    place = owner * SLOTS + slot
    least = np.flatnonzero(np.diff(place, prepend=-1))
    sketch = np.zeros((len(first) - 1) * SLOTS, np.uint64)
    full = np.zeros(len(sketch), dtype=bool)
    sketch[place[least]] = values[least]
    full[place[least]] = True
    sketch, full = sketch.reshape(-1, SLOTS), full.reshape(-1, SLOTS)
    row, column = np.nonzero(~full & (np.diff(first) > 0)[:, None])
    dense = sketch.copy()
    for step in range(SLOTS):
        if not len(row):
            break
        donor = _ORDER[step, column]
        has = full[row, donor]
        dense[row[has], column[has]] = sketch[row[has], donor[has]]
        row, column = row[~has], column[~has]
    bands = dense.reshape(len(dense), -1, ROWS_PER_BAND)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys


def fingerprints(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """128 bits for each set, as two columns."""
    totals = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(salt))))) for salt in (1, 2)]
    return [(t[first[1:]] - t[first[:-1]]).view(np.int64) for t in totals]


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, set_a, set_b, keys): size, fingerprint and bucket keys of each shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch.column("text"), size)
            keys = band_keys(values, first)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first)), *map(pa.array, fingerprints(values, first)), lists], names=["id", "n", "set_a", "set_b", "keys"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, n long, set_a long, set_b long, keys array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """(node, shingles): the whole set of each document (node, set_a, set_b, text) as 64-bit hashes.

    Rows whose text has another fingerprint than (set_a, set_b) only share the id of the right one.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = shingle_sets(batch.column("text"), size)
            own = np.logical_and.reduce([batch.column(c).to_numpy() == f for c, f in zip(("set_a", "set_b"), fingerprints(values, first), strict=True)])
            rows = [values[a:b].tobytes() for a, b in zip(first[:-1][own], first[1:][own], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("node").filter(pa.array(own)), pa.array(rows, pa.binary())], names=["node", "shingles"])

    return docs.mapInArrow(collect, "node long, shingles binary")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (node, hub) whose sets share at least ``percent`` of their union."""
    hubs = sets.join(small_side(materialise(pairs.select(F.col("hub").alias("node")).distinct())), "node", "left_semi")
    hubs = hubs.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    both = sets.join(small_side(pairs), "node").join(hubs, "hub").select("node", "hub", "shingles", "hub_shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("shingles"), batch.column("hub_shingles"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["node", "hub"]).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(compare, pairs.select("node", "hub").schema)


def _overlap(sizes: Column, percent: int) -> Column:
    """Least number of common members of two alike sets whose sizes add up to ``sizes``."""
    return F.ceil(sizes * percent / (100 + percent)).cast("int")


def _cross_pairs(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(node, hub)`` that may be alike, of ``docs`` (node, n, component) in different components.

    Two alike sets of m <= n shingles share at least k. Whatever the order of all shingles,
    the first one that they share is among the first m - k + 1 of the one and n - k + 1 of the
    other. The order here puts those within a single component first, since no pair can share
    them, and then the rarest. Sets are filed by size class, so that k is known closely.
    In a shingle's row of holders, those of the largest component never meet each other.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                values = [np.frombuffer(v.as_buffer(), np.int64) for v in part.column("shingles")]
                row = pa.array(np.repeat(np.arange(len(values)), [len(v) for v in values]))
                yield pa.RecordBatch.from_arrays([*part.select(names).take(row).columns, pa.array(np.concatenate(values))], names=[*names, "w"])

    docs = materialise(docs.join(docs.groupBy("component").agg(F.count("*").alias("size")), "component").select("node", "n", "component", "size"))
    names = docs.columns
    held = sets.join(small_side(docs), "node").select(*names, "shingles")
    held = held.mapInArrow(members, held.drop("shingles").withColumn("w", F.lit(0).cast("long")).schema)
    common = held.groupBy("w").agg(F.count("*").alias("holders"), F.min("component").alias("a"), F.max("component").alias("b"), F.max(F.struct("size", "component")).alias("largest"))
    common = common.where("a < b").select("w", "holders", F.col("largest.component").alias("largest"))
    own = Window.partitionBy("node")
    held = held.join(common, "w").withColumn("place", F.row_number().over(own.orderBy("holders", "w")) - 1 + F.col("n") - F.count("*").over(own))

    def size_class(n: Column) -> Column:
        return F.floor(F.log(n) / np.log(1.1) + 1e-9)

    n, place = F.col("n"), F.col("place")
    least = F.ceil(n * percent / 100)
    held = materialise(held.where(place <= n - _overlap(n + least, percent)).select("node", "n", "component", "w", "place", (F.col("component") != F.col("largest")).alias("minor")))
    filed = held.where(place <= n - _overlap(2 * n, percent)).withColumn("class", size_class(n))
    looking = held.withColumn("class", F.explode(F.sequence(size_class(least), size_class(n))))
    smallest = F.greatest(least, F.floor(F.pow(F.lit(1.1), "class") * 0.999))
    looking = looking.where(place <= n - _overlap(n + smallest, percent)).select("class", "w", *(F.col(c).alias(f"hub_{c}") for c in ("node", "n", "component", "place", "minor")))

    enough = F.least(n - place, F.col("hub_n") - F.col("hub_place")) >= _overlap(n + F.col("hub_n"), percent)
    smaller = (n < F.col("hub_n")) | ((n == F.col("hub_n")) & (F.col("node") < F.col("hub_node")))
    meet = smaller & (n >= F.ceil(F.col("hub_n") * percent / 100)) & (F.col("component") != F.col("hub_component")) & enough
    met = [filed.where("minor").join(looking, ["class", "w"]).where(meet), filed.where("not minor").join(looking.where("hub_minor"), ["class", "w"]).where(meet)]
    return met[0].union(met[1]).select("node", F.col("hub_node").alias("hub")).distinct()


def _merged(components: DataFrame | None, found: DataFrame) -> DataFrame:
    """Components (node, component) after more links (node, hub)."""
    links = found.toDF("node", "component")
    return materialise(connected_components(links if components is None else components.union(links), "node", "component"))


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every document.

    Documents are linked when their sets of ``size``-word shingles share at least ``percent``
    percent of their union. ``component_id`` is the smallest id that links lead to, and the
    document of that id is kept. Null and empty texts have no shingles and no links. Rows
    with a null id are kept and belong to no component. Rows that share an id give one row
    each, judged by their own text.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # From here to the result a set goes by the number of one of its rows, whatever ids look like.
    sketches = materialise(_sketches(source, size).withColumn("node", F.monotonically_increasing_id()))
    usable = sketches.where("n > 0 and id is not null")
    nodes = usable.groupBy("set_a", "set_b").agg(F.min(F.struct("id", "node")).alias("top"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    nodes = nodes.select("set_a", "set_b", "top.*", "n", "keys")
    rows = nodes.select("node", "n", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = materialise(rows.join(shared, "key").select("key", "node", "n", "members"))

    chosen = small_side(materialise(nodes.join(members.select("node").distinct(), "node", "left_semi").select("id", "node", "set_a", "set_b")))
    sets = materialise(_sets(source.join(chosen, "id").select("node", "set_a", "set_b", "text"), size))
    everyone = members.select("key", "node", "n")
    members = members.withColumn("component", F.col("node"))
    components = None
    while not members.isEmpty():
        weight = members.groupBy("node").agg(F.sum("members").alias("weight"))
        top = F.max(F.struct("weight", F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("component").alias("hub_component"))).alias("top")
        hubs = members.join(weight, "node").groupBy("key").agg(top).select("key", "top.hub", "top.hub_n", "top.hub_component")
        met = members.join(hubs, "key").where("node != hub")
        alike = F.greatest("n", "hub_n") * percent <= F.least("n", "hub_n") * 100
        pairs = materialise(met.where(alike & (F.col("component") != F.col("hub_component"))).select("node", "hub").distinct())
        found = materialise(_confirm(pairs, sets, percent))
        if found.isEmpty():
            break
        components = _merged(components, found)
        left = met.select("key", "node", "hub", "n").join(found, ["node", "hub"], "left_anti").join(components, "node", "left")
        left = left.select("key", "node", "n", F.coalesce("component", "node").alias("component"))
        apart = left.groupBy("key").agg(F.count("*").alias("members"), F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
        members = materialise(left.join(apart.select("key", "members"), "key"))

    if components is not None:
        everyone = everyone.join(components, "node", "left")
    else:
        everyone = everyone.withColumn("component", F.lit(None).cast("long"))
    everyone = everyone.withColumn("component", F.coalesce("component", "node"))
    apart = everyone.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("key")
    apart = materialise(everyone.join(apart, "key", "left_semi").select("node", "n", "component").distinct())
    if not apart.isEmpty():
        found = materialise(_confirm(materialise(_cross_pairs(apart, sets, percent)), sets, percent))
        if not found.isEmpty():
            components = _merged(components, found)

    linked = (F.col("n") > 0) & F.col("id").isNotNull()
    # A null never meets a set; the hash of the id spreads such rows over the tasks.
    out = sketches.select("id", "n", F.when(linked, F.col("set_a")).alias("set_a"), F.when(linked, F.col("set_b")).otherwise(F.xxhash64("id")).alias("set_b"))
    named = nodes.select("set_a", "set_b", F.col("id").alias("least"), "node")
    if components is not None:
        ids = components.join(chosen, "node").select("node", "component", "id")
        ids = ids.join(ids.groupBy("component").agg(F.min("id").alias("first")), "component").select("node", "first")
        named = named.join(ids, "node", "left").select("set_a", "set_b", F.coalesce("first", "least").alias("least"))
    out = out.join(named.select("set_a", "set_b", "least"), ["set_a", "set_b"], "left")
    component = F.coalesce("least", "id")
    return out.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
