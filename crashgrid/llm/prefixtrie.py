"""Trie of conversation prefixes, so that text shared by many conversations is processed once.

A conversation may begin with the first turns of another one (its base) and go on with its own
later turns. Such rebuilt conversations are never written out. The fingerprint of a run of
turns is a pair (count, sum of turn fingerprint times a power of a constant), and two runs
joined end to end have a fingerprint that follows from theirs. So each prefix of a rebuilt
conversation is the base's head joined with a stretch of its own turns, a few numbers per row.

Equal fingerprints are confirmed on what they stand for: all members of a node must end with
the same turn, and turns of equal fingerprint must have equal role and text. If either fails,
everything runs again with other fingerprints.

A node's subtree is never walked. The smallest member stands for a node and also for all nodes
below it on its own path, so leaves, children and saved text are sums over a node's members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.llm.storage import materialise, small_side

#: Fingerprints are numbers modulo three primes below 2^31, whose products fit 64 bits.
PRIMES = (2147483647, 2147483629, 2147483587)
BASES = (1103515245, 1289706101, 1406932606)
LANES = range(len(PRIMES))
SUMS = [f"s{i}" for i in LANES]
TURNS = [f"t{i}" for i in LANES]
#: Conversation ids whose list is hashed together are first joined in ranges of this many ids.
ID_RANGE = 8192


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base`` to the power 0, 1, ..., n - 1 modulo ``prime``."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate((out, out * pow(base, len(out), prime) % prime))
    return out[:n]


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base`` to a non-negative whole power modulo ``prime``, by repeated squaring."""
    out = F.lit(1).cast("long")
    for bit in range(32):
        out = out * F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(pow(base, 1 << bit, prime))).otherwise(F.lit(1)) % prime
    return out


def _turn_prints(role: Column, text: Column, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed * len(PRIMES) + i), role, text), F.lit(PRIMES[i])) for i in LANES]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns with their place in the conversation and running sums, from the task's first turn of it on."""
    part, last, place, sums, size = TaskContext.get().partitionId(), None, 0, [0] * len(PRIMES), 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        conv, length = batch.column("conv").to_numpy(), batch.column("bytes").to_numpy()
        first = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
        run = np.repeat(np.arange(len(first)), np.diff(first, append=n))
        goes_on = conv[0] == last
        if not goes_on:
            place, sums, size = 0, [0] * len(PRIMES), 0
        at = np.arange(n) - first[run]
        in_first = run == 0

        def running(values: np.ndarray, before: int) -> np.ndarray:
            total = np.cumsum(values)
            return total - (total - values)[first][run] + np.where(in_first, before, 0)

        columns = []
        for i in LANES:
            weight = _powers(BASES[i], PRIMES[i], int(at.max()) + 1)[at]
            weight = np.where(in_first, weight * pow(BASES[i], place, PRIMES[i]) % PRIMES[i], weight)
            columns.append(running(batch.column(f"t{i}").to_numpy() * weight % PRIMES[i], sums[i]) % PRIMES[i])
        text = running(length, size)
        at = at + np.where(in_first, place, 0) + 1
        last, place, sums, size = conv[-1], int(at[-1]), [int(c[-1]) for c in columns], int(text[-1])
        kept = [batch.column(c) for c in ("conv", *TURNS, "bytes")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(np.full(n, part)), *map(pa.array, (at, text, *columns))], names=["conv", *TURNS, "bytes", "part", "place", "text", *SUMS])


def _fingerprinted(turns: DataFrame, seed: int) -> DataFrame:
    """(conv, t*, bytes, place, text, s*): each turn's place from 1 on, and text bytes and fingerprint up to it.

    Turns are sorted over all tasks, so one very long conversation is shared by several; the
    pieces that a task boundary cuts are joined by their fingerprints.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv", "turn", role.alias("role"), text.alias("text")).repartitionByRange("conv", "turn")
    turns = turns.sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text")
    prints = [c.alias(t) for c, t in zip(_turn_prints(F.col("role"), F.col("text"), seed), TURNS, strict=True)]
    turns = turns.select("conv", *prints, F.octet_length("text").cast("long").alias("bytes"))
    schema = ", ".join(f"{c} long" for c in ("conv", *TURNS, "bytes", "part", "place", "text", *SUMS))
    rows = materialise(turns.mapInArrow(_scan, schema))

    ends = rows.groupBy("conv", "part").agg(F.max(F.struct("place", "text", *SUMS)).alias("end"))
    ends = ends.withColumn("parts", F.count("*").over(Window.partitionBy("conv"))).where("parts > 1")
    before, joined = {}, []  # at most two conversations of a task go on in another one
    for conv, part, end, _ in sorted(ends.collect()):
        place, text, *sums = before.get(conv, (0,) * (2 + len(PRIMES)))
        shift = [pow(BASES[i], place, PRIMES[i]) for i in LANES]
        joined.append((conv, part, place, text, *sums, *shift))
        before[conv] = (place + end.place, text + end.text, *((sums[i] + shift[i] * end[f"s{i}"]) % PRIMES[i] for i in LANES))
    if not joined:
        return rows.drop("part")
    names = ["_place", "_text", *(f"_{s}" for s in SUMS), *(f"shift{i}" for i in LANES)]
    pieces = turns.sparkSession.createDataFrame(joined, ", ".join(f"{c} long" for c in ("conv", "part", *names)))
    rows = rows.join(F.broadcast(pieces), ["conv", "part"], "left").fillna(0, names[: 2 + len(PRIMES)]).fillna(1, names[2 + len(PRIMES) :])
    sums = [((F.col(f"_s{i}") + F.col(f"shift{i}") * F.col(f"s{i}")) % PRIMES[i]).alias(f"s{i}") for i in LANES]
    return materialise(rows.select("conv", *TURNS, "bytes", (F.col("place") + F.col("_place")).alias("place"), (F.col("text") + F.col("_text")).alias("text"), *sums))


def _same_turns(turns: DataFrame, rows: DataFrame, seed: int) -> bool:
    """Whether turns of equal fingerprint have equal role and text."""
    repeated = small_side(materialise(rows.groupBy(*TURNS).agg(F.count("*").alias("n")).where("n > 1").select(*TURNS)))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select(role.alias("role"), text.alias("text"), *(c.alias(t) for c, t in zip(_turn_prints(role, text, seed), TURNS, strict=True)))
    sizes = turns.join(repeated, TURNS, "left_semi").groupBy(*TURNS).agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("role", "text")))
    return sizes.where("min_role != max_role or min_text != max_text").isEmpty()


def _members(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """(conv, depth, s*, t*, bytes, text, length) of every prefix with at least one turn."""
    own_length = rows.groupBy(F.col("conv").alias("own")).agg(F.max("place").alias("own_length"))
    columns = ["place", "text", *SUMS]
    head = rows.withColumnRenamed("conv", "base").join(plan.where("head > 0"), "base").where("place <= head")
    head = materialise(head.select("conv", *TURNS, "bytes", *columns))
    joint = head.groupBy("conv").agg(F.max(F.struct(*columns)).alias("joint"))
    cut = plan.join(rows, "conv").where("place = head").select("conv", F.struct(*columns).alias("cut"))
    empty = F.struct(*(F.lit(0).cast("long").alias(c) for c in columns))
    plan = plan.join(joint, "conv", "left").join(cut, "conv", "left").join(own_length, F.col("conv") == F.col("own"), "left")
    joint, cut = F.coalesce("joint", empty), F.coalesce("cut", empty)
    length = joint["place"] + F.greatest(F.coalesce("own_length", F.lit(0)) - F.col("head"), F.lit(0))
    # Own turns move from place head + 1 to the end of the base's head, which may be shorter.
    moved = [_power(pow(BASES[i], -1, PRIMES[i]), F.col("head") - joint["place"], PRIMES[i]).alias(f"move{i}") for i in LANES]
    plan = materialise(plan.select("conv", "head", length.alias("length"), joint.alias("joint"), cut.alias("cut"), *moved))

    own = rows.join(plan, "conv").where("place > head")
    sums = [((F.col("joint")[f"s{i}"] + F.col(f"move{i}") * F.pmod(F.col(f"s{i}") - F.col("cut")[f"s{i}"], F.lit(PRIMES[i]))) % PRIMES[i]).alias(f"s{i}") for i in LANES]
    place = F.col("joint.place") + F.col("place") - F.col("head")
    text = F.col("joint.text") + F.col("text") - F.col("cut.text")
    own = own.select("conv", *TURNS, "bytes", place.alias("depth"), text.alias("text"), *sums, "length")
    head = head.withColumnRenamed("place", "depth").join(plan.select("conv", "length"), "conv")
    turnless = plan.select("conv", *(F.lit(0).cast("long").alias(c) for c in (*TURNS, "bytes", "depth", "text", *SUMS)), "length")
    return own.unionByName(head).unionByName(turnless)


def _list_hashes(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256): hash of the ascending, comma-joined ``conv`` of each (node, depth).

    Ids are joined in ranges first and then hashed one range after the other, so that no list is ever held whole.
    """
    ranges = ends.groupBy("node", "depth", F.floor(F.col("conv") / ID_RANGE).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids")), strict=True):
                if (node, depth) == key:
                    sha.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, sha.hexdigest()))
                    key, sha = (node, depth), hashlib.sha256(ids.encode())
            yield _rows(done)
        if key:
            yield _rows([(*key, sha.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names=["node", "depth", "ends_sha256"])

    ordered = ranges.repartition("node", "depth").sortWithinPartitions("node", "depth", "range")
    return ordered.mapInArrow(digest, "node long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, plan: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one (depth 0) included.

    Turns are ordered by ``turn_col``, null first, and equal ones by role and text; a null role
    or text is empty. ``plan`` has ``conv, base, head`` for every conversation: it begins with
    the first ``head`` turns of ``base`` (all if fewer, none if that doesn't exist) and goes on
    after its own first ``head`` turns. Without a plan each conversation is as it stands.
    Ids are whole numbers; turns with a null id belong to no conversation.

    Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, null for the root;
    ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes from here on;
    ``saved_tokens``, UTF-8 bytes saved from here on if each node's last text is held once;
    ``ends_sha256``, SHA-256 of the ids of members that end here, ascending and comma-joined.
    Without conversations there are no rows.
    """
    turns = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).where("conv is not null")
    if plan is None:
        plan = turns.select("conv", F.col("conv").alias("base"), F.lit(0).alias("head")).distinct()
    plan = materialise(plan.select("conv", "base", F.col("head").cast("long").alias("head")))

    node = ["depth", *SUMS]
    for seed in count():
        rows = _fingerprinted(turns, seed)
        members = materialise(_members(rows, plan))
        same = [f(t).alias(f"{f.__name__}_{t}") for f in (F.min, F.max) for t in TURNS]
        nodes = materialise(members.groupBy(*node).agg(F.min("conv").alias("node"), F.count("*").alias("n_convs"), F.max("length").alias("longest"), *same))
        if nodes.where(" or ".join(f"min_{t} != max_{t}" for t in TURNS)).isEmpty() and _same_turns(turns, rows, seed):
            break

    # From its first own node on, a conversation stands for all nodes on its path.
    seen = members.join(nodes.select(*node, "node", "longest"), node)
    stands, ends = F.col("node") == F.col("conv"), F.col("depth") == F.col("length")
    path = seen.groupBy("conv").agg(
        F.max(F.when(~stands, F.struct("depth", "node", "text"))).alias("shared"), F.max(F.when(ends, F.col("node"))).alias("end"),
        F.max(F.when(ends, stands & (F.col("longest") == F.col("depth")))).alias("leaf"), F.first("length").alias("length"),
    )
    path = materialise(path.select("conv", "end", "leaf", "length", F.coalesce("shared.depth", F.lit(-1)).alias("shared_depth"), F.coalesce("shared.text", F.lit(0)).alias("shared_text"), F.col("shared.node").alias("parent")))

    joined = members.drop("length").join(path, "conv")
    branches = (F.col("depth") >= F.col("shared_depth")) & (F.col("depth") < F.col("length"))
    saved = F.greatest(F.col("shared_text") - F.col("text") + F.col("bytes"), F.lit(0))
    parent = F.when(F.col("depth") == 0, None).when(F.col("shared_depth") == F.col("depth") - 1, F.col("parent")).otherwise(F.col("conv"))
    out = joined.groupBy(*node).agg(
        F.min(F.struct("conv", parent.alias("parent"))).alias("top"), F.count("*").alias("n_convs"), F.sum(branches.cast("long")).alias("n_children"),
        F.sum(F.col("leaf").cast("long")).alias("n_leaves"), F.sum(saved).alias("saved_tokens"),
    )
    out = out.select(F.col("top.conv").alias("node"), "depth", "top.parent", "n_convs", "n_children", "n_leaves", "saved_tokens")
    lists = _list_hashes(path.select(F.col("end").alias("node"), F.col("length").alias("depth"), "conv"))
    return out.join(lists, ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
