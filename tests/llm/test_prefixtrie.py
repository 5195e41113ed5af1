"""The trie of conversation prefixes equals one built from whole rebuilt conversations. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from crashgrid.llm import prefixtrie
from crashgrid.llm.prefixtrie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"  # with a name that the operator uses


def plain_trie(rows, plan):
    own = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(r, t) for _, _, r, t in sorted(turns)] for c, turns in own.items()}
    built = {c: tuple(own.get(base, [])[:head] + own.get(c, [])[head:]) for c, base, head in plan}
    members = {}
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in below if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(built[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in inner for n in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def conversations(rng):
    rows = []
    for c in range(-3, 120):
        if c % 11 == 4:
            continue
        for t in range(rng.choice([1, 2, 5, 9])):
            rows.append((c, rng.choice([t, t, t, None]), rng.choice(["user", "user", None]), rng.choice(["hello", "héllo", "", None, "a b"]), "x"))
    rows += [(500, t, "user", f"turn {t % 3}", "x") for t in range(700)] + rows[:20] + [(None, 1, "user", "lost", "x")]
    return rows


@pytest.mark.parametrize("primes", [None, (3, 5, 7)])
def test_trie_equals_rebuilt_conversations(spark, monkeypatch, primes):
    rows = conversations(random.Random(5))
    plan = [(c, c - c % 5, abs(c * 7) % 9) for c in sorted({r[0] for r in rows if r[0] is not None})] + [(900, 901, 3), (902, 500, 4)]
    turns = spark.createDataFrame(rows, SCHEMA)
    if primes:  # equal fingerprints of different turns are noticed
        prints = prefixtrie._turn_prints
        monkeypatch.setattr(prefixtrie, "_turn_prints", lambda role, text, seed: prints(role, text, seed) if seed else [c % p for c, p in zip(prints(role, text, seed), primes, strict=True)])
    got = prefix_trie(turns, spark.createDataFrame(plan, "conv long, base long, head int")).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_trie(rows, plan) and len(got) == len(plain_trie(rows, plan))


def test_without_a_plan_and_without_rows(spark):
    rows = [(1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (2, 0, "user", "a", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(turns).collect()} == plain_trie(rows, [(1, 1, 0), (2, 2, 0)])
    assert prefix_trie(turns.limit(0)).count() == 0
