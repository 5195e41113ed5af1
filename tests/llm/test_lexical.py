"""Ranked search equals scoring every document for every query. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from crashgrid.llm.lexical import best_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n, total = len(held), sum(t.total() for _, t in held)
    out = set()
    for item, text in queries:
        scores = {}
        for term in set(terms(text)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in t for _, t in held) + 1)))
            for row, (doc, words) in enumerate(held):
                tf = words[term]
                scores[doc, row] = scores.get((doc, row), 0) + weight * (10**9 * tf // (1000 * tf + 20 * (50 + 50 * words.total() * n // total)))
        best = sorted((-s, doc) for (doc, _), s in scores.items() if s > 0 and doc is not None)[:k]
        out |= {(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(best)}
    return out


def test_search_equals_scoring_all_documents(spark):
    rng = random.Random(6)
    words = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(400)]
    often = [words[int(len(words) * rng.random() ** 3)] for _ in range(5000)]
    docs = [(i, rng.choice(["-", " ", "\n"]).join(rng.choice(often) for _ in range(rng.choice([3, 40, 200, 900])))) for i in range(600)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(7, docs[5][1]), (8, docs[8][1]), (None, docs[9][1]), (2000, None), (2001, ""), (2002, "?!"), (2003, "Word1 " * 20_000)]
    queries = [(f"q{i}", " ".join(rng.choice(words) for _ in range(1 + i))) for i in range(12)] + [("copy", docs[5][1]), ("none", None), ("new", "unheard"), ("copy", docs[5][1])]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, queries string, rank int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id string, text string")
    expected = plain_search(docs, dict(queries).items(), 10)
    for letters in (1_000_000, 500):  # in one block, and in several
        got = best_documents(table, asked, 10, block_letters=letters).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert best_documents(table.limit(0), asked).count() == 0 and best_documents(table, asked.limit(0)).count() == 0
