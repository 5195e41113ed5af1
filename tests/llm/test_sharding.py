"""Shards hold every row once, in equal numbers and in the shares of the whole. All rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from crashgrid.llm.sharding import interleave_shards


@pytest.mark.parametrize("range_rows", [50_000, 70])
def test_every_shard_matches_the_mixture(spark, range_rows):
    strata = ["big"] * 1000 + ["a"] * 300 + ["b"] * 97 + [None] * 50 + ["rare"] * 3
    rows = [(i if i % 50 else None, s, "x", i) for i, s in enumerate(strata)] + [(1, "big", "x", 1)] * 5  # repeated rows and null ids
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string, rank int")
    got = interleave_shards(docs, 7, range_rows=range_rows).collect()
    assert got[0].__fields__ == ["doc_id", "source", "rank", "shard", "slot"]
    assert Counter((r.doc_id, r.source, r["rank"]) for r in got) == Counter((i, s, k) for i, s, _, k in rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for stratum, n in Counter(s for _, s, _, _ in rows).items():
        held = Counter(r.shard for r in got if r.source == stratum)
        assert all(abs(held[s] - n / 7) <= 2 for s in range(7))
    again = interleave_shards(docs.repartition(5), 7, range_rows=1000).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    other = interleave_shards(docs, 7, seed=1).collect()
    assert Counter(map(tuple, other)) != Counter(map(tuple, got))


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id int, source string")
    assert sorted(r.slot for r in interleave_shards(docs, 5).collect()) == [0, 0]
    assert interleave_shards(docs.limit(0), 5).count() == 0
