"""Document operators against brute force, planted cases and odd rows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashgrid.llm.components import connected_components
from crashgrid.llm.decontaminate import find_benchmark_text, remove_ranges
from crashgrid.llm.language import identify_language, train_language_model
from crashgrid.llm.neardup import fingerprints, link_near_duplicates, shingle_sets
from crashgrid.llm.passages import GAP, chains, remove_repeated_passages, within_reach
from crashgrid.llm.toxicity import grade_severity, train_severity_model

SCHEMA = "doc_id long, text string, component_id string, id int, key string"  # with names that operators use
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "s")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts.items()], SCHEMA)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)] + [(3, 559), (7, 7), (None, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 3 for i in (3, *range(500, 560))}


def brute_components(texts, percent=75):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    name = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {k: low if v == high else v for k, v in name.items()}
    return name, {i: len(s) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "One  two", 5: "one three", 6: "x " * 3000, 7: "x " * 2500}
    for group in range(12):  # edited copies of one text each, some near the threshold
        words = prose(rng, rng.choice([6, 30, 120, 400])).split()
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.randrange(max(1, len(words) // 25) + 1)):
                copy[rng.randrange(len(copy))] = "edited"
            texts[len(texts)] = " ".join(copy)
    docs = table(spark, texts)
    rows = link_near_duplicates(docs).collect()
    name, size = brute_components(texts)
    assert {r.doc_id: r.component_id for r in rows} == name
    assert {r.doc_id: r.n_shingles for r in rows} == size
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert link_near_duplicates(docs.limit(0)).count() == 0


def test_equal_sets_have_equalfingerprints_wherever_they_stand():
    rng = random.Random(9)
    texts = [prose(rng, 40) for _ in range(50)]
    alone = [f for text in texts for f in zip(*fingerprints(*shingle_sets(pa.array([text]), 5)), strict=True)]
    assert alone == list(zip(*fingerprints(*shingle_sets(pa.array(texts), 5)), strict=True))
    assert len(set(alone)) == len(texts)


def test_near_duplicates_among_pages_of_one_template(spark):
    rng = random.Random(12)
    template, texts = prose(rng, 170), {}
    for i in range(60):  # pages are about 0.7 alike, the two of a pair about 0.78
        own = prose(rng, 32).split()
        texts[i] = f"{template} {' '.join(own)}"
        texts[100 + i] = f"{template} {' '.join(own[:12])} {prose(rng, 20)}"
    rows = link_near_duplicates(table(spark, texts)).collect()
    name, _ = brute_components(texts)
    assert len(set(name.values())) > 30
    assert {r.doc_id: r.component_id for r in rows} == name


def test_repeated_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(1)
    passage, short = prose(rng, 60), prose(rng, 20)
    plain = {i: prose(rng, 150) for i in range(1, 9)}
    texts = {0: None, 20: "", 21: short} | plain
    for i in (3, 5, 8):
        words = plain[i].split()
        texts[i] = " ".join([*words[:40], passage, *words[40:]])
    texts[6] += " " + short
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert rows[3].text == texts[3] and rows[5].text == plain[5] and rows[8].text == plain[8]
    assert rows[5].repeated_from == [3] and rows[5].n_repeated == 60 and rows[8].component_id == 3
    assert all(rows[i].text == texts[i] and rows[i].component_id == i for i in (0, 1, 2, 4, 6, 7, 20, 21))
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_every_passage_of_fifty_words_is_found(spark):
    rng = random.Random(8)
    texts, plain = {}, {}
    for i in range(300):  # at the start, in the middle and at the end of either text, or alone in the later one
        passage, own = prose(rng, 50 + i % 11), prose(rng, 90).split()
        cut, later = (0, 40, 90)[i % 3], (0, 40, 90)[i // 3 % 3]
        texts[i] = " ".join([*own[:cut], passage, *own[cut:]])
        own = [] if i % 10 == 9 else prose(rng, 90).split()
        plain[1000 + i] = " ".join(own)
        texts[1000 + i] = " ".join([*own[:later], passage, *own[later:]])
    left = {r.doc_id: r.text for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert [i for i in range(300) if left[i] != texts[i]] == []
    # Words next to a passage may agree by chance and go as well.
    assert [i for i, t in plain.items() if not len(t.split()) - 4 <= len(left[i].split()) <= len(t.split())] == []


def test_passages_with_words_added_dropped_or_replaced(spark):
    rng = random.Random(9)
    texts, most = {}, {}
    for i in range(120):
        passage = prose(rng, (90, 300)[i % 2]).split()
        copy = list(passage)
        for at in range(len(copy) - 45, 0, -45):  # from the end, so that places stay right
            copy[at:at + (i % 3 > 0)] = (["added"], [], ["replaced"])[i % 3]
        texts[i] = " ".join([prose(rng, 60), *passage, prose(rng, 60)])
        texts[1000 + i] = " ".join([prose(rng, 60), *copy, prose(rng, 60)])
        other = prose(rng, 120).split()  # half of the words differ: not a copy
        texts[2000 + i] = " ".join(w if k % 20 < 10 else rng.choice(WORDS) for k, w in enumerate(other))
        texts[3000 + i] = " ".join(other)
        most[1000 + i] = 120
    left = {r.doc_id: r.text for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert [i for i, n in most.items() if not n - 4 <= len(left[i].split()) <= n] == []
    assert [i for i in texts if i not in most and left[i] != texts[i]] == []


def test_runs_too_far_apart_for_a_passage_are_not_chained():
    rng = random.Random(12)
    starts = [rng.randrange(4000) for _ in range(400)]
    runs = np.array([(a, a + rng.randrange(5, 20), rng.randrange(-3, 4)) for a in starts])
    near = within_reach(runs, 50)
    long = [[c for c in chains(some) if c[-1][1] - c[0][0] >= 50] for some in (sorted(runs.tolist()), near.tolist())]
    assert long[0] and sorted(long[0]) == sorted(long[1])
    alone = np.array([(k * (20 + GAP + 1), k * (20 + GAP + 1) + 20, 0) for k in range(100)])
    assert len(within_reach(alone, 50)) == 0 and len(within_reach(alone[:0], 50)) == 0


def test_passages_whose_beginning_stands_alone_in_an_earlier_text(spark):
    rng = random.Random(10)
    texts, plain = {}, {}
    for i in range(200):
        passage, rest = prose(rng, 55).split(), prose(rng, 60)
        texts[i] = " ".join([prose(rng, 30), *passage[:45], prose(rng, 30)])
        texts[1000 + i] = " ".join([prose(rng, 30), *passage, prose(rng, 30)])
        texts[2000 + i] = " ".join([rest, *passage])
        plain[2000 + i] = rest
    left = {r.doc_id: r.text for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert [i for i, t in plain.items() if not 56 <= len(left[i].split()) <= 60] == []
    assert [i for i in texts if i < 2000 and left[i] != texts[i]] == []


def test_benchmark_text_equals_a_plain_scan(spark):
    rng = random.Random(2)
    items = {"a": prose(rng, 30), "b": "Only, four words-here", "c": None, "d": "...", "e": prose(rng, 11)}
    lost = items["a"].split()
    texts = {0: None, 1: "", 2: prose(rng, 50), 3: "x " + " ".join(lost[5:20]).upper() + " y", 4: "so only four; WORDS here!", 5: " ".join(lost[:9]),
             6: items["e"] + " and " + items["a"]}
    bench = spark.createDataFrame([*items.items(), ("a", items["a"])], "item_id string, text string")
    for block_words in (2_000_000, 20):  # in one block, and in many
        found = find_benchmark_text(table(spark, texts), bench, block_words=block_words)
        rows = {r.doc_id: r.benchmark_text for r in found.collect()}
        assert {i: r["items"] for i, r in rows.items()} == {0: [], 1: [], 2: [], 3: ["a"], 4: ["b"], 5: [], 6: ["a", "e"]}
        assert rows[3].words == [1, 16] and rows[4].words == [1, 5] and rows[6].words == [0, 11, 12, 42] and rows[2].n_words == 50
        left = {r.doc_id: r.text for r in remove_ranges(found, "text", F.col("benchmark_text.bytes")).collect()}
        assert left[3] == "x y" and left[6] == "and" and left[0] is None and left[2] == texts[2]


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    sounds = {"aa": "aeklmn", "bb": "ouprst", "cc": "iydvgz"}
    rows = [(i, " ".join("".join(rng.choice(sounds[lang]) for _ in range(5)) for _ in range(30)), lang) for i, lang in enumerate(list(sounds) * 40)]
    rows += [(900, None, "aa"), (901, "123 !?", None), (902, "", "bb"), (903, "é" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_language(docs, train_language_model(docs.where("doc_id < 60 or doc_id >= 900"))).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows[:120])
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in sounds
    assert {r.lang_pred for r in identify_language(docs, train_language_model(docs.limit(0))).collect()} == {"und"}


def test_toxic_texts_and_their_order(spark):
    rng = random.Random(5)
    marks = ["vilex", "nastor", "grubbik"]
    rows = []
    for i in range(400):
        words = prose(rng, 60).split()
        bad = i % 4 == 0
        for _ in range(1 + i % 12 if bad else 0):
            words[rng.randrange(60)] = rng.choice(marks) + rng.choice(["", "a", "os"])
        rows.append((i, " ".join(words), int(bad)))
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0)], "doc_id long, text string, toxic int")
    model = train_severity_model(docs, docs.where("doc_id % 8 < 5").drop("text"), grade_col="toxic", split_top=2)
    got = {r.doc_id: r for r in grade_severity(docs, model).collect()}
    wrong = [i for i, _, bad in rows if i % 8 >= 5 and got[i].toxic != bool(bad)]
    assert not wrong and all(got[i].toxic for i in range(0, 400, 8)) and not got[900].toxic and got[901].severity == 0
    assert list(model.thresholds) == sorted(model.thresholds) and all(0 <= r.severity <= 2 for r in got.values())
    none = train_severity_model(docs, docs.where("toxic = 0").drop("text"), grade_col="toxic")
    assert not any(r.toxic for r in grade_severity(docs, none).collect())


@pytest.mark.parametrize("operator", [
    lambda d, e: link_near_duplicates(d), lambda d, e: remove_repeated_passages(d),
    lambda d, e: find_benchmark_text(d, e, item_col="doc_id"), lambda d, e: find_benchmark_text(e, d, item_col="doc_id"),
])
def test_null_ids_and_empty_tables(spark, operator):
    docs = spark.createDataFrame([(None, "some words that repeat " * 30), (None, None), (1, "some words that repeat " * 30)], "doc_id long, text string")
    assert operator(docs, docs.limit(0)).count() in (0, 3)


def test_rows_that_share_an_id_stay_single(spark):
    rng = random.Random(7)
    passage, other = prose(rng, 70), prose(rng, 60)
    first, second, third = f"{prose(rng, 30)} {passage}", f"{prose(rng, 40)} {passage} {prose(rng, 30)}", f"{prose(rng, 10)} {passage} {prose(rng, 20)}"
    texts = [(1, first), (2, second), (2, second), (2, third), (3, other), (3, other), (4, other), (None, "a b"), (None, "a b"), (5, None), (5, None)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    near = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in link_near_duplicates(docs).collect())
    assert near == [
        (0, 1, 0, True), (0, 1, 0, True), (1, 96, 1, True), (2, 96, 2, True), (2, 136, 2, True), (2, 136, 2, True),
        (3, 56, 3, True), (3, 56, 3, True), (4, 56, 3, False), (5, 0, 5, True), (5, 0, 5, True),
    ]
    left = sorted((r.doc_id or 0, len((r.text or "").split()), r.n_repeated) for r in remove_repeated_passages(docs).collect())
    assert left == [(0, 2, 0), (0, 2, 0), (1, 100, 0), (2, 30, 70), (2, 70, 70), (2, 70, 70), (3, 60, 0), (3, 60, 0), (4, 0, 60), (5, 0, 0), (5, 0, 0)]
