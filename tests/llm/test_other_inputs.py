"""URLs, pages, tokens and codes against brute force, round trips and odd rows. All inputs are made up."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from crashgrid.llm.extraction import extract_main_text, learn_content_model, marginals, tree_levels
from crashgrid.llm.hamming import nearest_codes, sign_codes
from crashgrid.llm.packing import best_fit_decreasing, byte_bpe_encoder, pack_documents
from crashgrid.llm.queries import SITE_RULES, tokenizer_path
from crashgrid.llm.separators import count_document_tokens
from crashgrid.llm.urlrules import RuleIndex, judge_urls, site_rule, word_rule


def test_url_rules(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
        "HTTP://Shop.Example.COM/en/A?x=/b#c": ("shop.example.com", "/en/A", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en": ("a.www.example.com", "/en", "com/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://a.net/es/x": ("a.net", "/es/x", "net/es/", "block"), "http://a.net/EN/": ("a.net", "/EN/", None, "allow"),
        "http://a.com?q": ("a.com", "", None, "allow"), "x://y.org/://z.net/es/": ("y.org", "/://z.net/es/", None, "allow"),
        "http://big-casino.org/": ("big-casino.org", "/", "casino", "block"), "http://casinos.org/casino": ("casinos.org", "/casino", None, "allow"),
    }
    urls = spark.createDataFrame([(u, 1) for u in cases], "url string, rule int")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(urls, [*SITE_RULES, word_rule("casino")]).collect()}
    assert got == cases
    assert judge_urls(urls.limit(0), []).count() == 0


def test_rule_index_equals_trying_every_rule():
    rng = random.Random(11)

    def host(*ends):
        return ".".join(rng.choice(["a", "b", "ab", "shop", "x-y", "news"]) for _ in range(rng.randint(1, 3))) + rng.choice([".com", ".net", *ends])

    def path():
        return "/" + "".join(rng.choice(["en", "e", "/", "a1", "-", "E"]) for _ in range(rng.randint(0, 4)))

    sites = {h + p: (h, p) for h, p in ((host(), path()) for _ in range(4000))}
    index = RuleIndex([site_rule(h, p, "block") for h, p in sites.values()], {"com": 9, "net": 5, "a": 3, "en": 1})
    fits = 0
    for h, p in ((host(".org"), path()) for _ in range(1500)):  # no rule has .org
        names = [name for name, (site, start) in sites.items() if f".{h}".endswith(f".{site}") and p.startswith(start)]
        want = min(names, key=lambda name: (-len(name), name), default=None)
        got = index.match(h + p)
        assert (got and got.name) == want, (h, p)
        fits += want is not None
    assert 300 < fits < 1500


def test_main_text_of_pages(spark):
    text = "A long enough sentence about nothing much at all. " * 3
    article = f"<h1>Tea &amp; cake</h1><p>{text}<p>Two\n  lines<br>here &lt;b&gt; <a href=x>and a link</a></p><ul><li>one<li>two</ul>"
    around = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>"
              "<div class='cookie-notice'>We use cookies. Accept them now.</div>%s<aside>More to read</aside><div class=ad>Buy this.</div>"
              "<section id=comments><p>A reader wrote a long comment here. It goes on for a while.</p></section>"
              "<form><p>Search</p></form><script>var a='</p>';</script><footer>&copy; Someone</footer></body></html>")
    want = f"Tea & cake\n{text.strip()}\nTwo lines here <b> and a link\none\ntwo"
    inner = article + "<div class='comments'><p>First! A comment within the article. It is long.</p></div>"
    pages = {k: around % f"<article>{article}</article>" for k in range(6)}
    pages |= {10: around % f"<main>{inner}</main>", 11: around % f"<div class='post-content'>{article}</div>", 12: None, 13: "", 14: "<p>a<p", 15: "<div>" * 3000}
    open_head = around.replace("</head>", "") % f"<article>{article}</article>"  # a head needs no end tag, and a body no tags
    pages |= {16: open_head, 17: open_head.replace("<body>", "").replace("</body>", "")}
    df = spark.createDataFrame([(k, h, 0) for k, h in pages.items()], "page_id long, html string, text int")
    got = {r.page_id: r.text for r in extract_main_text(df, learn_content_model(df)).collect()}
    assert all(got[k] == want for k in (*range(6), 10, 11, 16, 17)) and got[12] == got[13] == got[15] == ""
    assert extract_main_text(df.limit(0), learn_content_model(df.limit(0))).count() == 0


def test_pages_of_plain_blocks_and_deep_nesting(spark):
    rng = random.Random(3)

    def sentences(n):
        return " ".join(" ".join(rng.choice(["tea", "rain", "a", "bridge", "quiet", "harbour", "grows"]) for _ in range(9)).capitalize() + "." for _ in range(n))

    def page(frame):
        body = [sentences(1)[:30].strip(), *(sentences(rng.randint(1, 6)) for _ in range(5)), sentences(4)]
        menu = "".join(f"<a href=/{k}>Part {k}</a> " for k in range(6))
        return frame.format(menu, *(f"<{tag}>{text}</{tag}>" for tag, text in zip(("h1", *["p"] * 6), body, strict=True))), "\n".join(body)

    named = "<nav>{}</nav><article>{}{}{}{}{}{}{}</article><footer>Copyright Someone. All rights reserved.</footer>"
    plain = "<div>{}</div><div>{}{}{}{}{}{}{}</div><div>Copyright Someone. All rights reserved.</div>"
    pages = {k: page(named if k < 60 else plain) for k in range(80)}
    pages = {k: (html if k < 60 else re.sub("<(/?)(h1|p)>", r"<\1div>", html), text) for k, (html, text) in pages.items()}
    pages[80] = ("<div>" * 100_000 + pages[0][1].split("\n")[-1], pages[0][1].split("\n")[-1])
    df = spark.createDataFrame([(k, html) for k, (html, _) in pages.items()], "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(df, learn_content_model(df)).collect()}
    assert got == {k: text for k, (_, text) in pages.items()}


def test_marginals_equal_a_full_enumeration():
    rng = np.random.default_rng(6)
    parent = np.array([-1, 0, 0, 1, 1, 2, -1, 6, 3])
    score, pair = rng.normal(size=9), rng.normal(size=(2, 2))
    content, edges, total = np.zeros(9), np.zeros((9, 2, 2)), 0.0
    for state in product((0, 1), repeat=9):
        state = np.array(state)
        weight = np.exp(score @ state + sum(pair[state[p], state[k]] for k, p in enumerate(parent) if p >= 0))
        total += weight
        content += weight * state
        for k, p in enumerate(parent):
            edges[k, state[p], state[k]] += weight * (p >= 0)
    got = marginals(score, parent, tree_levels(parent), pair)
    assert np.allclose(got[0], content / total) and np.allclose(got[1], edges / total)


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(6)
    texts = {i: "".join(rng.choice("ab cdé\n🙂<|endoftext|>'s 12") for _ in range(rng.choice([0, 5, 900, 4000]))) for i in range(150)}
    texts |= {200: None, 201: "", 202: "word " * 20_000, 203: "z" * 50_000, 204: "one <|endoftext|> two<|endoftext|><|endoftext|>\n"}
    texts |= {205: "a" + " " * 2_000_000 + "b", 206: "\n" * 2_000_000 + "<|endoftext|>"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(2)
    path = tokenizer_path()
    rows = pack_documents(docs, lambda: byte_bpe_encoder(path), block=32).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        own = sorted(pieces[i])
        assert [x for _, ids in own for x in ids] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert [s for s, _ in own] == list(np.cumsum([0] + [len(ids) for _, ids in own[:-1]]))
    for parts in windows.values():
        parts.sort()
        assert [o for o, _ in parts] == list(np.cumsum([0] + [n for _, n in parts[:-1]])) and sum(n for _, n in parts) <= 1024
    total = sum(r.length for r in rows)
    assert len(windows) * 1024 < total * 1.03 + 2 * 1024
    assert pack_documents(docs.limit(0), lambda: byte_bpe_encoder(path)).count() == 0
    tokenizer.encode_special_tokens = True
    assert byte_bpe_encoder(path, special_tokens=False)(texts[204]) == tokenizer.encode(texts[204], add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    lengths = [7, 6, 4, 3, 3, 2, 10]
    windows = best_fit_decreasing(lengths, 10)
    assert sorted(sorted(lengths[k] for k in w) for w in windows) == [[2, 3], [3, 7], [4, 6], [10]]


def test_separators_across_blocks(spark, scratch):
    rng, want = np.random.default_rng(7), set()
    for name, sizes in {"a": [3, 0, 500, 1, 0, 0, 40], "b": [1000], "c": [0], "d": []}.items():
        ids, start = [], 0
        for k, n in enumerate(sizes):
            ids += [*rng.integers(1, 60_000, n), 0]
            want.add((name, k, start, n, True))
            start += n + 1
        if name in "ab":  # a last document without its separator
            ids += [5, 6]
            want.add((name, len(sizes), start, 2, False))
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(np.array(ids, "<u2").tobytes() + b"x" * (name == "a"))
    for block in (10, 64, 1 << 20):
        rows = count_document_tokens(spark, scratch, 0, block_bytes=block).collect()
        assert {(r.path[-1], r.number, r.start, r.n_tokens, r.ended) for r in rows} == want and len(rows) == len(want)


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(700, 64))
    vectors[300:520] = vectors[5]  # many equal codes
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "embedding")
    got = defaultdict(list)
    for r in nearest_codes(codes, codes.where("vec_id % 20 = 0"), 7, "vec_id").orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.distance))
    signs = vectors > 0
    assert len(got) == 35
    for q, found in got.items():
        distance = (signs != signs[q]).sum(1)
        assert found == [(int(k), int(distance[k])) for k in np.lexsort((np.arange(700), distance)) if k != q][:7]
    assert nearest_codes(codes.limit(0), codes, 3, "vec_id").count() == 0
