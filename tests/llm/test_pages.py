"""Page operators and subwords: exact round trips, brute force and held-out accuracy.

All pages, addresses and texts here are made up.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from acctflow.llm import html_extract, html_pages, subword, url_rules, warc

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href=/>Home page</a></li></ul></nav>
<div class="cookie-notice">We keep crumbs of visits here.</div><article><h1>On &amp; on</h1><p>First  part,<br>with <b>bold</b> words and more of them.
<p>Second part&nbsp;of the text, which goes on for a while.</p><form><label>Mail</label><input></form></article>
<section id="comments"><p>I liked this very much, thanks for writing.</p></section><footer>&copy; someone</footer></body></html>"""


@pytest.fixture(scope="module")
def trees(spark):
    return html_extract.fit(spark)


def test_article_is_extracted(spark, trees):
    rows = [(1, "u", PAGE, 1), (2, None, None, 1), (3, "u", "", 1), (4, "u", "<<p></b><![x[ < & <!-- ", 1), (None, "u", PAGE, 1)]
    got = html_extract.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int"), trees).collect()
    want = "On & on\n\nFirst part, with bold words and more of them.\n\nSecond part of the text, which goes on for a while."
    text = {r["page_id"]: r["text"] for r in got}
    assert text[1] == text[None] == want and text[2] == text[3] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in got)


@pytest.mark.parametrize("old, new", [("</head>", ""), ("</head><body>", ""), ("</head>", "<link rel=icon><head>")])
def test_head_may_stay_open(trees, old, new):
    read = lambda html: html_extract.article(p := html_extract.Page(html), trees.odds(html_extract.features(p)))
    assert read(PAGE.replace(old, new)).startswith("On & on\n\nFirst part, with bold words")
    assert "T" not in [text for _, _, text in html_extract.Page(PAGE.replace(old, new)).runs]
    assert [text for _, _, text in html_extract.Page("<head><title>T</title>Words").runs] == ["Words"]


ARTICLE = "<h1>A title of some words</h1>" + "".join(f"<p>Part {i} says, in a few plain words, what the one before it left open to all of its readers.</p>" for i in range(12))
AROUND = ("<nav><ul><li><a href=/>Home</a></li><li><a href=/b>News of today</a></li></ul></nav>", "<footer>&copy; someone</footer>")


@pytest.mark.parametrize("start, end", [
    ("<article>", "</article>"), ("<main>", "</main>"), ('<div class="content">', "</div>"), ("<div>", "</div>"), ('<div class="c1">', "</div>"),
    ("<section>", "</section>"), ("<table><tr><td>", "</td></tr></table>"), ("", ""), ('<a name="top"><article>', "</article>"),
    ('<a href="#top">Up<article>', "</article>"), ("<div><button>Go</div><article>", "</article>"), ("<div><svg></div><article>", "</article>")])
def test_articles_in_plain_and_untidy_pages(trees, start, end):
    page = html_extract.Page(f"<html><head><title>T</title></head><body>{AROUND[0]}{start}{ARTICLE}{end}{AROUND[1]}</body></html>")
    got = html_extract.article(page, trees.odds(html_extract.features(page)))
    want = "\n\n".join(re.findall(r">([^<]+)</", ARTICLE))
    assert got.removeprefix("Up\n\n") == want


def test_formulas_stay_in_their_sentence(trees):
    page = html_extract.Page(f"<article>{ARTICLE}<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>")
    assert html_extract.article(page, trees.odds(html_extract.features(page))).endswith("So x=2 holds.")


def test_decoding_finds_the_best_of_all_choices():
    """On small trees: outside above inside above cut out, at the cost of each turn."""
    page = html_extract.Page("<div>abc<p>de</p><section>fghi<p>j</p></section></div><p>klm</p>")
    weigh = lambda odds, state: sum(
        (o * math.log1p(n.own) if s == 1 else 0) - html_extract.TURN_COST * (s != (state[n.parent.index] if n.parent else 0))
        for n, o, s in zip(page.nodes, odds, state, strict=True))
    allowed = [s for s in itertools.product((0, 1, 2), repeat=len(page.nodes))
               if all((a, b) in {(0, 0), (0, 1), (1, 1), (1, 2), (2, 2)} for n, b in zip(page.nodes, s, strict=True) for a in [s[n.parent.index] if n.parent else 0])]
    r = random.Random(4)
    for _ in range(200):
        odds = np.array([r.uniform(-3, 3) for _ in page.nodes])
        best = max(allowed, key=lambda s: weigh(odds, s))
        assert html_extract.decode(page, odds) == [s == 1 for s in best]


def test_held_out_nodes(trees):
    x, y = html_extract.labelled_nodes(range(10_000, 10_150))
    assert ((trees.odds(x) > 0) == y).mean() > 0.98


def test_choices_never_contradict(trees):
    for seed in range(20_000, 20_050):
        page = html_extract.Page(html_pages.labelled_page(seed))
        kept = html_extract.decode(page, trees.odds(html_extract.features(page)))
        for n in page.nodes:
            path = [kept[n.index]]
            while n.parent:
                n = n.parent
                path.append(kept[n.index])
            assert not re.search("10+1", "".join(str(int(k)) for k in path))


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")


def test_archives_round_trip(spark, tmp_path):
    big = "é<p>" * 400
    rows = [(1, "http://a/ b\r\nc", big), (2, None, big), (9, "u", big), (3, "u", None), (4, "u", ""), (5, "u", ""),
            (6, "u", "WARC/1.1\r\n\r\n\x1f"), (7, "u", "z" * 3_000_000)]
    files = warc.write_archives(pages(spark, rows).repartition(2), str(tmp_path / "warc"))
    for width in (97, 5000, 1 << 24):
        got = {r["page_id"]: r for r in warc.read_archives(spark, [f for f in files], width).collect()} if width > 97 else None
        if got is None:  # narrow ranges in one process: every record belongs to exactly one
            found = []
            for path, size in files:
                with open(path, "rb") as f:
                    import pyarrow as pa
                    file = pa.PythonFile(f)
                    found += [warc.parsed(c)["page_id"] for a in range(0, size, width) for _, c in warc.records(file, a, min(size, a + width))]
            assert sorted(found) == sorted(r[0] for r in rows)
            continue
        assert len(got) == len(rows)
        for i, _, html in rows:
            payload, r = (html or "").encode(), got[i]
            assert (r["payload_bytes"], r["payload_digest"], r["intact"]) == (len(payload), hashlib.sha1(payload).hexdigest(), True)
            assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if i in (1, 2) else ("response", None))
            assert r["payload"] == (None if i in (1, 2) else payload)
    assert warc.read_archives(spark, []).count() == 0


def test_url_rules_equal_trying_every_rule(spark):
    sites = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    rules = [url_rules.site_rule(*s) for s in sites] + [url_rules.word_rule("pills")]
    hosts = ("Example.ORG", "a.example.org", "xexample.org", "b.com", "cheap-pills.net", "spills.net", "org", "q.org:80", "")
    urls = [f"http://{h}{p}{q}" for h in hosts for p in ("", "/", "/es/", "/es", "/en/123", "/de/x", "/a/pills") for q in ("", "?q=/es/", "#x")]
    urls += [None, "", "no-scheme.org/es/", urls[0]]
    rows = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id int, url string, rule string, token int")
    got = {r["page_id"]: r for r in url_rules.judge_urls(rows, rules).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        rest = re.split("[?#]", u.split("://", 1)[1])[0] if u and "://" in u else ""
        host, path = re.match("([^/]*)(.*)", rest).groups()
        host = host.lower()
        fits = [r for r in rules if re.search(r.pattern, host + path)]
        best = min(fits, key=lambda r: (-r.rank, r.name), default=None)
        assert (got[i]["host"], got[i]["path"]) == (host, path)
        assert (got[i]["rule"], got[i]["verdict"]) == ((best.name, best.verdict) if best else (None, "allow")), u
        byhand = [h + p for h, p, _ in sites if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (max(byhand, key=len) if byhand else None) == (got[i]["rule"] if got[i]["rule"] != "pills" else None)


def test_subwords_round_trip(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [None, "", " ", "  two  spaces ", "a ▁b▁", "日本語 \U0001d518\n\t\x00", "plain words, here.", "ab" * 9000, "plain words, here."]
    rows = spark.createDataFrame([(i % 8, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, decoded int")
    got = subword.encode_documents(rows.repartition(3), model).collect()
    assert sorted((r["doc_id"], r["decoded"] or "") for r in got) == sorted((i % 8, t or "") for i, t in enumerate(texts))
    again = subword.encode_documents(rows.coalesce(1), model).collect()
    assert sorted((r["doc_id"], r["piece_ids"] or []) for r in got) == sorted((r["doc_id"], r["piece_ids"] or []) for r in again)
    assert all(sp.decode(r["piece_ids"]) == r["decoded"] for r in got if r["doc_id"] == 6)


def test_sampling_follows_the_lattice():
    """Draws of one word come as often as enumerating all its segmentations says."""
    import pyarrow as pa

    v = subword.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    piece = {sp.id_to_piece(i): i for i in range(sp.vocab_size()) if v.weight[i]}

    def ways(rest: str):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in piece:
                for tail, w in ways(rest[n:]):
                    yield (piece[rest[:n]], *tail), w * v.weight[piece[rest[:n]]]

    odds = dict(ways("▁there"))
    total, n = sum(odds.values()), 40_000
    drawn = [tuple(x) for x in subword.sample(pa.array(["there"] * n), [str(i) for i in range(n)], v, 3).to_pylist()]
    for ids, w in odds.items():
        assert abs(drawn.count(ids) / n - w / total) < 0.012
